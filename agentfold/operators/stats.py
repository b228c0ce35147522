"""Exact order statistics without gathering a group into one task.

``nearest_rank`` finds, per group, the value at rank ceil(p * n) in two
passes: a histogram over coarse buckets (aggregated map-side) locates the
bucket holding the rank, and only the rows of that bucket are ranked.  Memory
per task is bounded by one bucket, not by one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    groups: list[str],
    value: str,
    percentiles: dict[str, float],
    bucket: Column,
) -> DataFrame:
    """One row per group with ``n`` and one column per requested percentile.

    ``bucket`` must be non-decreasing in ``value`` (for example ``floor``).
    """
    data = df.select(*groups, value).withColumn("_b", bucket)
    hist = data.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*groups)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wall))
    targets = []
    for name, p in percentiles.items():
        r = F.greatest(F.ceil(F.lit(p) * F.col("_n")), F.lit(1))
        t = hist.filter((F.col("_cum") >= r) & (F.col("_cum") - F.col("_c") < r)).select(
            *groups, "_b", "_n", F.lit(name).alias("_p"), (r - (F.col("_cum") - F.col("_c"))).alias("_r")
        )
        targets.append(t)
    tgt = targets[0]
    for t in targets[1:]:
        tgt = tgt.unionByName(t)
    rows = data.join(tgt.select(*groups, "_b").distinct(), [*groups, "_b"], "left_semi")
    rw = Window.partitionBy(*groups, "_b").orderBy(value)
    ranked = rows.withColumn("_r", F.row_number().over(rw))
    picked = tgt.join(ranked, [*groups, "_b", "_r"]).select(*groups, "_n", "_p", value)
    out = picked.groupBy(*groups, "_n").pivot("_p", list(percentiles)).agg(F.first(value))
    return out.withColumnRenamed("_n", "n")
