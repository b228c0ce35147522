"""Ordering within a key without putting a whole key into one task.

One agent may send a large share of all cards, so a window partitioned by
agent alone would make one straggler task hold that agent's whole history.
``sequence`` numbers rows within a key in two levels instead:

1. a window over (key, bucket), where the bucket is a coarse value that grows
   with the order (for example the day of the leading timestamp), numbers the
   rows of each bucket and reads neighbours inside it with ``lag``/``lead``;
2. a partial aggregation per (key, bucket) gives its row count and its first
   and last rows; a running sum over this small table gives each bucket's
   offset, and ``lag``/``lead`` over it give the neighbours across bucket
   edges.

The bucket table is joined back on (key, bucket), the partitioning the
per-bucket window already has, so the wide side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    bucket: Column,
    pos: str = "pos",
    prev: dict[str, str] | None = None,
    nxt: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``pos`` (1-based rank within ``keys`` by ``order``) and neighbour values.

    ``prev`` maps source column -> output column holding that column of the
    previous row of the same key (NULL for the first); ``nxt`` likewise for the
    next row.  ``bucket`` must be non-decreasing along ``order`` within a key,
    and ``order`` should be a total order.
    """
    prev = prev or {}
    nxt = nxt or {}
    b = "_bucket_" + pos
    data = df.withColumn(b, bucket)
    order_cols = _cols(order)
    inner = Window.partitionBy(*keys, b).orderBy(*order_cols)
    data = data.withColumn("_rn", F.row_number().over(inner))
    for src, dst in prev.items():
        data = data.withColumn("_in_" + dst, F.lag(src).over(inner))
    for src, dst in nxt.items():
        data = data.withColumn("_in_" + dst, F.lead(src).over(inner))

    order_key = F.struct(*order_cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if prev:
        aggs.append(F.max_by(F.struct(*[F.col(s) for s in prev]), order_key).alias("_last"))
    if nxt:
        aggs.append(F.min_by(F.struct(*[F.col(s) for s in nxt]), order_key).alias("_first"))
    buckets = df.withColumn(b, bucket).groupBy(*keys, b).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(b)
    running = wk.rowsBetween(Window.unboundedPreceding, -1)
    sel = [*keys, b, "_n", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")]
    for src, dst in prev.items():
        sel.append(F.lag(F.col("_last")[src]).over(wk).alias("_edge_" + dst))
    for src, dst in nxt.items():
        sel.append(F.lead(F.col("_first")[src]).over(wk).alias("_edge_" + dst))
    edges = buckets.select(*sel)

    out = data.join(edges, [*keys, b])
    out = out.withColumn(pos, (F.col("_offset") + F.col("_rn")).cast("long"))
    for dst in prev.values():
        out = out.withColumn(dst, F.when(F.col("_rn") == 1, F.col("_edge_" + dst)).otherwise(F.col("_in_" + dst)))
    for dst in nxt.values():
        out = out.withColumn(dst, F.when(F.col("_rn") == F.col("_n"), F.col("_edge_" + dst)).otherwise(F.col("_in_" + dst)))
    drop = [b, "_rn", "_n", "_offset"] + [p + d for d in [*prev.values(), *nxt.values()] for p in ("_in_", "_edge_")]
    return out.drop(*drop)


def positions(df: DataFrame, keys: list[str], order: list[str | Column], bucket: Column, name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``keys`` by ``order``."""
    return sequence(df, keys, order, bucket, pos=name)


def run_starts(df: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Rows whose predecessor position holds no row with the same ``keys``.

    With ``keys`` = (agent, item) and ``pos`` the agent's card number, these are
    the first cards of each unbroken run of cards that contain the item.
    """
    shifted = df.select(*keys, (F.col(pos) + F.lit(1)).alias(pos))
    return df.join(shifted, [*keys, pos], "left_anti")
