"""Marts over the input as it stood at an instant, and comparisons between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.plans.layers import Layers
from agentfold.plans.maintenance import split_by_cutoff


def layers_before(spark: SparkSession, root: str, t: str) -> Layers:
    """Layers over what had arrived before ``t``: cards of runs started before it, feed rows received before it."""
    base = Layers(spark, root)
    early_files, _ = split_by_cutoff(base, t)
    c = F.lit(t).cast("timestamp")
    return Layers(spark, root, card_files=early_files,
                  events_feed=base.events_feed.filter(F.col("received_at") < c),
                  assessment_feed=base.assessment_feed.filter(F.col("received_at") < c))


def snapshot_at(spark: SparkSession, root: str, t: str) -> DataFrame:
    return layers_before(spark, root, t).agent_360(t)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "agent_id", ignore=("snapshot_ts",)) -> DataFrame:
    """Agents added, removed or changed between two snapshots, naming changed columns in declared order."""
    cols = [c for c in old.columns if c != key and c not in ignore]
    o = old.select(key, *[F.col(c).alias("_o_" + c) for c in cols]).withColumn("_in_old", F.lit(True))
    n = new.select(key, *[F.col(c).alias("_n_" + c) for c in cols]).withColumn("_in_new", F.lit(True))
    j = o.join(n, key, "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col("_o_" + c).eqNullSafe(F.col("_n_" + c)), F.lit(c)) for c in cols]))
    change: Column = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = j.select(key, change.alias("change"), changed.alias("_changed"))
    return out.filter(F.col("change").isNotNull()).select(
        key, "change", F.when(F.col("change") == "changed", F.col("_changed")).alias("changed_columns"))


def _run_quarters(lay: Layers) -> tuple[str, str]:
    q = lay.ingestion_runs.agg(
        F.percentile_approx(F.unix_micros("started_at"), [0.5, 1.0], 10000).alias("q")).first()["q"]
    fmt = [dt.datetime.fromtimestamp(x / 1e6, tz=dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for x in q]
    t2 = (dt.datetime.strptime(fmt[1], "%Y-%m-%d %H:%M:%S") + dt.timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")
    return fmt[0], t2


def diff_agent_snapshots(spark: SparkSession, root: str, t1: str | None = None, t2: str | None = None) -> DataFrame:
    """Agents added, removed or changed between the overview at ``t1`` and at ``t2``.

    Defaults: ``t1`` the median run start, ``t2`` just after the last run start.
    """
    if t1 is None or t2 is None:
        d1, d2 = _run_quarters(Layers(spark, root))
        t1, t2 = t1 or d1, t2 or d2
    return diff_snapshots(snapshot_at(spark, root, t1), snapshot_at(spark, root, t2))
