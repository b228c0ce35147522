"""Keyed row replacement on day-partitioned tables.

``replace_keys`` swaps every stored row of the given keys for new rows and
rewrites only the days that hold a replaced or a new row.  Upsert, applying a
history batch and syncing child rows are all this one operation with
different new rows.  Keys are matched with an equi-join (semi and anti), so
the work is spread by key, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.operators.history import profile_observations
from agentfold.operators.ingest import CARD_ORDER, loaded_cards
from agentfold.sources import tables as T


class DuplicateKeyError(ValueError):
    pass


def check_unique(df: DataFrame, keys: list[str]) -> None:
    """Refuse a source that holds a key more than once."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source repeats key {[dup[0][k] for k in keys]}")


def replace_keys(spark: SparkSession, path: str, day_of: str, schema: str, new_rows: DataFrame,
                 touched: DataFrame, keys: list[str], staging_root: str) -> None:
    """Stored rows whose key is in ``touched`` are replaced by ``new_rows``; other days stay untouched."""
    stored = T.read_table(spark, path, schema=schema, keep_day=True)
    touched = touched.select(*keys).distinct()
    old_days = stored.join(touched, keys, "left_semi").select(T.DAY)
    new_days = T.with_day(new_rows, day_of).select(T.DAY)
    days = old_days.unionByName(new_days).distinct()
    kept = stored.join(days, T.DAY, "left_semi").join(touched, keys, "left_anti").drop(T.DAY)
    cols = [c for c in stored.columns if c != T.DAY]
    T.replace_days(spark, kept.unionByName(new_rows.select(*cols)), path, day_of, days, staging_root)


def upsert(spark: SparkSession, path: str, day_of: str, schema: str, source: DataFrame, keys: list[str],
           staging_root: str) -> None:
    """Replace stored rows with matching keys by the source rows and add new keys.

    A source holding a key twice is refused before anything is written.
    """
    check_unique(source, keys)
    replace_keys(spark, path, day_of, schema, source, source, keys, staging_root)


def newest_profiles(raw_batch: DataFrame) -> DataFrame:
    """Per agent, profile values and record hash of its newest loaded card in the batch."""
    obs = profile_observations(loaded_cards(raw_batch))
    order = F.struct(*[F.col(c) for c in CARD_ORDER])
    cols = [c for c in obs.columns if c != "agent_id"]
    newest = obs.groupBy("agent_id").agg(F.max_by(F.struct(*cols), order).alias("_n")).select("agent_id", "_n.*")
    return newest.select(
        "agent_id", "agent_name", "card_version", "record_hash", F.col("payload_hash").alias("source_hash"),
        F.lit(True).alias("is_current"), F.col("ingested_at").alias("created_ts"),
        *[c for c in newest.columns if c not in ("agent_id", "agent_name", "card_version", "record_hash",
                                                  "payload_hash", "ingested_at")],
    )


def detect_changes(stored_current: DataFrame, batch_newest: DataFrame) -> DataFrame:
    """Label each batch agent new, changed or unchanged against its stored current record hash."""
    old = stored_current.select("agent_id", F.col("record_hash").alias("old_record_hash"))
    j = batch_newest.select("agent_id", F.col("record_hash").alias("new_record_hash")).join(old, "agent_id", "left")
    change = (
        F.when(F.col("old_record_hash").isNull(), F.lit("new"))
        .when(F.col("old_record_hash") == F.col("new_record_hash"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select("agent_id", change.alias("change"), "old_record_hash", "new_record_hash")
