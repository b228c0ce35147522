"""Governance events as a stream.

Every sink is written idempotently per micro-batch: a batch's output goes to
partitions tagged with its batch id and is written in overwrite mode, and
anything a batch reads from earlier output excludes its own id.  A batch that
is replayed after a failure therefore rewrites exactly what it wrote before,
and a stop and restart resumes from the checkpoint without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from agentfold.operators import events as E
from agentfold.operators.history import join_as_of

FEED_SCHEMA = (
    "governance_event_id string, agent_id string, event_type string, event_ts timestamp, actor_name string, "
    "status string, notes string, received_at timestamp"
)
BATCH = "_batch"
DAY = "_day"


def event_stream(spark: SparkSession, source_dir: str, glob: str = "governance_events*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feeds in ``source_dir``, files or folders of files, as a stream with a fixed schema, in arrival order."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{source_dir.rstrip('/')}/{glob}")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.format("parquet").schema(schema).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _overwrite_batch(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.format("parquet").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).save(path))


LOG_SCHEMA = (
    "governance_event_id string, agent_id string, event_type string, event_ts timestamp, actor_name string, "
    "status string, notes string, created_ts timestamp, agent_internal_id string, _day date, _batch long"
)


def append_new_events(batch: DataFrame, batch_id: int, log_path: str) -> DataFrame:
    """Append the batch's first arrivals of unseen ids to the log; returns the appended rows."""
    spark = batch.sparkSession
    stored = _read_or_empty(spark, log_path, LOG_SCHEMA).filter(F.col(BATCH) < batch_id)
    new = E.append_governance_events(batch, existing=stored)
    new = new.withColumn(DAY, F.to_date("created_ts")).withColumn(BATCH, F.lit(batch_id).cast("long"))
    _overwrite_batch(new.hint("rebalance", DAY), log_path, [DAY, BATCH])
    return _read_or_empty(spark, log_path, LOG_SCHEMA).filter(F.col(BATCH) == batch_id)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return _read_or_empty(spark, log_path, LOG_SCHEMA).drop(DAY, BATCH)


def run_event_append(spark: SparkSession, source_dir: str, log_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, glob: str = "governance_events*.parquet") -> None:
    """Process all available feed files into the event log, once per event id.

    One checkpoint belongs to one log: batch ids tag the log's partitions.
    """
    q = (
        event_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: append_new_events(df, bid, log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


STATUS_SCHEMA = "agent_id string, latest_event_ts timestamp, latest_status string, latest_event_id string, " \
                "events_seen long, _batch long"


def update_latest_status(batch: DataFrame, batch_id: int, log_path: str, status_path: str) -> None:
    """Fold the batch's new events into the per-agent latest status, as a snapshot for this batch."""
    spark = batch.sparkSession
    new = append_new_events(batch, batch_id, log_path)
    prior = _read_or_empty(spark, status_path, STATUS_SCHEMA).filter(F.col(BATCH) < batch_id)
    last = prior.agg(F.max(BATCH)).first()[0]
    prior = prior.filter(F.col(BATCH) == last) if last is not None else prior
    fresh = E.latest_event(new).select(
        "agent_id", F.col("event_ts").alias("latest_event_ts"), F.col("status").alias("latest_status"),
        F.col("governance_event_id").alias("latest_event_id"), "events_seen")
    both = prior.drop(BATCH).unionByName(fresh)
    key = F.struct(F.col("latest_event_ts").isNotNull(), F.col("latest_event_ts"), F.col("latest_event_id"))
    merged = both.groupBy("agent_id").agg(
        F.max_by(F.struct("latest_event_ts", "latest_status", "latest_event_id"), key).alias("_l"),
        F.sum("events_seen").alias("events_seen"),
    ).select("agent_id", "_l.*", "events_seen").withColumn(BATCH, F.lit(batch_id).cast("long"))
    _overwrite_batch(merged, status_path, [BATCH])


def run_latest_status(spark: SparkSession, source_dir: str, log_path: str, status_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    q = (
        event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: update_latest_status(df, bid, log_path, status_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_latest_status(spark: SparkSession, status_path: str) -> DataFrame:
    s = _read_or_empty(spark, status_path, STATUS_SCHEMA)
    last = s.agg(F.max(BATCH)).first()[0]
    return s.filter(F.col(BATCH) == last).select("agent_id", "latest_event_ts", "latest_status", "events_seen")


COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, events long, _batch long"


def add_window_counts(batch: DataFrame, batch_id: int, log_path: str, counts_path: str, max_lag: str = "24 hours",
                      width: str = "1 hour") -> None:
    """Write the batch's share of the counts per window and type.

    An event counts once, with its first arrival, if that is at most ``max_lag`` late. Whether it has arrived before is
    looked up in the stored log, so the result doesn't depend on how the feed is cut into batches.
    """
    new = append_new_events(batch, batch_id, log_path)
    on_time = new.filter(F.col("created_ts") <= F.col("event_ts") + F.expr(f"INTERVAL {max_lag}"))
    share = on_time.groupBy(F.window("event_ts", width), "event_type").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "event_type", "events",
        F.lit(batch_id).cast("long").alias(BATCH))
    _overwrite_batch(share, counts_path, [BATCH])


def run_window_counts(spark: SparkSession, source_dir: str, log_path: str, counts_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    q = (
        event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: add_window_counts(df, bid, log_path, counts_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts over all batches."""
    return _read_or_empty(spark, counts_path, COUNTS_SCHEMA).groupBy("window_start", "window_end", "event_type").agg(
        F.sum("events").alias("events"))


ALERT_SCHEMA = "governance_event_id string, agent_id string, event_ts timestamp, status string, autonomy_level string, " \
               "human_in_the_loop_flag boolean, _batch long"


def raise_alerts(batch: DataFrame, batch_id: int, log_path: str, alerts_path: str, configurations: DataFrame) -> None:
    """Write an alert for each new incident of an agent that had no human in the loop when it happened.

    The configuration in force at the time of the event decides, however late the event arrives. An unknown agent, time or
    flag raises an alert too. An event counts with its first arrival only.
    """
    new = append_new_events(batch, batch_id, log_path).filter("event_type = 'incident'").select(
        "governance_event_id", "agent_id", "event_ts", "status")
    found = join_as_of(new, configurations, "agent_id", "event_ts", {
        "autonomy_level": "autonomy_level", "human_in_the_loop_flag": "human_in_the_loop_flag"})
    alone = ~F.coalesce("human_in_the_loop_flag", F.lit(False))
    _overwrite_batch(found.filter(alone).withColumn(BATCH, F.lit(batch_id).cast("long")), alerts_path, [BATCH])


def run_incident_alerts(spark: SparkSession, source_dir: str, configurations: DataFrame, log_path: str, alerts_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Raise alerts for all available feed files. ``configurations`` is the versioned table of settings."""
    q = (
        event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: raise_alerts(df, bid, log_path, alerts_path, configurations))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return _read_or_empty(spark, alerts_path, ALERT_SCHEMA).drop(BATCH)
