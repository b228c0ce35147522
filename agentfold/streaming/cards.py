"""Card files as a stream: each micro-batch is one ingestion run of its own.

Statuses follow card order, not arrival order, so a late file may turn the
next card of its agent from DUPLICATE to LOADED or back.  Each batch therefore
re-routes the agents it touches over all of their stored cards and rewrites
only the (day, batch) partitions whose rows changed status, together with its
own new rows, in one dynamic partition overwrite from a staged copy.  Output
partitions carry the batch id, so a replayed batch rewrites the same
partitions with the same rows.

A batch may hold files of several source runs. A card's ``ingest_id`` comes
from its source run and path, so the same path listed by two runs gives two
cards, and a file listed again by the same run loads once, also across batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.operators import ingest as I
from agentfold.schemas import TABLES
from agentfold.streaming.events import BATCH, DAY, _read_or_empty

CARD_FILE_SCHEMA = (
    "file_path string, file_name string, source_system string, run_id string, landed_at timestamp, payload string"
)
RAW_SCHEMA = TABLES["agent_card_json"].ddl + f", {DAY} date, {BATCH} long"
LOG_SCHEMA = TABLES["ingestion_log"].ddl + f", {BATCH} long"


def card_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(CARD_FILE_SCHEMA).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def stream_run_id(batch_id: int, query_name: str) -> str:
    return f"{query_name}-{batch_id:010d}"


def ingest_batch(batch: DataFrame, batch_id: int, raw_path: str, log_path: str, staging_root: str,
                 query_name: str = "stream") -> None:
    spark = batch.sparkSession
    run_id = stream_run_id(batch_id, query_name)
    stored = _read_or_empty(spark, raw_path, RAW_SCHEMA).filter(F.col(BATCH) < batch_id)
    new = (I.read_cards(batch).join(stored.select("ingest_id"), "ingest_id", "left_anti")
           .withColumn("ingestion_run_id", F.lit(run_id)).persist())
    touched = new.filter(F.col("load_error_message").isNull()).select("agent_id").distinct()
    mine = stored.join(touched, "agent_id", "left_semi")
    unrouted = mine.drop("load_status", DAY, BATCH).unionByName(new)
    # Routing tells cards apart by run and path; in a batch of several source runs only the id does.
    routed = I.route_cards(unrouted.withColumn("ingestion_run_id", F.col("ingest_id"))).select(
        "ingest_id", F.col("load_status").alias("_new_status"))
    changed = mine.join(routed, "ingest_id").filter(~F.col("load_status").eqNullSafe(F.col("_new_status")))
    parts = changed.select(DAY, BATCH).distinct()
    rewritten = (
        stored.join(parts, [DAY, BATCH], "left_semi")
        .join(routed, "ingest_id", "left")
        .withColumn("load_status", F.coalesce(F.col("_new_status"), F.col("load_status")))
        .drop("_new_status")
    )
    fresh = (
        new.join(routed, "ingest_id")
        .withColumn("load_status", F.col("_new_status"))
        .drop("_new_status")
        .withColumn(DAY, F.to_date("ingested_at"))
        .withColumn(BATCH, F.lit(batch_id).cast("long"))
    )
    cols = [f.name for f in spark.createDataFrame([], RAW_SCHEMA).schema.fields]
    out = rewritten.select(*cols).unionByName(fresh.select(*cols))
    stage = f"{staging_root.rstrip('/')}/stage-{batch_id}-{uuid.uuid4().hex[:8]}"
    out.write.format("parquet").mode("overwrite").partitionBy(DAY, BATCH).save(stage)
    staged = spark.read.format("parquet").schema(RAW_SCHEMA).load(stage)
    (staged.repartition(DAY, BATCH).write.format("parquet").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).save(raw_path))
    counts = staged.filter(F.col(BATCH) == batch_id).agg(
        F.count_distinct("source_file_path").alias("file_count"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("load_status").isin(*I.OK_STATUSES)).alias("success_count"),
        F.count_if(F.col("load_status") == I.FAILED).alias("failure_count"),
        F.array_join(F.array_sort(F.collect_set("load_error_message")), ", ").alias("error_summary"),
        F.min("ingested_at").alias("started_at"),
        F.max("ingested_at").alias("completed_at"),
    )
    log = counts.select(
        F.lit(run_id).alias("ingestion_run_id"), F.lit(query_name).alias("pipeline_name"),
        F.lit(None).cast("string").alias("pipeline_version"), F.lit(None).cast("string").alias("source_system"),
        "file_count", "record_count", "success_count", "failure_count", "started_at", "completed_at",
        F.when(F.col("failure_count") == 0, "SUCCESS").when(F.col("success_count") == 0, "FAILED")
        .otherwise("PARTIAL").alias("status"),
        F.when(F.col("error_summary") != "", F.col("error_summary")).alias("error_summary"),
        F.current_timestamp().alias("created_at"), F.lit(batch_id).cast("long").alias(BATCH),
    )
    log.write.format("parquet").mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        BATCH).save(log_path)
    new.unpersist()


def run_card_ingest(spark: SparkSession, source_dir: str, raw_path: str, log_path: str, checkpoint: str,
                    staging_root: str, files_per_batch: int = 1, query_name: str = "stream") -> None:
    """Load every available card-file batch; rerunning after a stop resumes from ``checkpoint``."""
    q = (
        card_stream(spark, source_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(
            lambda df, bid: ingest_batch(df, bid, raw_path, log_path, staging_root, query_name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return _read_or_empty(spark, raw_path, RAW_SCHEMA).drop(DAY, BATCH)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return _read_or_empty(spark, log_path, LOG_SCHEMA).drop(BATCH)
