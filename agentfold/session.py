"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC days, adaptive execution with skew handling, and small batches for Python, as texts
# may be long. Cards are stored as one value each: taking them apart into columns costs more than it saves. Shuffle files go
# as soon as a table is written, rather than when the driver next collects garbage: jobs write many tables in a row.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The folders of some years' days are listed sooner than a job for it gets its turn among those that write tables.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1500",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}

# Cards and overviews shrink to a twentieth when shuffled, and a task sorts them unpacked.
CARD_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def configure(spark: SparkSession, more: dict[str, str] | None = None) -> SparkSession:
    """Apply the settings that change results (time zone), plans (AQE) or memory (batches), and ``more``."""
    for k, v in {**RECOMMENDED_CONF, **(more or {})}.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder to use: the cluster's own, else one under the (shared) warehouse folder."""
    d = checkpoint_dir(spark)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_agentfold_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d
