"""Day-partitioned Parquet tables.

A table is a folder of Snappy Parquet files partitioned by ``_day``, the UTC
date of one timestamp column (``agent_resource`` is unpartitioned).  Writes
are Spark's own: append, or dynamic partition overwrite of the days being
replaced, always from a staged copy so that a table can be rewritten from
data read out of itself.  Day filters reach the scan as partition filters.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.schemas import TABLES
from agentfold.session import checkpoint_dir

DAY = "_day"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write: ``agentfold.work.dir``, else the checkpoint
    folder, else the warehouse folder."""
    d = spark.conf.get("agentfold.work.dir", None) or checkpoint_dir(spark)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job (never reused, so runs cannot collide)."""
    return f"{work_root(spark)}/agentfold-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage, survives the loss of executors, gives later joins the true size, and lets them read only the
    columns that they need. ``rows_per_file`` (0: any number) bounds how many rows a task holds at once, if rows are large.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{TABLES[name].layer}/{name}"


def with_day(df: DataFrame, day_of: str | None) -> DataFrame:
    return df if day_of is None else df.withColumn(DAY, F.to_date(F.col(day_of)))


def _writer(df: DataFrame, day_of: str | None, max_records_per_file: int | None = None):
    w = df.write.format("parquet").option("compression", "snappy")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    return w.partitionBy(DAY) if day_of is not None else w


def write_table(df: DataFrame, path: str, day_of: str | None, mode: str = "append",
                max_records_per_file: int | None = None, cluster: bool = True) -> None:
    """Write rows to a table; with ``cluster`` rows are grouped by day first so each day gets few files."""
    data = with_day(df, day_of)
    if day_of is not None and cluster:
        data = data.hint("rebalance", DAY)
    _writer(data, day_of, max_records_per_file).mode(mode).save(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None, start=None, end=None,
               day_of: str | None = None, keep_day: bool = False) -> DataFrame:
    """Read a table, optionally only ``start <= day_of < end``, opening only the days in range."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema + f", {DAY} date")
    df = reader.load(path)
    if start is not None or end is not None:
        if day_of is None:
            raise ValueError("a time range needs the partition column")
        ts = F.col(day_of)
        if start is not None:
            s = F.lit(start).cast("timestamp")
            df = df.filter((F.col(DAY) >= F.to_date(s)) & (ts >= s))
        if end is not None:
            e = F.lit(end).cast("timestamp")
            df = df.filter((F.col(DAY) <= F.to_date(e)) & (ts < e))
    return df if keep_day or DAY not in df.columns else df.drop(DAY)


@dataclass(frozen=True)
class Staged:
    """The new content of some days of a table, written to ``folder`` but not yet in place.

    ``emptied`` are days that end up without rows. None stands for rows without a day.
    """

    folder: str
    days: list[dt.date | None]
    emptied: list[dt.date | None]


def _days(rows: DataFrame) -> set[dt.date | None]:
    """The days of ``rows``: calendar-sized metadata."""
    return {r[0] for r in rows.select(DAY).distinct().collect()}


def _of_days(rows: DataFrame, days: set[dt.date | None]) -> DataFrame:
    known = [d for d in days if d is not None]
    return rows.filter(F.col(DAY).isin(known) | (F.col(DAY).isNull() & F.lit(None in days)))


def stage(spark: SparkSession, rows: DataFrame, day_of: str | None, staging_root: str, kept: DataFrame | None = None,
          days: DataFrame | None = None) -> Staged:
    """Write the new content of a table's days to a new folder: ``rows``, and those of ``kept`` on the days concerned.

    These are the days of ``rows`` and ``days``. ``kept`` and ``days`` have the column of the day. A table without days
    (``day_of`` is None) is staged whole.
    """
    folder = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
    if day_of is None:
        rows.write.parquet(folder)
        return Staged(folder, [], [])
    _writer(with_day(rows, day_of).hint("rebalance", DAY), day_of).save(folder)
    schema = with_day(rows, day_of).schema
    concerned = filled = _days(spark.read.schema(schema).parquet(folder))
    if days is not None:
        concerned = filled | _days(days)
    if kept is not None and concerned:
        _writer(_of_days(kept, concerned).select(*schema.names).hint("rebalance", DAY), day_of).mode("append").save(folder)
        filled = _days(spark.read.schema(schema).parquet(folder)) if concerned != filled else filled
    in_order = lambda found: sorted(found, key=lambda d: (d is not None, d))
    return Staged(folder, in_order(concerned), in_order(concerned - filled))


def publish(spark: SparkSession, staged: Staged, path: str, schema: str, day_of: str | None,
            files_per_day: int | None = None) -> None:
    """Put staged days in the place of those that the table at ``path`` has. Doing it again changes nothing.

    A day without rows becomes an empty partition. ``files_per_day`` fixes the number of files that a day's rows are
    spread over; by default it follows their size.
    """
    reader = spark.read.format("parquet")
    if day_of is None:
        reader.schema(schema).load(staged.folder).write.mode("overwrite").parquet(path)
        return
    rows = reader.schema(f"{schema}, {DAY} date").load(staged.folder)
    known = [d for d in staged.days if d is not None]
    if files_per_day and known:
        # One task for each file.
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_day)).cast("int")
        task = F.coalesce(F.datediff(DAY, F.lit(known[0])), F.lit(0)) * files_per_day + part
        rows = rows.repartitionById(((known[-1] - known[0]).days + 1) * files_per_day, task)
    _writer(rows, day_of).mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    for d in staged.emptied:
        name = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
        spark.createDataFrame([], schema).write.format("parquet").mode("overwrite").save(f"{path}/{DAY}={name}")


def replace_days(spark: SparkSession, rows: DataFrame, path: str, day_of: str, days: DataFrame,
                 staging_root: str, files_per_day: int | None = None) -> None:
    """Make the listed ``days`` of a table hold exactly ``rows`` (rows of other days are ignored).

    ``rows`` may be read from the table itself, as they are staged first. Rows without a day are replaced if ``days``
    holds a null.
    """
    # Fixed before the table changes under a lazy plan.
    wanted = _days(days)
    names = [f for f in rows.schema.fields if f.name != DAY]
    staged = stage(spark, _of_days(with_day(rows, day_of), wanted), day_of, staging_root, days=spark.createDataFrame(
        [(d,) for d in wanted], f"{DAY} date"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in names)
    publish(spark, staged, path, schema, day_of, files_per_day)


def compact(spark: SparkSession, path: str, day_of: str, schema: str, staging_root: str,
            days: DataFrame | None = None, files_per_day: int = 1) -> None:
    """Rewrite the given days (all by default) into ``files_per_day`` files each; rows are unchanged."""
    df = read_table(spark, path, schema=schema, keep_day=True)
    if days is not None:
        df = df.join(days.select(DAY).distinct(), DAY, "left_semi")
    day_list = df.select(DAY).distinct()
    replace_days(spark, df.drop(DAY), path, day_of, day_list, staging_root, files_per_day)


def partition_stats(spark: SparkSession, path: str, schema: str, extra=None) -> DataFrame:
    """Rows, files and extra aggregates per day partition of a table."""
    df = spark.read.format("parquet").schema(schema + f", {DAY} date").load(path)
    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col("_metadata.file_path")).alias("file_count")]
    return df.groupBy(F.col(DAY).alias("day")).agg(*aggs, *(extra or []))
