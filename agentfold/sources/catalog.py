"""The inventory's tables in the session catalog, over day-partitioned folders below one root.

Each layer is a namespace, each table an external one with the columns of :mod:`agentfold.schemas` and the hidden day.
Creating them again keeps what is there, and finds the days that earlier sessions stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.schemas import CORE, CURATED, RAW, TABLES
from agentfold.sources import tables as T

# Tables that are created or written at the same time.
AT_ONCE = 8


class Inventory:
    """All tables below ``root``. ``prefix`` goes before the names of the layers, if a catalog holds several inventories."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix

    def name(self, table: str) -> str:
        return f"`{self.prefix}{TABLES[table].layer}`.`{table}`"

    def path(self, table: str) -> str:
        return T.table_path(self.root, table)

    def create(self) -> "Inventory":
        for layer in (RAW, CORE, CURATED):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.prefix}{layer}`")
        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(self.create_table, TABLES))
        return self

    def create_table(self, table: str) -> None:
        spec = TABLES[table]
        columns, by_day = spec.ddl, ""
        if spec.day_of:
            columns, by_day = f"{columns}, {T.DAY} date", f"PARTITIONED BY ({T.DAY})"
        # The folder has to exist before the catalog can look for days in it.
        empty = self.spark.createDataFrame([], columns).write.mode("ignore")
        (empty.partitionBy(T.DAY) if spec.day_of else empty).parquet(self.path(table))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet {by_day} "
                       f"LOCATION '{self.path(table)}' TBLPROPERTIES ('parquet.compression' = 'snappy')")
        self.refresh(table)

    def refresh(self, table: str) -> None:
        """Let the catalog see the days and files that the table's folder holds now."""
        if TABLES[table].day_of:
            self.spark.catalog.recoverPartitions(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def read(self, table: str, keep_day: bool = False) -> DataFrame:
        rows = self.spark.table(self.name(table))
        return rows if keep_day else rows.drop(T.DAY)

    def report(self) -> DataFrame:
        """One row per table: its layer, columns, the column whose day partitions it, and its number of rows."""
        parts = [self.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.layer).alias("layer"), F.lit(table).alias("table_name"),
            F.lit(len(spec.columns)).cast("int").alias("column_count"),
            F.lit(spec.day_of).cast("string").alias("partition_source"), "row_count") for table, spec in TABLES.items()]
        return reduce(DataFrame.unionByName, parts)
