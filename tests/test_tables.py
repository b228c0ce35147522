import datetime as dt
import time

from pyspark.sql import functions as F

from agentfold.session import configure
from agentfold.sources import tables as T


def test_scan_prunes_days_and_honours_half_open_range(spark, scratch):
    rows = [(i, dt.datetime(2025, 1, 1 + i // 3, 8 * (i % 3))) for i in range(12)]
    df = spark.createDataFrame(rows, "id int, ts timestamp")
    path = f"{scratch}/t"
    T.write_table(df, path, "ts", mode="overwrite")
    got = T.read_table(spark, path, schema="id int, ts timestamp", start="2025-01-02 00:00:00",
                       end="2025-01-03 08:00:00", day_of="ts")
    assert sorted(r.id for r in got.collect()) == [3, 4, 5, 6]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_day" in plan


def test_replace_days_empties_a_day_and_compaction_keeps_rows(spark, scratch):
    rows = [(i, dt.datetime(2025, 1, 1 + i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "id int, ts timestamp")
    path = f"{scratch}/t"
    T.write_table(df, path, "ts", mode="overwrite", max_records_per_file=1, cluster=False)
    stored = T.read_table(spark, path, schema="id int, ts timestamp", keep_day=True)
    day1 = stored.filter(F.col(T.DAY) == dt.date(2025, 1, 1)).select(T.DAY).distinct()
    T.replace_days(spark, stored.filter("id < 0").drop(T.DAY), path, "ts", day1, staging_root=scratch)
    after = T.read_table(spark, path, schema="id int, ts timestamp")
    assert sorted(r.id for r in after.collect()) == sorted(i for i in range(30) if i % 3 != 0)
    before_files = T.partition_stats(spark, path, "id int, ts timestamp").agg(F.sum("file_count")).first()[0]
    T.compact(spark, path, "ts", "id int, ts timestamp", staging_root=scratch)
    stats = T.partition_stats(spark, path, "id int, ts timestamp").collect()
    assert sum(r.row_count for r in stats) == 20
    assert sum(r.file_count for r in stats) < before_files


def test_compaction_makes_the_files_asked_for(spark, scratch):
    rows = [(i, dt.datetime(2025, 1, 1 + 4 * (i % 2))) for i in range(400)]
    path, schema = f"{scratch}/t", "id int, ts timestamp"
    T.write_table(spark.createDataFrame(rows, schema), path, "ts", mode="overwrite", max_records_per_file=20)
    for files in (3, 1):
        T.compact(spark, path, "ts", schema, staging_root=scratch, files_per_day=files)
        assert [(r.row_count, r.file_count) for r in T.partition_stats(spark, path, schema).collect()] == [(200, files)] * 2


def test_no_shuffle_files_stay_once_a_table_is_stored(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    T.stored(configure(spark).range(1000).repartition(3, "id"), "spread")
    for _ in range(50):  # They are removed in the background.
        if not files() - before:
            break
        time.sleep(0.2)
    assert not files() - before
