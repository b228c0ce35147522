import datetime as dt

from pyspark.sql import functions as F

from agentfold.operators import events as E
from agentfold.streaming import events as S
from tests.helpers import sorted_rows


def _land(spark, src, dst, prefix):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(src)
    fs = path.getFileSystem(conf)
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.endswith(".parquet"):
            target = jvm.org.apache.hadoop.fs.Path(f"{dst}/{prefix}-{name}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, st.getPath(), fs, target, False, conf)


def test_event_stream_survives_restart_and_replays(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/odd/governance_events.parquet")
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    cut = days[len(days) // 2]
    src = f"{scratch}/landing"
    # files arrive in received order, a few days of feed each
    bounds = [days[0], days[len(days) // 4], cut, days[3 * len(days) // 4], days[-1] + dt.timedelta(days=1)]
    for i in range(4):
        part = feed.filter((F.to_date("received_at") >= bounds[i]) & (F.to_date("received_at") < bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{scratch}/part{i}")
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    for i in range(2):
        _land(spark, f"{scratch}/part{i}", src, f"p{i}")
    S.run_event_append(spark, src, log, ckpt, max_files_per_trigger=1, glob="*.parquet")
    # the query stops; more files land; a restart from the same checkpoint picks up only the new files
    for i in range(2, 4):
        _land(spark, f"{scratch}/part{i}", src, f"p{i}")
    S.run_event_append(spark, src, log, ckpt, max_files_per_trigger=1, glob="*.parquet")
    got = S.read_log(spark, log).drop("created_ts")
    want = E.append_governance_events(feed).drop("created_ts")
    assert sorted_rows(got, want.columns) == sorted_rows(want)
    # replaying the last micro-batch (id 3, the fourth file) rewrites its own partitions: nothing is added
    batch = spark.read.parquet(f"{scratch}/part3")
    S.append_new_events(batch, 3, log)
    assert S.read_log(spark, log).count() == want.count()
