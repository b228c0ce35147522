"""Known answers for event counts, list texts and status changes. All rows are made up."""

import datetime as dt
import subprocess
import sys
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import functions as F

from agentfold.functions.json import string_items
from agentfold.operators import events as E
from agentfold.operators import history, inventory, reports
from agentfold.operators.children import extract_child, extract_resources
from agentfold.operators.graph import materialize
from agentfold.sources import tables
from agentfold.streaming import events as S
from tests.helpers import card, landed, ts


def test_jobs_import_without_a_session():
    code = "from agentfold.plans import incremental, jobs, maintenance, snapshots, streams"
    subprocess.run([sys.executable, "-c", code], check=True, cwd=Path(__file__).resolve().parents[1])


def test_list_texts(spark):
    texts = ['["a", " b "]', '["a"] , b', "[1,2]", "a, ,b", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", string_items(F.col("t")).alias("x")).orderBy("i").collect()
    assert [r.x for r in got] == [["a", "b"], ['["a"]', "b"], ["[1", "2]"], ["a", "b"], [], None]


def test_days_with_few_agents_are_exact(spark):
    rows = [(f"agent-{d}-{i}", dt.datetime(2025, 1, 1 + d)) for d in range(20) for i in range(99)]
    feed = spark.createDataFrame(rows, "agent_id string, event_ts timestamp")
    assert {r.active_agents for r in E.approx_daily_active_agents(feed).collect()} == {99}


def _feed(spark, rows):
    return spark.createDataFrame([(i, "a", "incident", at, "x", s, None, got) for i, at, got, s in rows], S.FEED_SCHEMA)


def test_window_counts_do_not_depend_on_batches(spark, scratch):
    day = dt.datetime(2025, 3, 1)
    hour = dt.timedelta(hours=1)
    rows = [(f"e{i}", day + (i % 5) * 24 * hour, day + (i % 5) * 24 * hour + (i % 3) * 20 * hour, "open") for i in range(60)]
    rows += [("far", day + 5000 * hour, day, "open"), *rows[:7]]
    for n, files in enumerate((1, 4)):
        for k in range(files):
            part = _feed(spark, rows[k * len(rows) // files:(k + 1) * len(rows) // files])
            Path(f"{scratch}/{n}").mkdir(exist_ok=True)
            parquet.write_table(part.toArrow(), f"{scratch}/{n}/governance_events{k}.parquet")
        for _ in range(2):
            S.run_window_counts(spark, f"{scratch}/{n}", f"{scratch}/log{n}", f"{scratch}/counts{n}", f"{scratch}/ck{n}", 1)
    one, four = (sorted(map(tuple, S.read_counts(spark, f"{scratch}/counts{n}").collect())) for n in (0, 1))
    assert one == four and sum(r[-1] for r in one) == 41


def test_versions_that_start_at_one_instant(spark):
    # Two made-up cards of one agent landed at the same instant; the second one counts from then on.
    versions = spark.createDataFrame(
        [("a", "x", ts(0), ts(2)), ("a", "y", ts(2), ts(2)), ("a", "z", ts(2), ts(4)), ("a", "w", ts(4), None)],
        "agent_id string, memory_type string, valid_from_ts timestamp, valid_to_ts timestamp")
    facts = spark.createDataFrame([(i, "a", ts(i)) for i in range(6)], "id int, agent_id string, at timestamp")
    for _ in range(2):
        found = history.join_as_of(facts, versions, "agent_id", "at", {"memory_type": "m"}).orderBy("id").collect()
        assert "".join(r.m for r in found) == "xxzzww"
        versions = versions.orderBy(F.col("memory_type").desc())
    assert inventory._overlapping_pairs(versions, "agent_id").first()[0] == 0
    for name, _ in history.CONFIG_FIELDS:
        if name != "memory_type":
            versions = versions.withColumn(name, F.lit(None).cast("string"))
    log = reports.config_change_log(versions).collect()
    assert [r.changed_columns for r in log] == [["memory_type"]] * 3


def test_hosts_and_times_of_servers(spark):
    urls = {"http://my_server.local:80/x": "my_server.local", "https://u:p@Host.example/a@b": "host.example", "https://[::1]:8/x": "[::1]",
            "no url": None, None: None}
    cards = [(f"c{i}", "r", ts(i), card(f"a{i}", mcp_servers=[{"identifier": f"s{i}", "url": u, "last_updated_ts": t}]))
             for i, (u, t) in enumerate(zip(urls, ["10:30", "2025-01-02T10:30:00Z", "soon", None, "2025-01-02"]))]
    raw = landed(spark, cards)
    servers = materialize(extract_child(raw, "agent_mcp_servers"))
    times = {r.identifier: r.last_updated_ts for r in servers.collect()}
    assert times == {"s0": None, "s1": ts(1, 10).replace(minute=30), "s2": None, "s3": None, "s4": ts(1)}
    others = [materialize(extract_child(raw, t)) for t in ("agent_tools", "agent_prompt_templates")]
    found = inventory.server_inventory(servers, *others, extract_resources(raw)).collect()
    assert {r.server_id: r.host for r in found} == {f"s{i}": h for i, h in enumerate(urls.values())}


def test_rows_without_a_day_are_replaced(spark, scratch):
    rows = spark.createDataFrame([(1, None), (2, ts(0))], "id int, ts timestamp")
    tables.write_table(rows, f"{scratch}/t", "ts")
    days = spark.createDataFrame([(None,)], "_day date")
    for new, left in (([(3, None)], [2, 3]), ([], [2])):
        tables.replace_days(spark, spark.createDataFrame(new, rows.schema), f"{scratch}/t", "ts", days, scratch)
        assert sorted(r.id for r in tables.read_table(spark, f"{scratch}/t", "id int, ts timestamp").collect()) == left
