from pyspark.sql import functions as F

from agentfold.operators import ingest as I
from tests.helpers import card, files, ts


def test_statuses_follow_card_order(spark):
    # Made-up agents and payloads: A, A, B, A loads, resends, loads, loads (a revert loads).
    a, b = card("x1", agent_name="A"), card("x1", agent_name="B")
    cf = files(spark, [
        ("c1.json", "r1", ts(1), a), ("c2.json", "r1", ts(2), a), ("c3.json", "r2", ts(3), b),
        ("c4.json", "r2", ts(4), a), ("c4.json", "r2", ts(4), a),  # exact re-listing counts once
        ("bad1.json", "r2", ts(5), '{"agent_id":'), ("bad2.json", "r2", ts(5), "[1]"),
        ("bad3.json", "r2", ts(5), '{"agent_id": ""}'), ("bad4.json", "r2", ts(5), '{"agent_id": 7}'),
        ("bad5.json", "r2", ts(5), '{"agent_id":"x1"} trailing'),
    ])
    raw = I.land_cards(cf)
    got = {r["source_file_name"]: (r["load_status"], r["load_error_message"]) for r in raw.collect()}
    assert got == {
        "c1.json": ("LOADED", None), "c2.json": ("DUPLICATE", None), "c3.json": ("LOADED", None),
        "c4.json": ("LOADED", None), "bad1.json": ("FAILED", "invalid_json"),
        "bad2.json": ("FAILED", "not_an_object"), "bad3.json": ("FAILED", "missing_agent_id"),
        "bad4.json": ("FAILED", "missing_agent_id"), "bad5.json": ("FAILED", "invalid_json"),
    }
    ids = raw.select(F.col("ingest_id"), F.sha2(F.concat_ws("|", "ingestion_run_id", "source_file_path"), 256))
    assert all(r[0] == r[1] for r in ids.collect())


def test_only_one_json_value_is_valid(spark):
    # Made-up payloads that would close or extend a list or an object around them.
    bad = ["1,2", "1],[2", '1}, {"a":2', '{"agent_id":"x1"},"x"', '{"agent_id":"x1","agent_id":"x2"}', "", " "]
    good = [' \n{"agent_id":"x1"} ', "1", "null"]
    rows = [(f"c{i}", "r1", ts(1), payload) for i, payload in enumerate(bad + good)]
    cards = I.read_cards(files(spark, rows))
    assert {r.payload_json_text for r in cards.filter("is_valid_json").collect()} == set(good)
    assert [r.agent_id for r in cards.filter("load_error_message is null").collect()] == ["x1"]


def test_run_log_counts(spark):
    cf = files(spark, [("c1.json", "r1", ts(1), card("x1")), ("c2.json", "r1", ts(1), "{")])
    runs = spark.createDataFrame(
        [("r1", "loader", "1.0", "test", ts(1), ts(1, 1)), ("r0", "loader", None, "test", ts(0), None)],
        "run_id string, pipeline_name string, pipeline_version string, source_system string, "
        "started_at timestamp, completed_at timestamp")
    log = {r["ingestion_run_id"]: r for r in I.summarize_runs(I.land_cards(cf), runs).collect()}
    assert (log["r1"].record_count, log["r1"].success_count, log["r1"].failure_count) == (2, 1, 1)
    assert (log["r1"].status, log["r1"].error_summary) == ("PARTIAL", "invalid_json")
    assert (log["r0"].file_count, log["r0"].record_count, log["r0"].status) == (0, 0, "SUCCESS")


def test_routing_does_not_parse_cards_again(spark):
    landed = I.land_cards(files(spark, [("c1.json", "r1", ts(1), card("x1"))]))
    assert "parse_json" not in landed._jdf.queryExecution().optimizedPlan().toString()
