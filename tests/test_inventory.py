"""Building the inventory, and keeping it up to date day by day. All agents, events and assessments are made up."""

import datetime as dt
import json
import random

import pytest

from agentfold.operators.conform import conform
from agentfold.plans import refresh as R
from agentfold.schemas import TABLES
from agentfold.sources.catalog import Inventory
from tests.helpers import CARD_FILES_SCHEMA, sorted_rows, ts


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Feeds of six days; some cards, events and assessments arrive late, again or changed."""
    r, root = random.Random(4), str(tmp_path_factory.mktemp("feeds"))
    runs, cards = [], []
    for i in range(12):
        day = i // 2
        runs.append((f"r{i}", "loader", "1.0", "test", ts(day, 6 * (i % 2 + 1)), None))
        for k in range(4):
            agent = f"a{r.randint(0, 3)}"
            card = {"agent_id": agent, "agent_name": r.choice("AB"), "configuration": {"autonomy_level": r.choice("xy")},
                    "tools": [{"tool_id": t, "tool_name": r.choice("mn")} for t in r.sample("tuv", 2)],
                    "ai_use_cases": [{"identifier": "u1", "inherent_risk_classification_score": r.randint(0, 9)}],
                    "mcp_servers": [{"identifier": "s1", "resources": [{"identifier": r.choice("pq")}]}]}
            text = json.dumps(card) if r.random() < 0.9 else "{"
            landed = ts(max(0, day - r.choice([0, 0, 2])), r.randint(0, 5))
            cards.append((f"/cards/{i}-{k}.json", f"{i}-{k}.json", "test", f"r{i}", landed, text))
    events = [(f"e{r.randint(0, 40)}", f"a{r.randint(0, 4)}", "incident", ts(d - r.randint(0, 2), i), "x", r.choice(["open", "closed"]),
               None, ts(d, i)) for d in range(6) for i in range(9)]
    scores = [(f"s{r.randint(0, 8)}", f"a{r.randint(0, 3)}", "n", "n", ts(d), r.randint(0, 9), ts(d, i)) for d in range(6) for i in range(4)]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    write("card_files", cards, CARD_FILES_SCHEMA)
    write("ingestion_runs", runs, "run_id string, pipeline_name string, pipeline_version string, source_system string, "
                                  "started_at timestamp, completed_at timestamp")
    write("governance_events", events, "governance_event_id string, agent_id string, event_type string, event_ts timestamp, "
                                       "actor_name string, status string, notes string, received_at timestamp")
    spark.createDataFrame(scores, "risk_assessment_id string, agent_id string, assessment_name string, assessor_name string, "
                          "assessment_ts timestamp, score int, received_at timestamp").selectExpr(
        "*", "cast(score as decimal(10,2)) blended_risk_score", "'Low' blended_risk_class", "cast(null as decimal(10,2)) aivss_score",
        "'Low' aivss_class", "cast(null as decimal(10,2)) regulatory_risk_score", "'Low' regulatory_risk_class",
        "'Draft' state_name", "'' summary").drop("score").write.parquet(f"{root}/risk_assessment_feed.parquet")
    write("risk_bands", [("Low", 0), ("High", 7)], "class_name string, lower_bound int")
    return root


def contents(inventory):
    return {t: sorted_rows(inventory.read(t)) for t in TABLES}


def test_stopped_days_end_like_a_full_build(spark, feeds, scratch, monkeypatch):
    full = Inventory(spark, f"{scratch}/full", "full_").create()
    R.refresh(full, feeds, "2025-01-07 00:00:00")
    daily = Inventory(spark, f"{scratch}/daily", "daily_").create()
    R.refresh(daily, feeds, "2025-01-03 00:00:00")
    publish = R.Refresh.publish

    def stopping(table):
        def stopped(self, name, staged):
            if name == table:
                raise RuntimeError("stopped")
            publish(self, name, staged)
        return stopped

    for table in ("agent_card_json", "agent_tools", "agent_360"):
        monkeypatch.setattr(R.Refresh, "publish", stopping(table))
        with pytest.raises(RuntimeError):
            R.refresh(daily, feeds, "2025-01-05 00:00:00")
    monkeypatch.setattr(R.Refresh, "publish", publish)
    # The next day finishes the one that was stopped.
    R.refresh(daily, feeds, "2025-01-07 00:00:00")
    want, got = contents(full), contents(daily)
    for table in TABLES:
        if TABLES[table].layer == "curated":
            days = {row[TABLES[table].columns.index("snapshot_ts")] for row in got[table]}
            assert days == {ts(2), ts(4), ts(6)}
            got[table] = [row for row in got[table] if ts(6) in row]
        assert got[table] == want[table], table
        assert want[table] or table not in ("agents", "agent_tools", "agent_resource", "agent_ai_use_cases")
    R.refresh(daily, feeds, "2025-01-07 00:00:00")
    assert contents(daily)["agent_360"][0] is not None
    with pytest.raises(ValueError):
        R.refresh(daily, feeds, "2025-01-04 00:00:00")


def test_building_again_changes_no_count(spark, feeds, scratch):
    first = R.build_inventory(spark, feeds, "2025-01-07 00:00:00", Inventory(spark, scratch, "one_"))
    rows = sorted_rows(first)
    assert len(rows) == 25 and sum(r[4] for r in rows) > 100
    # Another session finds the tables by their folder.
    assert sorted_rows(R.build_inventory(spark, feeds, "2025-01-07 00:00:00", Inventory(spark, scratch, "two_"))) == rows


def test_conform_loses_no_row(spark):
    rows = spark.createDataFrame([("a", "1.239"), ("b", "much"), ("c", None)], "agent_id string, blended_risk_score string")
    good, bad = conform(rows, "agent_ai_use_cases")
    assert good.columns == TABLES["agent_ai_use_cases"].columns
    assert [(r.agent_id, str(r.blended_risk_score)) for r in good.collect()] == [("a", "1.24"), ("c", "None")]
    assert [tuple(r) for r in bad.collect()] == [("b", "much", ["blended_risk_score"])]
