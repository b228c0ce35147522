"""Similar agents, shared components and changes between cards. All agents and cards are made up for the tests."""

import itertools
import json
import random

from agentfold.operators import changes, ingest, inventory, overlap
from agentfold.operators.children import extract_child
from agentfold.operators.graph import materialize
from agentfold.streaming import events as S
from tests.helpers import card, landed, sorted_rows, ts


def test_similar_sets_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    # Every set has "all", so that it alone brings no pair together.
    sets = {f"s{i:03d}": {"all", *r.sample("abcdefghijkl", r.randint(0, 6))} for i in range(150)}
    rows = spark.createDataFrame([(k, x) for k, v in sets.items() for x in [*v, "all"]], "id string, item string")
    for least in (0.5, 0.8):
        want = {(a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
                if len(x & y) / len(x | y) >= least}
        assert {tuple(row) for row in overlap.similar_sets(rows, least).collect()} == want and want


def test_component_impact_counts_once(spark):
    r = random.Random(8)
    agents = {f"a{i}": {"mcp_servers": [{"identifier": "hub"}], "tools": [{"tool_id": "t", "mcp_server_id": r.choice(["hub", "s2", None])}],
                        "ai_models": [{"ai_model_id": "m", "model_provider": r.choice("pq")}],
                        "data_sources": [{"relationship_id": "r", "source_object_id": r.choice("xy"), "target_object_id": "y"}],
                        "business_applications": [{"business_application_id": x, "criticality": r.choice(["low", " Critical "])}
                                                  for x in r.sample("ABC", r.randint(0, 3))],
                        "business_processes": [{"business_process_id": x} for x in r.sample("DE", r.randint(0, 2))]}
              for i in range(12)}
    raw = landed(spark, [(a, "r", ts(1), card(a, **c)) for a, c in agents.items()])
    tables = {t: materialize(extract_child(raw, t)) for t in ("agent_mcp_servers", "agent_tools", "agent_prompt_templates", "agent_ai_models",
                                                 "agent_data_sources", "agent_business_applications", "agent_business_processes")}
    users = {}
    for a, c in agents.items():
        for kind, x in [("mcp_server", "hub"), ("mcp_server", c["tools"][0]["mcp_server_id"]), ("data_object", "y"),
                        ("model_provider", c["ai_models"][0]["model_provider"]), ("data_object", c["data_sources"][0]["source_object_id"])]:
            if x:
                users.setdefault((kind, x), set()).add(a)
    want = set()
    for key, found in users.items():
        apps = [x for a in found for x in agents[a]["business_applications"]]
        want.add((*key, len(found), len({x["business_application_id"] for x in apps}),
                  len({x["business_application_id"] for x in apps if "Critical" in x["criticality"]}),
                  len({x["business_process_id"] for a in found for x in agents[a]["business_processes"]})))
    assert {tuple(row) for row in inventory.component_impact(tables).collect()} == want


def schema(**params):
    return {"properties": {n: {"type": t.strip("!")} for n, t in params.items()}, "required": [n for n, t in params.items() if "!" in t]}


def test_breaking_changes_of_tools(spark):
    tool = lambda s: [{"tool_id": "t", "input_schema": s}]
    first = schema(a="string", b="int!", c="int")
    cards = [
        ("1", card("x", tools=tool(first))), ("2", card("x", tools=tool(first))),
        ("3", json.dumps(json.loads(card("x", tools=tool(first))), indent=2)), ("4", card("x")),
        # a is gone, b has another type, c is required now; d is new and required, e is new and optional.
        ("5", card("x", tools=tool(schema(b="string!", c="int!", d="int!", e="int")))),
        ("6", card("x", tools=[{"tool_id": "t", "input_schema": "unreadable"}])),
    ]
    seq = materialize(ingest.card_sequence(landed(spark, [(n, "r", ts(int(n)), c) for n, c in cards])))
    got = [(r.changed_at.day - 1, r.parameter_name, r.change, r.old_type, r.new_type) for r in changes.tool_schema_changes(seq).collect()]
    assert sorted(got, key=str) == [
        (5, "a", "removed", "string", None), (5, "b", "type_changed", "int", "string"), (5, "c", "now_required", "int", "int"),
        (5, "d", "now_required", None, "int"), *[(6, n, "removed", t, None) for n, t in
                                                 (("b", "string"), ("c", "int"), ("d", "int"), ("e", "int"))]]


def test_agents_that_changed_back_are_unchanged(spark):
    a, b = ({"tools": [{"tool_id": "t", "tool_name": n}], "configuration": {"memory_type": n}} for n in "ab")
    cards = [("back", [a, b, a]), ("moved", [a, a, b]), ("late", [None, None, a]), ("empty", [None, None, {}]), ("same", [a, a, a])]
    rows = [(f"{name}{i}", "r", ts(2 * i), card(name, **c)) for name, found in cards for i, c in enumerate(found) if c is not None]
    seq = materialize(ingest.card_sequence(landed(spark, rows)))
    at = spark.createDataFrame([(name, ts(1)) for name, _ in cards] + [("unknown", ts(1))], "agent_id string, assessment_ts timestamp")
    got = {r.agent_id: r.changed_areas for r in changes.changed_since(seq, at).collect()}
    assert got == {"moved": ["configuration", "tools"], "late": ["configuration", "tools"]}


def test_alerts_survive_redeliveries_and_restarts(spark, scratch):
    settings = spark.createDataFrame(
        [("a", "high", False, ts(0), ts(5)), ("a", "high", True, ts(5), ts(5)), ("a", "low", True, ts(5), None)],
        "agent_id string, autonomy_level string, human_in_the_loop_flag boolean, valid_from_ts timestamp, valid_to_ts timestamp")
    row = lambda i, agent, at, kind="incident", status="open", got=9: (i, agent, kind, at, "x", status, None, ts(got))
    feed = [[row("1", "a", ts(1)), row("2", "a", ts(5)), row("3", None, ts(1)), row("4", "a", None), row("5", "a", ts(1), "approval")],
            [row("1", "a", ts(6), status="closed", got=10), row("6", "a", ts(2), got=40), row("7", "b", ts(2))]]
    folder = f"{scratch}/governance_events.parquet"
    args = settings, f"{scratch}/log", f"{scratch}/alerts", f"{scratch}/checkpoint"
    for part in feed:  # The feed is a folder of files that Spark wrote.
        spark.createDataFrame(part, S.FEED_SCHEMA).repartition(2).write.mode("append").parquet(folder)
        S.run_incident_alerts(spark, scratch, *args, max_files_per_trigger=1)
    S.raise_alerts(spark.createDataFrame(feed[1], S.FEED_SCHEMA), 9, *args[1:3], settings)
    got = sorted_rows(S.read_alerts(spark, args[2]))
    assert got == [("1", "a", ts(1), "open", "high", False), ("3", None, ts(1), "open", None, None),
                   ("4", "a", None, "open", None, None), ("6", "a", ts(2), "open", "high", False), ("7", "b", ts(2), "open", None, None)]
