from agentfold.operators import children as C
from agentfold.operators import history as H
from agentfold.operators import ingest as I
from agentfold.operators.graph import materialize
from tests.helpers import card, files, landed, ts


def _tools(*tools):
    return list(tools)


def test_child_dating_and_replacement(spark):
    # Made-up cards: tool t1 present in all cards (changed once), t2 dropped then re-added.
    t1a = {"tool_id": "t1", "tool_name": "one"}
    t1b = {"tool_id": "t1", "tool_name": "uno"}
    t2 = {"tool_id": "t2", "tool_name": "two"}
    rows = [
        ("c1", "r1", ts(1), card("x1", tools=[t1a, t2])),
        ("c2", "r1", ts(2), card("x1", tools=[t1a])),
        ("c3", "r1", ts(3), card("x1", tools=[t1b, t2, {"tool_id": 5}, {"tool_id": "t2", "tool_name": "two!"}])),
        ("c4", "r1", ts(4), card("x1", tools=[t1b, {"tool_id": "t2", "tool_name": "two!"}])),
        ("d1", "r1", ts(1), card("x2", tools=[t2])),
        ("d2", "r1", ts(2), card("x2", tools=[])),
    ]
    out = {(r.agent_id, r.tool_id): r for r in C.extract_child(I.land_cards(files(spark, rows)), "agent_tools").collect()}
    assert set(out) == {("x1", "t1"), ("x1", "t2")}
    assert (out["x1", "t1"].tool_name, out["x1", "t1"].created_ts, out["x1", "t1"].updated_ts) == ("uno", ts(1), ts(3))
    assert (out["x1", "t2"].tool_name, out["x1", "t2"].created_ts, out["x1", "t2"].updated_ts) == ("two!", ts(3), ts(3))


def test_a_child_table_reads_only_its_own_list(spark):
    # Made-up card.
    cards = materialize(I.card_sequence(landed(spark, [("c1", "r1", ts(1), card("x1", tools=[{"tool_id": "t"}], memories=[]))])))
    scan = C.element_rows(cards, C.CHILDREN["agent_tools"]).select("tool_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_card:struct<tools:" in scan


def test_use_case_scores_and_quarantine(spark):
    cases = [{"identifier": "u1", "inherent_risk_classification_score": 3.14159},
             {"identifier": "u2", "inherent_risk_classification_score": " 2.5 "},
             {"identifier": "u3", "inherent_risk_classification_score": "high"},
             {"identifier": "u4", "residual_risk_classification_score": 1e12},
             {"identifier": "u5", "inherent_risk_classification_score": None}]
    raw = I.land_cards(files(spark, [("c1", "r1", ts(1), card("x1", ai_use_cases=cases))]))
    good = {r.identifier: r.inherent_risk_classification_score for r in
            C.extract_child(raw, "agent_ai_use_cases").collect()}
    assert {k: (str(v) if v is not None else None) for k, v in good.items()} == {"u1": "3.14", "u2": "2.50", "u5": None}
    bad = {(r.identifier, r.column_name, r.reason) for r in C.quarantine_bad_values(raw).collect()}
    assert bad == {("u3", "inherent_risk_classification_score", "not_a_number"),
                   ("u4", "residual_risk_classification_score", "out_of_range")}


def test_resources_follow_newest_describing_card(spark):
    s_old = {"identifier": "s1", "resources": [{"identifier": "r1", "tags": "a,b"}, {"identifier": "r2"}]}
    s_new = {"identifier": "s1", "resources": [{"identifier": "r1", "tags": "a,b"}]}
    rows = [("c1", "r1", ts(1), card("x1", mcp_servers=[s_old])), ("c2", "r1", ts(2), card("x2", mcp_servers=[s_new]))]
    res = C.extract_resources(I.land_cards(files(spark, rows))).collect()
    assert [(r.mcp_server_id, r.identifier, r.tags, r.created_ts) for r in res] == [("s1", "r1", "a,b", ts(1))]


def test_dating_does_not_parse_cards_again(spark):
    raw = I.land_cards(files(spark, [("c1", "r1", ts(1), card("x1", tools=[{"tool_id": "t1"}]))]))
    assert "parse_json" not in C.extract_child(raw, "agent_tools")._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_keys_of_a_card_need_no_shuffle(spark):
    # A made-up card: the last of equal keys counts, and both parts of a key do.
    models = [{"name": n, "version_number": v} for n, v in (("a", "1"), ("a", "1"), ("a", "2"), ("a", None), ("b", "1"))]
    cards = materialize(I.card_sequence(landed(spark, [("c1", "r1", ts(1), card("x1", llm_models=models))])))
    found = C.element_rows(cards, C.CHILDREN["agent_llm_models"])
    assert sorted((r["name"], r.version_number) for r in found.collect()) == [("a", "1"), ("a", "2"), ("b", "1")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_history_reads_cards_once(spark):
    raw = landed(spark, [("c1", "r1", ts(1), card("x1", agent_name="n"))])
    for load in (H.load_agents_history, H.load_configurations_history, H.load_identifications):
        assert "parse_json" not in load(raw)._jdf.queryExecution().optimizedPlan().toString()
