from collections import deque

from pyspark.sql import functions as F

from agentfold.operators import graph as G
from agentfold.operators import marts as M
from agentfold.operators import children as C
from agentfold.operators import history as H
from agentfold.operators import events as E
from tests.helpers import card, landed, sorted_rows, ts


def _core(spark, rows):
    raw = landed(spark, rows)
    empty_assess = spark.createDataFrame([], "risk_assessment_id string, agent_id string, assessment_ts timestamp, "
                                         "blended_risk_score decimal(10,2), blended_risk_class string, aivss_score decimal(10,2), "
                                         "aivss_class string, regulatory_risk_score decimal(10,2), regulatory_risk_class string, "
                                         "state_name string, summary string, is_current boolean")
    events = spark.createDataFrame([], "governance_event_id string, agent_id string, event_type string, "
                                   "event_ts timestamp, status string")
    core = {"agents": H.load_agents_history(raw), "agent_configurations": H.load_configurations_history(raw),
            "agent_risk_assessments": empty_assess, "agent_governance_events": events}
    for t in ("agent_tools", "agent_data_sources", "agent_business_applications", "agent_business_processes",
              "agent_ai_models"):
        core[t] = G.materialize(C.extract_child(raw, t))
    return core


def test_counts_do_not_multiply_and_flags_are_tri_state(spark):
    # Made-up agents: x1 has 2 tools and 3 sources; x2 nothing; x3 one source with an unknown flag.
    x1 = card("x1", tools=[{"tool_id": "a"}, {"tool_id": "b"}],
              data_sources=[{"relationship_id": "e1", "contains_pii": None},
                            {"relationship_id": "e2", "contains_pii": False},
                            {"relationship_id": "e3", "contains_pii": True, "contains_phi": False}],
              ai_models=[{"ai_model_id": "m1", "is_primary_model": True, "model_name": "old"},
                         {"ai_model_id": "m2", "is_primary_model": True, "model_name": "new"}])
    rows = [("c1", "r1", ts(1), x1), ("c2", "r1", ts(1), card("x2")),
            ("c3", "r1", ts(1), card("x3", data_sources=[{"relationship_id": "e9"}]))]
    out = {r.agent_id: r for r in M.agent_360(_core(spark, rows), "2025-02-01 00:00:00").collect()}
    assert (out["x1"].tool_count, out["x1"].data_source_count) == (2, 3)
    assert (out["x1"].contains_pii, out["x1"].contains_phi, out["x1"].contains_pci) == (True, False, None)
    assert out["x1"].primary_ai_model_name == "new"  # equal times: greater id wins
    assert (out["x2"].tool_count, out["x2"].contains_pii) == (0, None)
    assert out["x3"].contains_pii is None


def test_latest_event_prefers_time_then_id(spark):
    ev = spark.createDataFrame([
        ("e1", "x1", "t", ts(1), "open"), ("e2", "x1", "t", ts(1), "closed"), ("e3", "x1", "t", None, "late")],
        "governance_event_id string, agent_id string, event_type string, event_ts timestamp, status string")
    assert E.latest_event(ev).first().status == "closed"


def test_lineage_tree_cycles_and_missing_parents(spark):
    ds = spark.createDataFrame([
        ("x1", "a", None), ("x1", "b", "a"), ("x1", "c", "b"), ("x1", "d", "zz"),
        ("x1", "s", "s"), ("x1", "p", "q"), ("x1", "q", "p"), ("x1", "r", "q"), ("x2", "b", "a")],
        "agent_id string, relationship_id string, parent_relationship_id string")
    got = {(r.agent_id, r.relationship_id): (r.root_relationship_id, r.depth, r.path)
           for r in G.lineage_tree(ds).collect()}
    assert got[("x1", "c")] == ("a", 2, ["a", "b", "c"])
    assert got[("x1", "d")] == ("d", 0, ["d"])
    assert got[("x2", "b")] == ("b", 0, ["b"])  # the parent belongs to another agent
    for k in ("s", "p", "q", "r"):
        assert got[("x1", k)] == (None, None, None)


def _bfs(edges, start, max_depth=None):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    seen, out, q = set(), {}, deque([(start, 0)])
    while q:
        node, h = q.popleft()
        if max_depth is not None and h >= max_depth:
            continue
        for n in adj.get(node, ()):
            if n not in seen:
                seen.add(n)
                out[n] = h + 1
                q.append((n, h + 1))
    return out


def test_reach_matches_breadth_first_search(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "y"), ("e", "f")]
    df = spark.createDataFrame(edges, "src string, dst string")
    starts = spark.createDataFrame([("a",), ("x",)], "start string")
    for depth in (2, None):
        got = {(r.start, r.node): r.hops for r in G.reach(df, starts, depth).collect()}
        want = {(s, n): h for s in ("a", "x") for n, h in _bfs(edges, s, depth).items()}
        assert got == want


def test_reach_from_each_start_keeps_bits_instead_of_pairs(spark, monkeypatch):
    # A made-up ring of 40 objects with a side branch: each reaches all others.
    edges = [(f"o{i}", f"o{(i + 1) % 40}") for i in range(40)] + [("o3", "leaf"), ("o3", "leaf")]
    df = spark.createDataFrame(edges, "src string, dst string")
    starts = df.select(F.col("src").alias("start"))
    written = []
    keep = G.materialize
    monkeypatch.setattr(G, "materialize", lambda rows: written.append(keep(rows)) or written[-1])
    for depth in (3, 50):
        got = [tuple(r) for r in G.reach_from_each(df, starts, depth).collect()]
        want = [(s, n, h) for s in {e[0] for e in edges} for n, h in _bfs(edges, s, depth).items()]
        assert sorted(got) == sorted(want)
    assert max(rows.count() for rows in written) <= 41


def test_components_match_union_find(spark):
    ds = spark.createDataFrame([
        ("b", "o1", "o2"), ("a", "o2", None), ("c", "o3", "o4"), ("d", "o4", "o5"), ("e", None, None),
        ("f", "o9", "o9")], "agent_id string, source_object_id string, target_object_id string")
    got = {r.agent_id: (r.group_id, r.group_size) for r in G.shared_object_groups(ds).collect()}
    assert got == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 2), "d": ("c", 2), "e": ("e", 1), "f": ("f", 1)}


def test_lineage_from_the_nearest_seed_has_one_row_for_each_object(spark):
    # Made-up objects: a and b hold personal data; a -> b -> c -> d, and c leads back to a.
    edges = [("a", "b", True), ("b", "c", True), ("c", "d", False), ("c", "a", False), ("x", "y", False)]
    ds = spark.createDataFrame([(*e, None, None) for e in edges], "source_object_id string, target_object_id string, "
                               "contains_pii boolean, contains_phi boolean, contains_pci boolean")
    nearest = G.lineage_reach_sensitive(ds, each_seed=False).collect()
    assert sorted(map(tuple, nearest)) == [("a", 2), ("b", 1), ("c", 1), ("d", 2)]
    assert {r.object_id for r in G.lineage_reach_sensitive(ds).collect()} == {r.object_id for r in nearest}
