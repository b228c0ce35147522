import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from agentfold.operators import history as H
from agentfold.operators import ingest as I
from agentfold.operators.sequence import sequence
from agentfold.plans.incremental import apply_history
from tests.helpers import card, files, sorted_rows, ts


def test_late_card_splits_a_version(spark):
    # Made-up agent: A at t1, A at t3, then a late B at t2 gives A, B, A.
    a, b = card("x1", agent_name="A"), card("x1", agent_name="B")
    cf = files(spark, [("c1", "r1", ts(1), a), ("c3", "r2", ts(3), a), ("c2", "r3", ts(2), b)])
    hist = H.load_agents_history(I.land_cards(cf)).orderBy("valid_from_ts").collect()
    assert [(r.agent_name, r.valid_from_ts, r.valid_to_ts, r.is_current) for r in hist] == [
        ("A", ts(1), ts(2), False), ("B", ts(2), ts(3), False), ("A", ts(3), None, True)]


def test_incremental_equals_full_rebuild(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        agent = f"x{rnd.randint(1, 4)}"
        rows.append((f"c{i:03d}", f"r{i // 10}", ts(rnd.randint(0, 20), rnd.randint(0, 23)),
                     card(agent, agent_name=rnd.choice("AB"), configuration={"autonomy_level": rnd.choice("xy")})))
    full = H.load_agents_history(I.land_cards(files(spark, rows)))
    for cut in (2, 4):
        stored = I.land_cards(files(spark, [r for r in rows if int(r[1][1:]) < cut]))
        batch = I.land_cards(files(spark, [r for r in rows if int(r[1][1:]) >= cut]))
        touched = I.loaded_cards(batch).select("agent_id").distinct()
        untouched = H.load_agents_history(stored).join(touched, "agent_id", "left_anti")
        result = untouched.unionByName(apply_history(stored, batch))
        assert sorted_rows(result) == sorted_rows(full)


def test_sequence_matches_window(spark):
    rnd = random.Random(5)
    data = [(f"k{rnd.randint(0, 3)}", rnd.randint(0, 500), i) for i in range(300)]
    df = spark.createDataFrame(data, "k string, t int, id int")
    got = sequence(df, ["k"], ["t", "id"], (F.col("t") / 50).cast("int"), prev={"id": "p"}, nxt={"id": "n"})
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", "t", "id", F.row_number().over(w).cast("long").alias("pos"),
                     F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n"))
    assert sorted_rows(got, ["k", "t", "id", "pos", "p", "n"]) == sorted_rows(want)


def test_as_of_boundary_takes_later_version(spark):
    a, b = card("x1", agent_name="A"), card("x1", agent_name="B")
    hist = H.load_agents_history(I.land_cards(files(spark, [("c1", "r1", ts(1), a), ("c2", "r1", ts(2), b)])))
    at_boundary = H.as_of(hist, ts(2).strftime("%Y-%m-%d %H:%M:%S")).collect()
    assert [r.agent_name for r in at_boundary] == ["B"]


def test_assessment_versions(spark):
    schema = ("risk_assessment_id string, agent_id string, assessment_name string, assessor_name string, "
              "assessment_ts timestamp, blended_risk_score decimal(10,2), blended_risk_class string, "
              "aivss_score decimal(10,2), aivss_class string, regulatory_risk_score decimal(10,2), "
              "regulatory_risk_class string, state_name string, summary string, received_at timestamp")
    from decimal import Decimal as D
    base = ["ra1", "x1", "review", "someone", ts(1), D("4.00"), "Medium", D("3.00"), "Low", D("5.00"), "Medium",
            "Draft", None]
    changed = list(base)
    changed[11] = "Approved"
    feed = spark.createDataFrame([tuple(base + [ts(1)]), tuple(base + [ts(1)]), tuple(changed + [ts(2)]),
                                  tuple(base + [ts(3)])], schema)
    v = H.load_risk_assessments(feed).orderBy("valid_from_ts").collect()
    assert [(r.state_name, r.is_current) for r in v] == [("Draft", False), ("Approved", False), ("Draft", True)]


def test_join_as_of_matches_interval_join(spark):
    rnd = random.Random(11)
    versions = []
    for k in ("a", "b"):
        t = 0
        starts = sorted(rnd.sample(range(0, 24 * 20), 15))
        for i, st in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            versions.append((k, ts(0, st), ts(0, end) if end is not None else None, f"{k}{i}"))
    hist = spark.createDataFrame(versions, "agent_id string, valid_from_ts timestamp, valid_to_ts timestamp, v string")
    facts = [(f"e{i}", rnd.choice(["a", "b", "c", None]), ts(0, rnd.randint(-5, 24 * 21)) if i % 9 else None)
             for i in range(200)] + [("edge", "a", versions[3][1])]
    fdf = spark.createDataFrame(facts, "id string, agent_id string, t timestamp")
    got = {r.id: r.v for r in H.join_as_of(fdf, hist, "agent_id", "t", {"v": "v"}).collect()}
    want = {}
    for fid, k, t in facts:
        want[fid] = next((v for kk, f, to, v in versions if kk == k and t is not None and f <= t
                          and (to is None or t < to)), None)
    assert got == want
