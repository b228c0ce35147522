"""Operators on documents, against plain Python on small and odd rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from agentfold.llm import language_id as L
from agentfold.llm import line_dedup, near_duplicates, quality_rules, repeated_passages, source_mix
from tests.llm.helpers import DOCS, ODD, docs, prose


def test_repeated_lines_stay_in_the_last_document_only(spark):
    line = "A line of Text that is over forty characters long."
    texts = [f"{prose(i, 5)}\n {line} \nshort" for i in range(6)] + [line.lower() + "\n" + line, *ODD]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs(spark, texts), batches=3).collect()}
    assert len(got) == len(texts)
    for i in range(6):
        assert got[i].text == f"{prose(i, 5)}\nshort" and (got[i].n_lines, got[i].n_dropped) == (3, 1)
        assert got[i]._doc == "x"
    assert got[6].text == texts[6] and got[6].n_dropped == 0
    assert [got[i].text for i in range(7, len(texts))] == [t or "" for t in ODD]


def test_lines_in_too_few_documents_stay(spark):
    texts = ["a line that four documents hold, which is one too few"] * 4
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()} == {0}


def test_passages_are_removed_to_the_byte(spark):
    a, b = prose(1), prose(2)
    texts = [a, b, a[100:160] + b, "é" + a[200:249] + "é", a[300:350], b[:200] + "#" + b[200:], *ODD, "x" * 60]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        windows = [raw[j : j + 50] for j in range(len(raw) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen |= set(windows)
        want[i] = (len(gone), bytes(c for k, c in enumerate(raw) if k not in gone), sum(k - 1 not in gone for k in gone))
    found = repeated_passages.drop_repeated_passages(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept), r.n_spans) for r in found} == want


def test_passages_that_stand_once_are_left_out_early(spark):
    data = docs(spark, [prose(i) for i in range(20)] + [prose(0)[:200]])
    repeated = repeated_passages.repeated_keys(data)
    found = {r.key for r in repeated_passages.find_runs(data, repeated_passages.key_filter(repeated, 1 << 30)).collect()}
    assert found == {r.key for r in repeated.collect()} != set()
    # A filter that lets nearly all pass gives the same result.
    results = [repeated_passages.drop_repeated_passages(data, slots).collect() for slots in (64, 1 << 30)]
    assert sorted(results[0]) == sorted(results[1]) and sum(r.n_removed for r in results[0]) == 200


def test_near_duplicates_form_groups(spark):
    base = prose(3, 300).split()
    near = [" ".join(["new" if i == at else w for i, w in enumerate(base)]) for at in (10, 150, 290)]
    texts = [prose(4), " ".join(base), *near, prose(4), " ".join(base[:150]), *ODD]
    found = near_duplicates.near_duplicates(docs(spark, texts))
    # Members of a group are not all compared with each other, so no number of near-duplicates can be given.
    assert found.columns == ["doc_id", "group"]
    got = {r.doc_id: r.group for r in found.collect()}
    assert [got[i] for i in range(7)] == [0, 1, 1, 1, 1, 0, 6]
    assert [got[7 + i] - 7 for i in range(len(ODD))] == [0, 1, 2, 3, 4, 5, 6, 6]


def test_loose_copies_are_grouped_as_by_comparing_all_pairs(spark):
    # Copies of one text with 0 to 22 changed words each: some pairs overlap by 0.8 or more, most by less.
    base, r = prose(5, 400).split(), random.Random(6)
    texts = []
    for n in range(80):
        words = list(base)
        for at in r.sample(range(400), n % 23):
            words[at] = f"changed{r.randint(0, 9)}"
        texts.append(" ".join(words))
    bags = [collections.Counter(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    assert {r.doc_id: r.group for r in near_duplicates.near_duplicates(docs(spark, texts)).collect()} == dict(enumerate(group))


def test_sketches_never_differ_in_more_bits_than_bags_in_shingles():
    texts = [prose(7, n) + tail for n in (3, 200, 3000) for tail in ("", " a b c d e f", " x" * 50)] + [""]
    bags = near_duplicates.bag_sets(texts)
    sketches = near_duplicates.parities(bags)
    sets = [set(np.frombuffer(b, dtype=np.uint32).tolist()) for b in bags]
    for a, x in zip(sets, sketches):
        for b, y in zip(sets, sketches):
            assert np.bitwise_count((x ^ y).view(np.uint64)).sum() <= len(a ^ b)


def test_signatures_estimate_the_overlap_of_bags():
    words = [[str(i).encode() for i in range(n, n + 400)] + [b"again"] * k for n, k in ((0, 60), (60, 20))]
    bags = [collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in words]
    true = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    signed = near_duplicates.signatures(*near_duplicates.bags(words), 2)
    assert abs((signed[0] == signed[1]).mean() - true) < 0.12
    sets = near_duplicates.bag_sets([b" ".join(w).decode() for w in words])
    assert near_duplicates.overlap(*sets) == pytest.approx(true)


def test_mix_reaches_the_targets(spark):
    texts = [prose(i, 5 + i % 40) for i in range(600)] + ODD
    sources = [["a", "b", "c", None][min(i % 7, 3)] for i in range(len(texts))]
    rows = source_mix.mix_sources(docs(spark, texts, sources)).collect()
    again = source_mix.mix_sources(docs(spark, texts, sources)).collect()
    assert len(rows) == len(texts) and {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    total = sum(r["size"] for r in rows)
    assert total == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts)
    by = collections.defaultdict(list)
    for r in rows:
        assert r.copies in (0, 1, 2)
        by[r.source].append(r)
    for own in by.values():
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 45
    assert sum(own[0].target for own in by.values()) == pytest.approx(1.5 * total)


def test_quality_measures_and_verdict(spark):
    good = [prose(i, 80) for i in range(30)]
    junk = [" ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(100, 110)]
    texts = [*good, *junk, "a b c d " * 30, "x\nx\n \n \n#x", *ODD]
    data = docs(spark, texts)
    got = {r.doc_id: r for r in quality_rules.quality(data, data.filter("doc_id < 20")).collect()}
    assert len(got) == len(texts)
    assert all(got[i].kept for i in range(30)) and not any(got[i].kept for i in range(30, len(texts)))
    assert got[40].base_failed and got[40].n_repeat_words == 120
    assert [got[41][m] for m in quality_rules.MEASURES] == [3, 4, 1, 1, 0]


def test_language_of_held_out_texts(spark):
    made = {"aa": "the and of with thing", "bb": "der und die nicht schon", "cc": "que los para ción ñado"}
    texts, langs = [], []
    for i in range(90):
        lang = sorted(made)[i % 3]
        words = made[lang].split()
        texts.append(" ".join(words[(i * k) % 5] + words[(i + k) % 5][:2] for k in range(1, 40)))
        langs.append(lang)
    data = docs(spark, texts + ODD + ["123 456"], langs=langs + [None] * 9)
    network = L.train(data.filter("doc_id < 45"))
    got = {r.doc_id: r for r in L.identify(data, network).collect()}
    assert sum(got[i].lang_pred == langs[i] for i in range(45, 90)) >= 43
    assert [got[90 + i].lang_pred for i in (0, 1, 2, 3, 8)] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in L.identify(data, None).collect()} == {"und"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.drop_repeated_passages(none).count() == 0
    assert quality_rules.quality(none, none).count() == 0
    assert L.train(none) is None


def test_rows_without_an_id(spark):
    data = docs(spark, [prose(1), prose(1), prose(2)]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert line_dedup.drop_repeated_lines(data).count() == 3
    assert source_mix.mix_sources(data).count() == 3
    assert near_duplicates.near_duplicates(data).count() == 3
    kept = repeated_passages.drop_repeated_passages(data).filter("doc_id is null").first()
    assert hashlib.md5(kept.kept).digest() == hashlib.md5(prose(1).encode()).digest()
