"""Repeated stretches of words, against a plain search for every period."""

import hashlib
import random

from agentfold.llm import word_runs
from tests.llm.helpers import DOCS, ODD, docs, prose


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period) and end > at:
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_plain_search(spark):
    r = random.Random(5)
    texts = [" ".join(r.choices("ab" if i % 3 else "abcde", k=r.randint(0, 70))) for i in range(300)]
    texts += [" ".join(r.choices("abcdefgh", k=p)) + f" {prose(p, p)}" * r.randint(2, 6) for p in range(1, 40)]
    texts += ["a b\n" * 5_000, "\t".join("abcabd" * 3) + " end", *ODD]
    got = {row.doc_id: row for row in word_runs.collapse_runs(docs(spark, texts)).collect()}
    assert len(got) == len(texts) and sum(bool(row.runs) for row in got.values()) > 100
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        want = plain_runs(words) if len(words) < 5_000 else [(0, 10_000, 2)]
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(run) for run in got[i].runs] == want
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_report_names_the_longest_run(spark):
    texts = ["x x x x x x y a b a b a b a b a", "no run here", None]
    got = {row.doc_id: row for row in word_runs.run_report(docs(spark, texts)).collect()}
    assert tuple(got[0])[1:6] == (2, 7, 9, 2, 4500)
    assert got[0].runs_sha256 == hashlib.sha256(b"0,6,1\n7,9,2\n").hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"x y a b").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2])[1:] == (0, None, None, None, None, nothing, nothing)
    assert tuple(got[1])[1:6] == (0, None, None, None, None)


def test_no_documents_give_no_rows(spark):
    assert word_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0
