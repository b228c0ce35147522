"""Spans in texts, token ids and nearest neighbours, against plain Python. All addresses and credentials are made up."""

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from agentfold.llm import personal_data, secret_scan, sentence_pieces, vector_search
from agentfold.llm.base import counted_spans
from tests.llm.helpers import ODD, docs, prose


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.example.org, x@y 10.0.0.1 300.1.1.1 card 4111 1111 1111 1111 +1 (555) 555-0100 ftp://me:pw@host/ account no: 12345-67"
    found = personal_data.personal_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
        ("login", "me:pw@host"), ("account", "12345-67")]
    rows = counted_spans(personal_data.find_personal_data(docs(spark, [text, *ODD])), personal_data.KINDS, personal_data.MORE_KINDS)
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == 1 + len(ODD) and got[0].n_email == got[0].n_ip == got[0].n_card == got[0].n_phone == 1
    assert all(got[i].spans == "" for i in range(1, len(got)))


def test_secrets_and_their_owners(spark):
    # Made-up credentials: the first is copied by two owners, the second belongs to one.
    shared, own = "password=Example1234567890abc", "api_key: 'zQ81kd02mmxp4477a'"
    texts = [f"é {shared}", f"{own} token=a=b", f"{shared} AKIA{'A1' * 8}", "f" * 23 + " " + "0f" * 12, *ODD]
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs(spark, texts, ["a", "a", "b", None, *"cccccccc"])).collect()}
    kinds = {i: [(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in got.items() if r.spans}
    assert kinds == {
        0: [("assign", shared)], 1: [("assign", "api_key: 'zQ81kd02mmxp4477a"), ("live", "zQ81kd02mmxp4477a")],
        2: [("assign", shared), ("access", "AKIA" + "A1" * 8), ("live", "AKIA" + "A1" * 8)],
        3: [("hex", "0f" * 12), ("live", "0f" * 12)]}
    assert (got[0].n_copied, got[1].n_copied) == (1, 0)


def test_secrets_in_many_repositories_of_one_owner(spark):
    # Made-up credentials: one owner holds the first in three repositories, the second twice in one and once in another.
    many, few = "zQ81kd02mmxp4477a", "pL55wd93kkvn1200b"
    table = docs(spark, [f"token={many}"] * 3 + [f"token={few}"] * 3, ["a"] * 6).withColumn(
        "repo", F.element_at(F.array(*map(F.lit, ["r1", "r2", "r3", "r1", "r1", "r2"])), F.col("doc_id").cast("int") + 1))
    got = {r.doc_id: r for r in secret_scan.find_secrets(table, repository="repo", max_repositories=2).collect()}
    assert [got[i].n_copied for i in range(6)] == [1, 1, 1, 0, 0, 0]
    assert ["live" in {s.kind for s in got[i].spans} for i in range(6)] == [False] * 3 + [True] * 3
    # Unless told otherwise, each document is a repository.
    table = docs(spark, [f"token={many}"] * 11 + [f"token={few}"] * 10, ["a"] * 21)
    assert [r.n_copied for r in secret_scan.find_secrets(table).orderBy("doc_id").collect()] == [1] * 11 + [0] * 10


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.PieceModel.load(sentence_pieces.model_path())


def test_ids_equal_those_of_the_library(spark, model):
    known = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path(os.environ["TOKENIZER_DIR"]))
    texts = ["The cat sat on the mat.\nThe  dog\tdid  not!", " def f(x):\n        return x ** 2 ", prose(1), "naïve Straße ﬁ", *ODD]
    rows = sentence_pieces.decode(sentence_pieces.encode(docs(spark, texts), model), model).collect()
    for r in rows:
        assert r.ids == (None if texts[r.doc_id] is None else known.encode(texts[r.doc_id])) and r.decoded == texts[r.doc_id]


def test_unigram_models_take_the_highest_sum():
    names = ["<unk>", "▁", "a", "b", "c", "ab", "bc", "▁a", "abc"]
    scores = [0.0, -1.0, -2.0, -2.0, -2.0, -2.5, -1.5, -2.2, -6.0]
    model = sentence_pieces.PieceModel(names, scores, [2] + [1] * 8, merges=False)

    def best(word):
        if not word:
            return 0.0, []
        return max((scores[i] + best(word[len(p):])[0], [i, *best(word[len(p):])[1]]) for i, p in enumerate(names) if word.startswith(p))

    for word in ("▁abc", "▁ab", "▁bcabc", "▁aab"):
        ids = np.frombuffer(model.encode_words([word, "▁abcc"])[word], dtype=np.int32)
        assert sum(scores[i] for i in ids) == pytest.approx(best(word)[0])


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 8)) * 0.2
    near[7] = near[9] = near[100]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(near)]
    rows += [(2000, None, ""), (2100, [0.0] * 8, ""), (2200, [1.0, None] * 4, ""), (2300, [math.nan] * 8, ""), (None, [1.0] * 8, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")
    found = vector_search.nearest(table, F.col("id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((near - near[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r.rank, r.id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(s == pytest.approx(distance[i]) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(np.lexsort((np.arange(1500), distance))[:10]))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert [r.id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100][:2] == [7, 9]
    assert vector_search.nearest(table.filter("vec_id > 1999"), F.lit(True)).count() == 0


def test_word_pattern_is_that_of_byte_split():
    text = "".join(map(chr, range(1, 0x3001)))
    assert [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text)] == text.encode().split()


def test_long_words_take_memory_in_proportion(model):
    # Made-up text without blanks; a list of ids for each of its prefixes would take some 20 GB.
    known = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_path())
    text = "".join(random.Random(1).choices("abcdefgh", k=100_000))
    tracemalloc.start()
    ids = model.encode([text])[0]
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    assert ids.tolist() == known.encode(text) and text not in model._codes
