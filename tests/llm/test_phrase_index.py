"""Benchmark phrases in documents, against a plain search."""

import hashlib
import random
import re

import pytest

from agentfold.llm import phrase_index
from tests.llm.helpers import DOCS, ODD, docs, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(texts, items):
    """(n_words, n_hit, n_items, items_sha256, contaminated) for each text."""
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    for text in texts:
        words, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        yield len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block", [phrase_index.BLOCK, 200])
def test_report_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK", block)
    r = random.Random(2)
    items = [(i, " ".join(r.choices(["a", "b", "É", "c9"], k=r.randint(0, 14)))) for i in range(30)]
    items += [(100 + i, prose(i, 40)) for i in range(8)] + [(7, prose(50, 12)), (200, "short one"), (201, None), (202, "--")]
    texts = [" ".join(r.choices(["A", "b", "É", "c9", "-"], k=r.randint(0, 300))) for _ in range(40)]
    texts += [prose(60, 30) + "; " + prose(i, 40).upper().replace(" ", ", ") + prose(61, 9) for i in range(8)]
    texts += [prose(50, 12) + " a short, ONE", "short", *ODD, prose(3, 40)[40:], prose(1, 9)]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {row.doc_id: tuple(row)[1:6] for row in phrase_index.contamination(docs(spark, texts), table).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain_report(texts, items))


def test_phrases_with_a_word_more_or_less_are_near(spark):
    words = prose(1, 10).split()
    texts = [" ".join(words), " ".join([*words[:5], "more", *words[5:]]), " ".join(words[:9]), " ".join(reversed(words))]
    table = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    got = {row.doc_id: row for row in phrase_index.contamination(docs(spark, texts), table).collect()}
    assert [got[i].n_items for i in range(4)] == [1, 0, 0, 0] and [got[i].n_near_items for i in range(4)] == [1, 1, 0, 0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination(spark.createDataFrame([], DOCS), none).count() == 0
    assert [r.n_hit for r in phrase_index.contamination(docs(spark, ["some words"]), none).collect()] == [0]


def test_no_file_of_the_index_holds_many_shards(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SHARD", 10)
    table = docs(spark, ["some words of a text"] * 30).coalesce(1)
    index = phrase_index.index_documents(table)
    shards = [r["count"] for r in index.groupBy("_metadata.file_path").count().collect()]
    assert sum(shards) > 20 and max(shards) <= phrase_index.SHARDS_PER_FILE
