"""Small documents for the tests. All texts, ids, addresses and credentials in these tests are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _doc string, size string, part string"


def docs(spark, texts, sources=None, langs=None):
    """Documents with ids from 0, and extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, None if t is None else len(t), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(words))


ODD = [None, "", " ", "\n\n", "é漢𝔸", "x" * 30_000, "same", "same"]
