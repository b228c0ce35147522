"""Quality rules for documents: simple text measures, and how close the text is to trusted documents.

Closeness is a log-likelihood ratio. All documents are one multinomial over hashed byte n-grams, the trusted ones
another. A document's ratio is the sum over its n-grams of log(trusted share / share in the corpus), divided by their
number, so that long and short texts compare. A document passes when its ratio reaches a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import documents, pieces

# Size of the table of n-gram counts, whatever the size of the corpus.
BUCKETS = 1 << 16
# Trusted documents that the target's shares are learned from, at most; their ids take 16 MB in every executor.
MOST_TRUSTED = 1_000_000
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngrams(text: str | None, n: int = 4) -> np.ndarray:
    """The bucket of each n-gram of a text's bytes, with a blank before and after the text; none for a null text."""
    raw = np.frombuffer(b" %s " % (text or "").encode(), dtype=np.uint8).astype(np.uint32)
    if text is None or len(raw) < n:
        return np.zeros(0, dtype=np.int64)
    key = np.zeros(len(raw) - n + 1, dtype=np.uint32)
    for i in range(n):
        key = key * np.uint32(257) + raw[i : len(raw) - n + 1 + i]
    return (key * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    twice = np.flatnonzero(count[which] > 1)
    inside = np.zeros(len(words), dtype=bool)
    for i in range(3):
        inside[twice + i] = True
    return int(inside.sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of MEASURES for one text; all 0 for a null text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = Counter(line for line in raw.split(b"\n") if line.strip())
    blanks = sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    return (len(words), len(text) - blanks, sum(raw.count(bytes([c])) for c in SYMBOLS),
            sum(lines.values()) - len(lines), repeated_words(words))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each bucket, log(share among trusted documents / share in the corpus), counted over all documents.

    Of more than MOST_TRUSTED trusted documents, those with the smallest hashes of their ids count as the sample.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for rows in batches:
            for text, good in zip(rows["text"], rows["trusted"]):
                found = np.bincount(ngrams(text), minlength=BUCKETS)
                corpus += found
                if good:
                    target += found
        used = np.flatnonzero(corpus)
        yield pd.DataFrame({"bucket": used, "corpus": corpus[used], "target": target[used]})

    sample = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)
    # So few ids go to the texts; no text is shuffled.
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", "trusted")
    counts = (marked.mapInPandas(counted, "bucket long, corpus long, target long").groupBy("bucket")
              .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    shares = np.ones((2, BUCKETS))
    shares[0, counts["bucket"]] += counts["target"]
    shares[1, counts["bucket"]] += counts["corpus"]
    if not counts["target"].sum():
        return np.zeros(BUCKETS)
    return np.log(shares[0] / shares[0].sum()) - np.log(shares[1] / shares[1].sum())


def quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.5, min_words: int = 50,
            max_repeated: int = 50) -> DataFrame:
    """Measure every document of ``docs`` and decide whether to keep it.

    ``trusted`` holds the doc_id of documents known to be good. Returns doc_id, MEASURES, base_failed (under
    ``min_words`` words, or over ``max_repeated`` percent of them in repeated windows), kept and log_ratio. A null text
    has no words and fails. Without any trusted document all ratios are 0, and only the measures decide. Every row is
    judged by itself, so repeated rows get equal results; an empty table gives an empty table.
    """
    weights = log_ratios(docs, trusted)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text"):
            out = pd.DataFrame(list(map(measures, rows["text"])), columns=MEASURES, index=rows.index)
            out.insert(0, "doc_id", rows["doc_id"])
            out["base_failed"] = (out["n_words"] < min_words) | (
                100 * out["n_repeat_words"] > max_repeated * out["n_words"])
            out["log_ratio"] = [float(weights[x].mean()) if len(x) else 0.0 for x in map(ngrams, rows["text"])]
            out.insert(7, "kept", ~out["base_failed"] & (out["log_ratio"] >= threshold))
            yield out

    columns = "".join(f", {m} long" for m in MEASURES)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        judged, f"doc_id long{columns}, base_failed boolean, kept boolean, log_ratio double")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict per document, with the documents labelled good and not toxic as the trusted ones."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality(docs, labels.filter("quality = 1 and toxic = 0"))
