"""What the corpus operators share: reading tables, words, and intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.session import configure
from agentfold.sources.tables import stored

# A word is a run of characters other than the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table of documents below ``root``: doc_id, text, lang, source, n_chars."""
    return configure(spark).read.parquet(f"{root}/documents.parquet")


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` cuts at exactly the blanks that end a word."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all of them (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterator[pd.DataFrame], column: str, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that each holds about ``chars`` characters of ``column``, but one row at least."""
    for rows in batches:
        sizes = rows[column].str.len().fillna(0).to_numpy(dtype=np.int64)
        part = np.cumsum(sizes) // chars
        for n in np.unique(part):
            yield rows[part == n]


def counted_spans(found: DataFrame, base: tuple[str, ...], added: tuple[str, ...]) -> DataFrame:
    """Counts and digests of (doc_id, spans), where spans is an array of structs of kind, start and end.

    Gives doc_id, n_KIND for each base kind, base_sha256 over the base spans, and all spans as text. Spans read
    ``kind:start:end`` in order of start, then of kind as listed.
    """
    kinds = F.array(*map(F.lit, (*base, *added)))
    among = lambda names: F.filter("spans", lambda s: s["kind"].isin(*names))
    placed = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("order"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ordered = found.select("doc_id", F.array_sort(placed).alias("spans"))
    return ordered.select(
        "doc_id", *[F.size(among([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(text(among(base)).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"))
