"""Benchmark texts inside a corpus, found through a stored index of word positions.

The corpus is indexed once, in shards of whole documents. A shard keeps each of its words with the sorted positions at
which it occurs. Phrases are then looked up in every shard: the positions of a phrase's rarest word, moved back by the
word's place in the phrase, are where the phrase could start, and the lists of its other words, rarest first, strike out
starts that they don't hold. So most phrases end at the first word that a shard lacks, and no text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import documents, pieces, stored

PHRASE = 10
# Characters of text in a shard.
SHARD = 4_000_000
# A task that writes or reads the index holds the shards of one file at once.
SHARDS_PER_FILE = 4
# Words of looked-up texts that are sent to all tasks at once, about 4 MB. More texts take more turns.
BLOCK = 500_000
# Between texts, so that no phrase spans two of them, however loose.
GAP = 64
# Lower-cases A-Z and turns ASCII characters that belong to no word into blanks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs``, one row per shard.

    doc_ids, begins and sizes (where a document starts, and its number of words), words, and for each word the end of
    its positions in ``positions``, sorted 32-bit integers.
    """

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for shard, rows in enumerate(pieces(batches, "text", SHARD)):
            texts = list(map(plain_words, rows["text"]))
            sizes = np.array(list(map(len, texts)), dtype=np.int64)
            begins = np.cumsum(sizes + GAP) - sizes
            codes, words = pd.factorize(np.array([*(w for t in texts for w in t), None], dtype=object)[:-1])
            place = np.arange(len(codes)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
            order = np.argsort(codes, kind="stable")
            yield pd.DataFrame([{
                "shard": (task << 32) + shard, "doc_ids": rows["doc_id"].tolist(), "begins": begins, "sizes": sizes,
                "words": words, "ends": np.cumsum(np.bincount(codes, minlength=len(words))),
                "positions": place[order].astype(np.int32).tobytes()}])

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        indexed, "shard long, doc_ids array<long>, begins array<long>, sizes array<long>, words array<binary>, "
        "ends array<long>, positions binary"), "word-positions", SHARDS_PER_FILE)


def strips(texts: DataFrame, words: int = 1_000) -> DataFrame:
    """(item_id, words) of benchmark texts, cut into parts of ``words`` words that share PHRASE - 1 with the next part."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text"):
            out = [(item, found[at : at + words]) for item, found in zip(rows["item_id"], map(plain_words, rows["text"]))
                   for at in range(0, max(len(found) - PHRASE + 1, min(len(found), 1)), words - PHRASE + 1)]
            yield pd.DataFrame(out, columns=["item_id", "words"])

    return texts.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInPandas(
        cut, "item_id string, words array<binary>")


class Phrases:
    """A block of benchmark texts as numbered words. Texts are apart by one BREAK; short ones end in BLANKs."""

    BREAK, BLANK = -1, -2

    def __init__(self, texts: list[tuple[str | None, list[bytes]]]):
        number, codes = {}, []
        for _, words in texts:
            codes += [number.setdefault(bytes(w), len(number)) for w in words]
            codes += [self.BLANK] * (PHRASE - len(words)) + [self.BREAK]
        self.words = np.array([*number, None], dtype=object)[:-1]
        self.codes = np.array(codes, dtype=np.int32)
        self.items = [item for item, _ in texts]

    def find(self, words: list[bytes], ends: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, ...]:
        """(text, start, length, exact) of the phrases in one shard; start is a position.

        A phrase is found where each of its words is at most ``slack`` places from its own; exact if none is off.
        """
        text = np.cumsum(self.codes == self.BREAK)
        here = pd.Index(np.array([*words, None], dtype=object)[:-1]).get_indexer(self.words)
        local = np.where(self.codes >= 0, here[self.codes] if len(here) else 0, self.codes)
        # -1 stands for a break and for words that the shard lacks.
        lacking = np.append(0, np.cumsum(local == self.BREAK))
        at = np.flatnonzero(lacking[PHRASE:] == lacking[:-PHRASE])
        phrase = local[at[:, None] + np.arange(PHRASE)]
        length = (phrase >= 0).sum(axis=1)
        begins = np.append(0, ends)[:-1]
        count = np.where(phrase >= 0, (ends - begins)[phrase], len(positions) + 1)
        order = np.argsort(count, axis=1, kind="stable")
        span = int(positions.max(initial=0)) + 2 * GAP
        lists = np.repeat(np.arange(len(ends)), ends - begins) * span + positions
        # The rarest word says where a phrase could start.
        row, first = np.arange(len(at)), order[:, 0]
        times = count[row, first]
        which = np.repeat(row, times)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start = positions[begins[phrase[row, first]][which] + nth] - first[which]
        exact = np.ones(len(which), dtype=bool)
        for turn in range(1, PHRASE):
            place = order[which, turn]
            word = phrase[which, place]
            want = word * span + start + place
            near = np.searchsorted(lists, want - slack)
            found = lists[np.minimum(near, len(lists) - 1)] if len(lists) else want
            if slack:
                same = lists[np.minimum(np.searchsorted(lists, want), len(lists) - 1)] == want if len(lists) else exact
            else:
                same = found == want
            holds = (word < 0) | (near < len(lists)) & (found <= want + slack)
            exact &= (word < 0) | same
            which, start, exact = which[holds], start[holds], exact[holds]
        return text[at][which], start, length[which], exact


def find_phrases(index: DataFrame, texts: DataFrame, slack: int = 2) -> DataFrame:
    """Where the documents of ``index`` hold phrases of ``texts`` (item_id, text).

    A phrase is any PHRASE words in a row of a text, or the whole text if it has fewer. Returns (shard, nth, doc_id,
    item_id, exact, start, length) for each stretch of words that overlapping phrases of one text cover; nth is the
    document's number in its shard. exact is false for stretches found only by proximity: every word of the phrase is
    there, at most ``slack`` places off.
    """
    parts = stored(strips(texts), "benchmark-words")
    turns = -(-(parts.agg(F.sum(F.size("words") + F.lit(PHRASE))).first()[0] or 1) // BLOCK)
    found = None
    for turn in range(turns):
        block = Phrases([tuple(r) for r in parts.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(turns)) == turn).collect()])
        now = index.mapInPandas(looked_up(block, slack), "shard long, nth long, doc_id long, item_id string, exact boolean, "
                                "start long, length long")
        found = now if found is None else found.unionByName(now)
    return stored(found, "phrases-found")


def looked_up(block: Phrases, slack: int):
    """The function that finds the phrases of ``block`` in shards."""

    def look_up(shards: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for rows in shards for row in rows.itertuples()):
            text, start, length, exact = block.find(shard.words, np.asarray(shard.ends, dtype=np.int64), np.frombuffer(
                shard.positions, dtype=np.int32).astype(np.int64), slack)
            begins, sizes = np.asarray(shard.begins, dtype=np.int64), np.asarray(shard.sizes, dtype=np.int64)
            # A loose phrase may reach over the edge of its document.
            nth = np.searchsorted(begins, start + slack, side="right") - 1
            end = np.minimum(start + length, (begins + sizes)[nth])
            start = np.maximum(start, begins[nth])
            order = np.lexsort((start, exact, text, nth))
            nth, text, exact, start, end = nth[order], text[order], exact[order], start[order], end[order]
            # Join stretches that touch; ends grow with starts, as phrases of one text are equally long.
            new = np.append(True, (nth[1:] != nth[:-1]) | (text[1:] != text[:-1]) | (exact[1:] != exact[:-1])
                            | (start[1:] > end[:-1]))[: len(nth)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(nth))[: len(first)] - 1
            yield pd.DataFrame({
                "shard": shard.shard, "nth": nth[first], "doc_id": np.asarray(shard.doc_ids, dtype=object)[nth[first]],
                "item_id": pd.Series([block.items[i] for i in text[first]], dtype=object), "exact": exact[first],
                "start": start[first] - begins[nth[first]], "length": end[last] - start[first]})

    return look_up


def contamination(docs: DataFrame, texts: DataFrame, slack: int = 2) -> DataFrame:
    """How much of each document stands in benchmark ``texts``.

    Returns for every row of ``docs`` doc_id, n_words, n_hit (words inside exact phrases), n_items and items_sha256 (the
    texts they come from: their number, and the SHA-256 of their ids, sorted as strings and joined by commas),
    contaminated (n_hit > 0), and n_near_items, the texts with phrases in proximity or exact. Null texts and texts without
    words hold no phrase and occur nowhere. Texts that share an item_id are one item; one without an id marks words, but
    is not counted. Repeated documents get equal results; empty tables are fine on either side.
    """
    index = index_documents(docs)
    sizes = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("nth", "_doc")).select(
        "shard", F.col("nth").cast("long").alias("nth"), F.col("_doc.doc_ids").alias("doc_id"),
        F.col("_doc.sizes").alias("n_words"))
    exact = F.col("exact")
    hits = find_phrases(index, texts, slack).groupBy("shard", "nth").agg(
        F.array_sort(F.collect_set(F.when(exact, F.struct("start", (F.col("start") + F.col("length")).alias("end"))))).alias("_spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("_items"),
        F.count_distinct("item_id").alias("_near"))
    # Adds up what each stretch holds beyond those before it.
    covered = F.aggregate("_spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])
    nothing = F.lit(0).cast("long")
    found = sizes.join(hits.withColumn("_hit", covered).drop("_spans"), ["shard", "nth"], "left")
    return found.select(
        "doc_id", "n_words", F.coalesce("_hit", nothing).alias("n_hit"),
        F.coalesce(F.size("_items").cast("long"), nothing).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("_items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("_hit", nothing) > 0).alias("contaminated"), F.coalesce("_near", nothing).alias("n_near_items"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the number of its words that stand in benchmark texts, and of these texts."""
    return contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
