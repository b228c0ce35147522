"""Near-duplicate documents by weighted MinHash over five-word shingles.

A text is a bag of shingles. Every shingle runs Poisson processes in time, one for each doubling of its count; each
point of a process falls on a register and on a level of the count, and holds only if the bag reaches that level. The
earliest point of each register is the signature (BagMinHash): two bags agree in a register with the probability of
their weighted Jaccard similarity. Bands of registers bring similar texts together, and the shared part of the two
bags is then counted exactly.

Equal texts are one node from the start. A node is first compared with one other node of its bands only, then, a few
times, one node of each group with the largest group of its bands; nodes of one group need no comparison among
themselves. What stays apart although it shares a band is compared in full.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import byte_words, documents, mixed, pieces, stored

SHINGLE = 5
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
# Registers in which the lowest bits of two signatures may differ: half of those that differ at all. At a similarity
# of 0.8 these are 16 on average, with a deviation of 3.8; more than 40 happen once in 10 million pairs.
MOST_DIFFERENT_BITS = 40
# Longs in the parity sketch of a bag. It tells apart bags of up to about SKETCH * 120 shingles.
SKETCH = 16
# How often groups meet by single nodes before the rest is compared in full.
TURNS = 3


def bags(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of the distinct shingles of texts given as words; one shingle for under SHINGLE words."""
    sizes = np.array([len(w) for w in texts], dtype=np.int64)
    words = np.fromiter((zlib.crc32(w) for ws in texts for w in [*ws, *[b""] * (SHINGLE - 1)]), dtype=np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes + SHINGLE - 1)
    if not sizes.any():
        return text[:0], words[:0], text[:0]
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes + SHINGLE - 1) - (sizes + SHINGLE - 1), sizes + SHINGLE - 1)
    code, wide = np.zeros(len(words), dtype=np.uint64), np.concatenate([words, np.zeros(SHINGLE, dtype=np.uint64)])
    for i in range(SHINGLE):
        code = mixed(code + wide[i : i + len(words)] + np.uint64(0x9E3779B97F4A7C15))
    full = place < np.maximum(sizes - SHINGLE + 1, np.minimum(sizes, 1))[text]
    text, code = text[full], code[full]
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (code[1:] != code[:-1])]))
    return text[new], code[new], np.diff(np.append(new, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """The earliest point of each register for each text; infinite for texts without shingles."""
    first = np.full((texts, REGISTERS), np.inf)
    # Level 0 is a process of its own; after it, each process covers as many levels as all before it.
    doubling, rows = 0, [np.arange(len(text))]
    while len(more := np.flatnonzero(count > 1 << doubling)):
        rows.append(more)
        doubling += 1
    step = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    rows = np.concatenate(rows)
    low = np.where(step > 0, 1 << np.maximum(step - 1, 0), 0)
    width = np.maximum(low, 1)
    text, count, seed = text[rows], count[rows], mixed(shingle[rows] + mixed(step.astype(np.uint64) + np.uint64(1)))
    time = np.zeros(len(rows))
    while len(text):
        seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p((seed >> np.uint64(11)) * -(2.0**-53)) / width
        fall = mixed(seed ^ np.uint64(0xD1B54A32D192ED03))
        register = (fall & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
        level = low + ((fall >> np.uint64(32)).astype(np.float64) * 2.0**-32 * width).astype(np.int64)
        holds = level < count
        np.minimum.at(first.reshape(-1), text[holds] * REGISTERS + register[holds].astype(np.int64), time[holds])
        on = time < first.max(axis=1)[text]
        text, count, seed, time, low, width = text[on], count[on], seed[on], time[on], low[on], width[on]
    return first


def node_of(words: list[bytes]) -> bytes:
    """A name for all texts with these words."""
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def signed(docs: DataFrame) -> DataFrame:
    """(doc_id, node, bits, bands) of the texts that have words; node is a hash of the words, equal for equal texts."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text", 2_000_000):
            words = list(map(byte_words, rows["text"]))
            values = mixed(signatures(*bags(words), len(words)).view(np.uint64))
            bands = np.zeros((len(words), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mixed(bands + values[:, i * BANDS : (i + 1) * BANDS])
            low = np.zeros((len(words), 192), dtype=np.uint8)
            low[:, :REGISTERS] = values & np.uint64(1)
            out = pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "node": list(map(node_of, words)),
                "bits": list(np.packbits(low, axis=1).view(np.int64)), "bands": list(bands.view(np.int64))})
            yield out[[bool(w) for w in words]]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        sign, "doc_id long, node binary, bits array<long>, bands array<long>")


def bag_sets(texts: list[str]) -> list[bytes]:
    """For each text the sorted 32-bit hashes of its shingles, where the second of equal shingles has a hash of its own.

    As plain sets, these overlap exactly as the bags do.
    """
    text, shingle, count = bags(list(map(byte_words, texts)))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    text = np.repeat(text, count)
    code = (mixed(np.repeat(shingle, count) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((code, text))
    return [x.tobytes() for x in np.split(code[order], np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])]


def parities(bags: list[bytes]) -> list[np.ndarray]:
    """For each result of ``bag_sets`` the parity of the number of shingles that fall on each of SKETCH * 64 bits.

    Shared shingles cancel out, so two sketches never differ in more bits than the bags do in shingles.
    """
    width = SKETCH * 64
    place = np.frombuffer(b"".join(bags), dtype=np.uint32) % width + np.repeat(
        np.arange(len(bags)) * width, [len(b) // 4 for b in bags])
    odd = np.bincount(place, minlength=len(bags) * width) & 1
    return list(np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH))


def overlap(a: bytes, b: bytes) -> float:
    """The Jaccard similarity of two results of ``bag_sets``."""
    x, y = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
    if not len(x) or not len(y):
        return 0.0
    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return shared / (len(x) + len(y) - shared)


def linked(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes whose bags overlap by ``similarity`` or more."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([overlap(x, y) for x, y in zip(a, b)])

    one, other = (contents.select(F.col("node").alias(k), F.col("bag").alias(f"bag_{k}")) for k in "ab")
    return pairs.join(one, "a").join(other, "b").filter(compared("bag_a", "bag_b") >= similarity).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two kinds of star: each node hands its larger neighbours, then its smaller ones, to the smallest node
    that it knows. The links end as one star per component, after about log(nodes) rounds.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(),
                   "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("x"), "a", "low")
        edges = stored(small.select("a", F.col("low").alias("b")).unionByName(
            small.select(F.col("x").alias("a"), F.col("low").alias("b"))).filter("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def bags_of(docs: DataFrame, ids: DataFrame, most_sent: int = 1_000_000) -> DataFrame:
    """(node, bag, sketch) of the rows whose doc_id is in ``ids``, once per node.

    Up to ``most_sent`` ids, about 16 MB, are sent to all executors, which spares a shuffle of all texts.
    """

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text", 2_000_000):
            texts = [t or "" for t in rows["text"]]
            found = bag_sets(texts)
            yield pd.DataFrame({"node": list(map(node_of, map(byte_words, texts))), "bag": found, "sketch": parities(found)})

    ids = stored(ids.select(F.col("doc_id").alias("_doc")).distinct(), "candidate-ids")
    if ids.count() <= most_sent:
        ids = F.broadcast(ids)
    return stored(docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi").select(
        "text").mapInPandas(named, "node binary, bag binary, sketch array<long>").dropDuplicates(["node"]), "candidate-bags")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, group) for every row of ``docs``: documents of one group are linked by near-duplicates.

    Two texts are near-duplicates if their bags of five-word shingles overlap by ``similarity`` or more; a text under
    five words is one shingle. ``group`` is the smallest doc_id in the group. A null text, or one without words, is
    alone, as its own group. Repeated rows and ids are kept; an empty table gives an empty table.
    """
    rows = stored(signed(docs), "signatures")
    nodes = stored(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"),
                                            F.first("bands").alias("bands")), "nodes")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most")
    members = stored(keys.join(shared.select("key", "least"), "key"), "band-members")
    contents = bags_of(docs, nodes.join(members.select("node").distinct(), "node").select("doc_id"))

    # First each node meets the one node of its bands with which it shares most of them.
    pairs = members.filter("node != least").groupBy("node", "least").agg(F.count(F.lit(1)).alias("n")).groupBy("node").agg(
        F.max_by("least", F.struct("n", "least")).alias("b")).select(F.col("node").alias("a"), "b")
    links = stored(linked(pairs, contents, similarity), "links")
    for turn in range(TURNS + 1):
        # In each band, one node of every group, another one each time, meets one of the band's largest group.
        groups = components(links)
        placed = stored(members.join(groups, "node", "left").select(
            "key", "node", F.coalesce("component", "node").alias("component")), "placed")
        parts = placed.groupBy("key", "component").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node"))["node"].alias("a"))
        main = parts.groupBy("key").agg(F.max(F.struct("n", "component", F.col("a").alias("b"))).alias("main"),
                                        F.count(F.lit(1)).alias("parts")).filter("parts > 1").select("key", "main")
        split = stored(parts.join(main, "key").select(
            "key", "component", "a", "main.b", F.col("main.component").alias("main")), "split-bands")
        if turn == TURNS:
            break
        new = stored(linked(split.filter("component != main").select("a", "b").distinct(), contents, similarity), "new-links")
        if new.isEmpty():
            break
        links = stored(links.unionByName(new), "links")

    # What is still apart is compared in full: all nodes outside a band's largest group against those of other groups,
    # in the first band that both share. Sketches that differ in too many bits rule out a pair for certain.
    apart = stored(placed.join(split.select("key", "main").distinct(), "key").join(
        nodes.select("node", "bits", "bands"), "node").join(
        contents.select("node", (F.octet_length("bag") / 4).alias("size"),
                        *[F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH)]), "node"), "apart")
    a, b = apart.filter("component != main").alias("a"), apart.alias("b")
    different = sum((F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(3)), F.lit(0))
    unshared = sum((F.bit_count(F.col(f"a.sketch{i}").bitwiseXOR(F.col(f"b.sketch{i}"))) for i in range(SKETCH)), F.lit(0))
    most = (F.col("a.size") + F.col("b.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
                  & ((F.col("b.component") == F.col("b.main")) | (F.col("a.component") < F.col("b.component")))
                  & (unshared <= most) & (different <= MOST_DIFFERENT_BITS)
                  & (F.array_intersect("a.bands", "b.bands")[0] == F.col("a.key"))).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    links = stored(links.unionByName(linked(rest, contents, similarity)), "links")
    groups = components(links)

    found = rows.select("doc_id", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = found.groupBy("component").agg(F.min("doc_id").alias("group"))
    with_words = found.join(names, "component").select("doc_id", "group")
    alone = docs.filter(F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))).select(
        F.col("doc_id").cast("long").alias("doc_id"))
    return with_words.unionByName(alone.select("doc_id", F.col("doc_id").alias("group")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of near-duplicates."""
    return near_duplicates(documents(spark, root))
