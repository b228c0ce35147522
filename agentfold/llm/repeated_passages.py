"""Removal of passages that stand in an earlier document too, exact to the byte.

Every window of LENGTH bytes belongs to the smallest hash among the short strings inside it. Windows in a row with the
same smallest hash form a run, and equal stretches of text fall into equal runs, save at their ends. So most repeats
are found by comparing one hash per run, about fourteen bytes apart. Only where one short string leads to several
different runs are the windows themselves compared, once per distinct run.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import documents, mixed, pieces, stored

LENGTH = 50
SHORT = 24
LONGEST_RUN = 48
FOLLOWING = 64
SLICES = 4
SEGMENT, BLOCK = 1 << 20, 1 << 14
BASE = 0x9E3779B97F4A7C15
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def window_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of LENGTH bytes its own hash, and the smallest hash of a string of SHORT bytes inside it."""
    n = len(raw) - LENGTH + 1
    own, lowest = np.empty(n, dtype=np.uint64), np.empty(n, dtype=np.uint64)
    for at in range(0, n, BLOCK):  # Blocks that fit the processor's cache.
        joined = {1: BYTES[raw[at : at + BLOCK + LENGTH - 1]]}
        for a, b in ((1, 1), (2, 2), (4, 4), (8, 8), (16, 8), (24, 24), (48, 2)):
            size = len(joined[1]) - a - b + 1
            joined[a + b] = joined[a][:size] * np.uint64(pow(BASE, b, 1 << 64)) + joined[b][a : a + size]
        low, width, span = mixed(joined[SHORT]), 1, LENGTH - SHORT + 1
        while width < span:
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        own[at : at + BLOCK], lowest[at : at + BLOCK] = mixed(joined[LENGTH]), low
    return own, lowest


def runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, size, key, run) of the runs of windows of texts: where they start, how many windows, two hashes."""
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    for at in range(0, len(raw) - LENGTH + 1, SEGMENT):
        own, low = window_hashes(raw[at : at + SEGMENT + LENGTH - 1])
        new = np.concatenate([[True], low[1:] != low[:-1]])
        new[begins[(begins >= at) & (begins < at + len(low))] - at] = True
        start = np.flatnonzero(new)
        text = np.searchsorted(begins, start + at, side="right") - 1
        # Windows that reach into the next text don't count.
        size = np.minimum(np.append(start[1:], len(low)), ends[text] - LENGTH + 1 - at) - start
        text, start, size = text[size > 0], start[size > 0], size[size > 0]
        parts = -(-size // LONGEST_RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        text, start = np.repeat(text, parts), np.repeat(start, parts) + nth * LONGEST_RUN
        size = np.minimum(np.repeat(size, parts) - nth * LONGEST_RUN, LONGEST_RUN)
        # The first and the last window cover all bytes of a run.
        yield text, start + at - begins[text], size, low[start].view(np.int64), mixed(
            mixed(own[start] + size.astype(np.uint64)) + own[start + size - 1]).view(np.int64)


def long_enough(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(
        f"doc_id is not null and octet_length(text) >= {LENGTH}")


def repeated_keys(docs: DataFrame) -> DataFrame:
    """(key) of the runs that occur twice or more, be it in one text."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text"):
            for _, _, _, key, _ in runs([t.encode() for t in rows["text"]]):
                yield pd.DataFrame({"key": key})

    return long_enough(docs).select("text").mapInPandas(found, "key long").groupBy("key").agg(
        F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")


def key_filter(keys: DataFrame, most_slots: int) -> np.ndarray:
    """A bit for every slot that a key falls into, packed; keys fall into the slots of their lowest bits.

    There are eight slots or more for each key, but ``most_slots`` (a power of two) at most.
    """
    slots = min(most_slots, max(1 << 16, 1 << (8 * keys.count()).bit_length()))
    width = min(slots, 1 << 23)

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        taken = np.zeros(width, dtype=bool)
        taken[rows["slot"].to_numpy() % width] = True
        return pd.DataFrame({"nth": [rows["slot"].iat[0] // width], "bits": [np.packbits(taken).tobytes()]})

    parts = keys.select(F.col("key").bitwiseAND(slots - 1).alias("slot")).distinct().groupBy(
        F.floor(F.col("slot") / width)).applyInPandas(packed, "nth long, bits binary")
    bits = np.zeros(slots // 8, dtype=np.uint8)
    for part in parts.toLocalIterator():
        bits[part["nth"] * (width // 8) :][: width // 8] = np.frombuffer(part["bits"], dtype=np.uint8)
    return bits


def find_runs(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(key, run, doc_id, part, start, size) for the runs whose key passes the filter ``bits``.

    part tells apart texts that share a doc_id.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text"):
            texts = [t.encode() for t in rows["text"]]
            ids, parts = rows["doc_id"].to_numpy(), np.array(list(map(zlib.crc32, texts)), dtype=np.int64)
            for text, start, size, key, run in runs(texts):
                slot = key & (8 * len(sent.value) - 1)
                kept = sent.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1
                text = text[kept]
                yield pd.DataFrame({"key": key[kept], "run": run[kept], "doc_id": ids[text], "part": parts[text],
                                    "start": start[kept], "size": size[kept]})

    return long_enough(docs).mapInPandas(found, "key long, run long, doc_id long, part long, start long, size long")


def in_slices(made: Callable[[Callable[[DataFrame], DataFrame]], DataFrame], label: str) -> DataFrame:
    """Store what ``made`` makes from one slice of the runs after the other.

    It gets a function that takes the slice out of a table. All runs at once would take more room than the texts.
    """
    slices = [stored(made(lambda rows: rows.filter(F.col("run").bitwiseAND(SLICES - 1) == nth)), label)
              for nth in range(SLICES)]
    return reduce(DataFrame.unionByName, slices)


def first_windows(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """(run, firsts): for each window of the sampled runs, the smallest doc_id with such a window, if it is not alone.

    ``samples`` has one place (doc_id, part, start, size) for every distinct run; it holds the smallest doc_id.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text"):
            for doc_id, text, places in zip(rows["doc_id"], rows["text"], rows["places"]):
                raw, begun, out = np.frombuffer(text.encode(), dtype=np.uint8), -1, []
                for start, size, run in sorted((p["start"], p["size"], p["run"]) for p in places):
                    if start // SEGMENT != begun:
                        begun = start // SEGMENT
                        own = window_hashes(raw[begun * SEGMENT : (begun + 1) * SEGMENT + LONGEST_RUN + LENGTH])[0].view(np.int64)
                    out.append((run, doc_id, own[start % SEGMENT : start % SEGMENT + size]))
                yield pd.DataFrame(out, columns=["run", "doc_id", "windows"])

    places = samples.groupBy(F.col("doc_id").alias("_doc"), F.col("part").alias("_part")).agg(
        F.collect_list(F.struct("run", "start", "size")).alias("places"))
    packed = stored(docs.join(places, (F.col("doc_id") == F.col("_doc")) & (F.crc32("text") == F.col("_part"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", "places").mapInPandas(
        hashed, "run long, doc_id long, windows array<long>"), "windows")
    firsts = stored(packed.select("doc_id", F.explode("windows").alias("window")).groupBy("window").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("window", "first"), "firsts")
    # As a set, since a text that stands in several rows of one document gives its windows several times.
    return in_slices(lambda some: some(packed).select("run", F.posexplode("windows").alias("nth", "window")).join(
        firsts, "window").groupBy("run").agg(F.map_from_entries(F.collect_set(F.struct("nth", "first"))).alias("firsts")),
        "first-windows")


def cut_places(shared: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, part, cuts): the windows of each text that an earlier document holds too.

    A cut is FOLLOWING times the place of a window, plus the number of windows right after it that go as well.
    """
    places = F.sequence(F.lit(0), F.col("size").cast("int") - 1)
    gone = shared.join(known, "run").withColumn("gone", F.when(F.col("first") < F.col("doc_id"), places).when(
        F.col("firsts").isNotNull(), F.filter(places, lambda i: F.col("firsts")[i] < F.col("doc_id"))))
    after = F.array_max("gone") - F.array_min("gone")
    cut = F.when(F.size("gone") > after, F.array((F.col("start") + F.array_min("gone")) * FOLLOWING + after)).otherwise(
        F.transform("gone", lambda i: (F.col("start") + i) * FOLLOWING))
    return gone.filter(F.size("gone") > 0).select("doc_id", "part", cut.alias("cut")).groupBy("doc_id", "part").agg(
        F.flatten(F.collect_set("cut")).alias("cuts"))


def drop_repeated_passages(docs: DataFrame, most_slots: int = 1 << 30) -> DataFrame:
    """Remove every byte inside a string of LENGTH bytes that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the other bytes, for every row of ``docs``.
    Strings are judged on the texts as given. A null text counts as empty. Rows that share a doc_id are one document:
    they don't shorten each other. A row without doc_id stays as it is and shortens none. An empty table gives an
    empty table. A filter of the keys of repeated runs, of ``most_slots`` bits at most, is sent to all executors, so that
    most other runs are never written. Those that pass it by chance change nothing: no other text holds them.
    """
    docs = docs.select("doc_id", "text")
    repeated = stored(repeated_keys(docs), "repeated-keys")
    shared = stored(find_runs(docs, key_filter(repeated, most_slots)), "shared-runs")
    distinct = stored(shared.groupBy("key", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "part", "start", "size")).alias("place")).select(
        "key", "run", "n", "place.*"), "distinct-runs")
    varied = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    firsts = first_windows(docs, distinct.join(varied, "key"))
    # A run's windows stand first where the run does, unless other runs hold them too.
    known = distinct.select("run", "n", F.col("doc_id").alias("first")).join(firsts, "run", "left").filter(
        "n > 1 or firsts is not null").drop("n")
    cuts = in_slices(lambda some: cut_places(some(shared), some(known)), "cuts").groupBy(
        F.col("doc_id").alias("_doc"), F.col("part").alias("_part")).agg(F.flatten(F.collect_list("cuts")).alias("cuts"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(texts, cuts):
            raw = (text or "").encode()
            if places is None:
                out.append((len(raw), 0, 0, raw))
                continue
            change = np.zeros(len(raw) + 1, dtype=np.int32)
            first = places // FOLLOWING
            np.add.at(change, first, 1)
            np.add.at(change, first + places % FOLLOWING + LENGTH, -1)
            removed = np.cumsum(change[:-1]) > 0
            spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            out.append((len(raw), int(removed.sum()), spans, np.frombuffer(raw, dtype=np.uint8)[~removed].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.join(cuts, (F.col("doc_id") == F.col("_doc")) & (
        F.crc32("text") == F.col("_part")), "left")
    return rows.select("doc_id", cut("text", "cuts").alias("_cut")).select("doc_id", "_cut.*")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats, in how many stretches, and the SHA-256 of the others."""
    return drop_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
