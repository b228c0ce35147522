"""Stretches of text that repeat a few words over and over, found by matching a text within itself.

Texts are sequences of words. For widths 2, 4, 8 and so on, every text is cut into blocks of that width, and each block
asks for its nearest other occurrences on both sides. A wavelet tree over the suffix array answers: the occurrences of a
block are one range of the array, and the tree finds the next greater and next smaller position within the range. Inside
a repetition these neighbours lie exactly one period away, so their distance is a candidate. Comparing the text with
itself at that distance then gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentfold.llm.base import byte_words, pieces

# A run has at least this many words and this many times its period.
SHORTEST, TIMES = 6, 4
# Characters handled at once; about 16 bytes of memory for each word and each doubling of the longest repeat.
CHARS = 500_000


def prefix_classes(symbols: np.ndarray) -> tuple[list[np.ndarray], list[tuple[np.ndarray, ...]]]:
    """Sort all suffixes by prefixes of 1, 2, 4, ... symbols, until they all differ.

    Returns for each width the class of every position, named by its first place in the suffix array, and the blocks
    (position, first place, number of places) that occur more than once. Equal prefixes must not reach the last symbol.
    """
    n, width = len(symbols), 0
    rank, shared = np.zeros(n, dtype=np.int32), np.arange(n)
    classes, blocks = [], []
    while len(shared):
        second = symbols[shared] if width == 0 else rank[shared + width]
        key = rank[shared].astype(np.int64) * (n + 1) + second
        order = np.argsort(key)
        shared, key = shared[order], key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size, before = np.diff(np.append(first, len(key))), key // (n + 1)
        head = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        place = before[first] + first - head[np.searchsorted(head, first, side="right") - 1]
        rank[shared] = np.repeat(place, size)
        several = np.repeat(size > 1, size)
        width = max(1, width * 2)
        whole = several & (shared % width == 0)
        blocks.append((shared[whole], rank[shared[whole]], np.repeat(size, size)[whole]))
        shared = shared[several]
        classes.append(rank.copy())
    return classes, blocks


def wavelet_tree(values: np.ndarray) -> list[np.ndarray]:
    """For each bit of the values, highest first, how many of the first i values have a 0 there; ones follow zeros."""
    levels = []
    for bit in reversed(range(max(1, int(len(values)).bit_length()))):
        zero = (values >> bit) & 1 == 0
        levels.append(np.append(0, np.cumsum(zero)).astype(np.int32))
        values = np.concatenate([values[zero], values[~zero]])
    return levels


def smaller(tree: list[np.ndarray], low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
    """How many values in the places from ``low`` to before ``high`` are smaller than ``than``."""
    found = np.zeros(len(low), dtype=np.int64)
    for bit, zeros in zip(reversed(range(len(tree))), tree):
        one, a, b = (than >> bit) & 1 == 1, zeros[low], zeros[high]
        found += np.where(one, b - a, 0)
        low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
    return found


def nth(tree: list[np.ndarray], low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The value with ``n`` smaller ones in the places from ``low`` to before ``high``."""
    value = np.zeros(len(low), dtype=np.int64)
    for bit, zeros in zip(reversed(range(len(tree))), tree):
        a, b = zeros[low], zeros[high]
        one = n >= b - a
        n = n - np.where(one, b - a, 0)
        value |= one.astype(np.int64) << bit
        low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
    return value


def neighbours(classes: list[np.ndarray], blocks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions (a, b), a < b: a block and its nearest other occurrence, at most one block width away."""
    width = np.concatenate([np.full(len(b[0]), 1 << k) for k, b in enumerate(blocks) if k])
    at, low, size = (np.concatenate(x).astype(np.int64) for x in zip(*blocks[1:]))
    suffixes = np.empty(len(classes[0]), dtype=np.int64)
    suffixes[classes[-1]] = np.arange(len(suffixes))
    tree = wavelet_tree(suffixes)
    rank = smaller(tree, low, low + size, at)
    after, before = np.flatnonzero(rank + 1 < size), np.flatnonzero(rank > 0)
    right = nth(tree, low[after], (low + size)[after], rank[after] + 1)
    left = nth(tree, low[before], (low + size)[before], rank[before] - 1)
    near, nearby = right - at[after] <= width[after], at[before] - left <= width[before]
    return np.append(at[after][near], left[nearby]), np.append(right[near], at[before][nearby])


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in order of start and period; the last symbol must occur only once."""
    classes, blocks = prefix_classes(symbols)
    if len(blocks) < 2:
        return np.zeros((0, 3), dtype=np.int64)
    a, b = neighbours(classes, blocks)
    period, end, start = b - a, b.copy(), a.copy()
    for k in reversed(range(len(classes))):  # As far as the text equals itself, one period further on.
        end += (classes[k][end - period] == classes[k][end]).astype(np.int64) << k
        back = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (classes[k][back] == classes[k][back + period])
        start -= same.astype(np.int64) << k
    length = end - start
    runs = np.column_stack([start, length, period])[length >= np.maximum(SHORTEST, TIMES * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period cover the same words.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs in the words of each text, and leave only the first period of each.

    A run is a stretch of SHORTEST words or more that repeats its smallest period TIMES times or more, and that no
    neighbouring word extends. Returns for every row of ``docs`` doc_id, runs (start, length and period, in words, in
    order of start, then period) and collapsed: the words that no run holds after its first period, joined by blanks. A
    null text, or one without words, has no runs and collapses to an empty text. Rows are judged one by one, so repeated
    ids do no harm; an empty table gives an empty table. A long text is handled whole, in memory in proportion to it.
    """

    def collapsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, "text", CHARS):
            texts, number = list(map(byte_words, rows["text"])), {}
            # Each text ends with a symbol of its own.
            symbols = np.array([s for i, words in enumerate(texts) for s in
                                (*[number.setdefault(w, len(number)) for w in words], number.setdefault(i, len(number)))],
                               dtype=np.int64)
            runs = find_runs(symbols)
            begins = np.cumsum([0] + [len(words) + 1 for words in texts])
            owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
            runs[:, 0] -= begins[owner]
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            found, kept = [], []
            for words, low, high in zip(texts, cuts, cuts[1:]):
                own = runs[low:high]
                if len(own):
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, own[:, 0] + own[:, 2], 1)
                    np.add.at(change, own[:, 0] + own[:, 1], -1)
                    words = [w for w, covered in zip(words, np.cumsum(change)) if not covered]
                found.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "runs": found, "collapsed": kept})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the one with the smaller period. exponent_milli is how
    often the longest run holds its period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("-1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
