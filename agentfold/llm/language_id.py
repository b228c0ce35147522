"""Language identification by a small convolutional network over bytes, trained in numpy.

A text is cut into windows of fixed length, so that every byte of it counts. In each window, filters of several widths
slide over the bytes, and each filter keeps its highest response (max pooling). A linear layer and softmax turn these
into a probability per language. A document's log-probabilities are the means over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agentfold.llm.base import documents, pieces
from agentfold.operators.stats import nearest_rank

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
# Documents of each language that a network learns from.
LEARNT = 400


def windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of WINDOW, the last one filled up with zeros."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.concatenate([raw, np.zeros(-len(raw) % WINDOW, dtype=np.uint8)]).reshape(-1, WINDOW)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class ByteNetwork:
    """``taps[k][j]`` holds the response of each filter of width WIDTHS[k] to each byte at its place j."""

    languages: list[str]
    taps: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, cells: np.ndarray, names: list[str], epochs: int = 12, rate: float = 0.01) -> ByteNetwork:
        """Learn from windows and their languages by Adam; the same input gives the same network."""
        rng = np.random.default_rng(0)
        languages = sorted(set(names))
        goal = np.searchsorted(languages, names)
        taps = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        net = cls(languages, taps, rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                  np.zeros(len(languages), dtype=np.float32))
        values = [*net.taps, net.weights, net.bias]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(cells)), -(-len(cells) // 64)):
                step += 1
                for v, g, m, s in zip(values, net._gradients(cells[rows], goal[rows]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return net

    def _pooled(self, cells: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's highest response in each window, and where it is."""
        best, where = [], []
        for taps in self.taps:
            n = WINDOW - len(taps) + 1
            out = taps[0][cells[:, :n]]
            for j in range(1, len(taps)):
                out += taps[j][cells[:, j : n + j]]
            where.append(out.argmax(axis=1))
            best.append(np.take_along_axis(out, where[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), where

    def _gradients(self, cells: np.ndarray, goal: np.ndarray) -> list[np.ndarray]:
        pooled, where = self._pooled(cells)
        error = np.exp(self._log_softmax(pooled))
        error[np.arange(len(cells)), goal] -= 1
        error /= len(cells)
        back, out = error @ self.weights.T, []
        for k, taps in enumerate(self.taps):
            grad = np.zeros_like(taps)
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(taps)):
                at = np.take_along_axis(cells, where[k] + j, axis=1)
                np.add.at(grad[j], (at, np.arange(FILTERS)[None]), own)
            out.append(grad)
        return [*out, pooled.T @ error, error.sum(axis=0)]

    def _log_softmax(self, pooled: np.ndarray) -> np.ndarray:
        x = pooled @ self.weights + self.bias
        x -= x.max(axis=1, keepdims=True)
        return x - np.log(np.exp(x).sum(axis=1, keepdims=True))

    def predict(self, texts: list[str], batch: int = 512) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text, which must not be empty, and its probability."""
        parts = list(map(windows, texts))
        cells = np.concatenate(parts)
        logs = np.concatenate([self._log_softmax(self._pooled(cells[i : i + batch])[0])
                               for i in range(0, len(cells), batch)])
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        means = np.add.reduceat(logs.astype(np.float64), starts, axis=0) / np.array([len(p) for p in parts])[:, None]
        odds = np.exp(means - means.max(axis=1, keepdims=True))
        best = means.argmax(axis=1)
        return [self.languages[i] for i in best], odds.max(axis=1) / odds.sum(axis=1)


def usable(docs: DataFrame) -> DataFrame:
    return docs.filter("lang is not null and text is not null and length(text) > 0")


def learnt(docs: DataFrame, per_language: int = LEARNT) -> DataFrame:
    """(doc_id) of the documents that a network learns from: the first ``per_language`` of each language by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return usable(docs).select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(
        F.col("n") <= per_language).select("doc_id").distinct()


def train(docs: DataFrame, per_language: int = LEARNT, per_document: int = 4) -> ByteNetwork | None:
    """Fit a network to ``per_language`` documents of each language at most, chosen by a hash of their ids.

    ``per_document`` windows of each, evenly spread over the text, come to the driver. None if no text has a language.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                all_of_it = windows(text)
                some = all_of_it[np.unique(np.linspace(0, len(all_of_it) - 1, per_document).astype(int))]
                yield pd.DataFrame({"lang": lang, "cell": [x.tobytes() for x in some]})

    # These are at most per_language ids for each language, so that they can be broadcast at any size of corpus.
    chosen = usable(docs).join(F.broadcast(learnt(docs, per_language)), "doc_id", "left_semi").select("lang", "text")
    found = chosen.mapInPandas(cut, "lang string, cell binary").toPandas().sort_values(["lang", "cell"])
    if found.empty:
        return None
    cells = np.frombuffer(b"".join(found["cell"]), dtype=np.uint8).reshape(-1, WINDOW)
    return ByteNetwork.fit(cells, list(found["lang"]))


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` plus lang_pred and score (0 to 1), from whole texts.

    A text that is null, empty or without any letter gets ``und`` and 0, as does every text if ``network`` is None.
    """

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for rows in pieces([texts.to_frame("text").reset_index(drop=True)], "text"):
                part = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=rows.index)
                known = rows["text"].map(has_letter).astype(bool)
                if network and known.any():
                    names, scores = network.predict(list(rows["text"][known]))
                    part.loc[known, "lang_pred"], part.loc[known, "score"] = names, scores
                out.append(part)
            yield pd.concat(out)

    kept = F.struct(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    return docs.select(kept.alias("row"), guess("text").alias("guess")).select("row.*", "guess.*")


def least_scores(found: DataFrame, share: float = 0.01) -> dict[str, float]:
    """For each language the score that all but a ``share`` of its own documents reach.

    ``found`` is what ``identify`` gives. All labelled documents that ``train`` left out count, if the network names their
    language. A language with too few of these to tell (under 99 for a share of 0.01) is not in the result.
    """
    own = usable(found).filter("lang = lang_pred").join(F.broadcast(learnt(found)), "doc_id", "left_anti").select("lang", "score")
    # Scores crowd near 1, where the buckets are therefore narrow.
    bucket = F.floor(-1000 * F.log(1 - F.col("score") + 1e-12))
    limits = nearest_rank(own, ["lang"], "score", {"least": share}, bucket)
    return {r.lang: r.least for r in limits.filter(F.col("n") >= 1 / share - 1).collect()}


def is_held_out() -> Column:
    """Whether a document belongs to the third that no network learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document and its probability; held_out tells which took no part in training."""
    docs = documents(spark, root)
    network = train(docs.filter(~is_held_out()))
    return identify(docs.select("doc_id", is_held_out().alias("held_out"), "text"), network).drop("text")
