"""Nearest neighbours through an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by centroids of its own, so that a few centroids make many
cells: one for each pair. For a query, a heap yields the cells in order of the summed distances of their centroids,
until the cells hold a given share of all rows; the rows in these cells are ranked by their true distance. The share
is found on a sample, as the one that gives the wanted recall there.

Rows are stored by cell in blocks of bounded size. A query goes only to the blocks with a cell that it visits, and each
pair of a block and a group of queries is one piece of work, so neither a crowded cell nor many queries end in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agentfold.llm.base import stored
from agentfold.session import configure

BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and of b, by the expanded formula."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None] - 2 * a @ b.T, 0)


def centroids(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced starting rows."""
    out = rows[np.linspace(0, len(rows) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = squared(rows, out).argmin(axis=1)
        sums = np.zeros_like(out)
        np.add.at(sums, near, rows)
        count = np.bincount(near, minlength=len(out))
        out[count > 0] = sums[count > 0] / count[count > 0, None]
    return out


@dataclass
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    share: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, recall: float, neighbours: int) -> MultiIndex:
        """Centroids from the sample for a table of ``rows`` rows, and the share of rows that gives ``recall``."""
        k, half = int(np.clip((rows / 50) ** 0.5, 1, min(256, len(sample)))), sample.shape[1] // 2
        index = cls(centroids(sample[:, :half], k), centroids(sample[:, half:], k))
        asked = np.linspace(0, len(sample) - 1, min(300, len(sample))).astype(int)
        true = squared(sample[asked], sample)
        true[np.arange(len(asked)), asked] = np.inf
        nearest = np.argsort(true, axis=1)[:, :neighbours]
        cells = index.cells(sample)
        count, needed = np.bincount(cells, minlength=k * k), []
        for query, found in zip(sample[asked], nearest):
            sums = index.sums(query[None])[0]
            order = np.argsort(sums, kind="stable")
            before = np.zeros(k * k)
            before[order] = np.cumsum(count[order]) / len(sample)
            needed.append(before[cells[found]])
        index.share = float(np.quantile(np.concatenate(needed), recall)) if len(sample) > 1 else 1.0
        return index

    def cells(self, rows: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return squared(rows[:, :half], self.left).argmin(axis=1) * len(self.right) + squared(
            rows[:, half:], self.right).argmin(axis=1)

    def sums(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, the summed squared distances of the halves to the cell's centroids."""
        half = self.left.shape[1]
        a, b = squared(queries[:, :half], self.left), squared(queries[:, half:], self.right)
        return (a[:, :, None] + b[:, None]).reshape(len(queries), -1)

    def visit(self, query: np.ndarray, count: np.ndarray, least: int) -> list[int]:
        """Cells in order of summed distance, until they hold the index's share of all rows, and ``least`` rows at least."""
        half, n = self.left.shape[1], len(self.right)
        a, b = squared(query[None, :half], self.left)[0], squared(query[None, half:], self.right)[0]
        i, j = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        a, b, i, j = a[i].tolist(), b[j].tolist(), i.tolist(), j.tolist()
        wanted, out, heap = max(least, self.share * count.sum()), [], [(a[0] + b[0], 0, 0)]
        while heap and wanted > 0:
            _, x, y = heapq.heappop(heap)
            cell = i[x] * n + j[y]
            if count[cell]:
                out.append(cell)
                wanted -= count[cell]
            if y + 1 < len(b):
                heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
        return out


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the rows that can be compared: no null or infinite parts, not all zero, of the most usual length."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    return rows.filter(F.size("v") == (rows.agg(F.mode(F.size("v"), True)).first()[0] or 0))


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", neighbours: int = 10,
            recall: float = 0.96, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, id, score): for each query its nearest other rows by Euclidean distance, ties to smaller ids.

    ``is_query`` says of the column ``id`` which rows are queries. ``recall`` is the share of true neighbours aimed at;
    ``sample`` rows at most, those with the lowest hashes of their ids, set the centroids. Rows whose vector is null,
    zero, of another length, or has null or infinite parts take no part. Of rows that share an id and are queries, the
    one with the smallest vector asks; they are no candidates of their own. No usable rows give no result.
    """
    rows = stored(usable(vectors, key, vector), "vectors")
    total = rows.count()
    learnt = rows.orderBy(F.xxhash64("id"), "id", "v").limit(sample).select("v").toPandas()
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    index = MultiIndex.fit(np.array(learnt["v"].tolist()), total, recall, neighbours)

    @F.pandas_udf("int")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            yield pd.Series(index.cells(np.array(v.tolist())), dtype="int32")

    placed = stored(rows.withColumn("cell", cell_of("v")), "vector-cells")
    # At most 256 * 256 cells, whatever the size of the table.
    counted = placed.groupBy("cell").count().toPandas()
    count = np.zeros(len(index.left) * len(index.right), dtype=np.int64)
    count[counted["cell"]] = counted["count"]
    parts = np.maximum(1, -(-count // BLOCK_ROWS))
    first = np.cumsum(count) // BLOCK_ROWS + np.cumsum(parts - 1) - (parts - 1)

    @F.pandas_udf("long")
    def block_of(cell: pd.Series, salt: pd.Series) -> pd.Series:
        return pd.Series(first[cell] + salt % parts[cell])

    @F.pandas_udf("array<long>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for queries in batches:
            found = (index.visit(np.asarray(q), count, neighbours + 1) for q in queries)
            yield pd.Series([np.unique(np.concatenate([first[c] + np.arange(parts[c]) for c in cells])) for cells in found])

    def ranked(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """The nearest rows of a block for each of some queries."""
        out = []
        if len(queries) and len(block):
            block = block.sort_values("id", kind="stable")
            ids, v = block["id"].to_numpy(), np.array(block["v"].tolist())
            for part in np.array_split(np.arange(len(queries)), -(-len(queries) // 256)):
                asking, q = queries["query_id"].to_numpy()[part], np.array(queries["q"].iloc[part].tolist())
                rough = squared(q, v)
                rough[asking[:, None] == ids[None]] = np.inf
                last = min(neighbours, len(ids)) - 1
                # The expanded formula is off by rounding; all rows that might belong are measured exactly.
                limit = np.partition(rough, last, axis=1)[:, last] * (1 + 1e-9) + 1e-9 * (q**2).sum(axis=1)
                for i, query in enumerate(asking):
                    near = np.flatnonzero((rough[i] <= limit[i]) & np.isfinite(rough[i]))
                    exact = np.sqrt(((v[near] - q[i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:neighbours]
                    out.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    blocks = placed.select("id", "v", block_of("cell", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).alias("block"))
    asked = (placed.filter(is_query).groupBy(F.col("id").alias("query_id")).agg(F.min("v").alias("q")))
    groups = F.lit(max(1, -(-asked.count() // QUERY_ROWS)))
    routes = stored(asked.select("query_id", "q", F.pmod(F.xxhash64("query_id"), groups).alias("part"),
                                 F.explode(visited("q")).alias("block")), "vector-routes")
    pairs = routes.select(F.col("block").alias("to_block"), F.col("part").alias("to_part")).distinct()
    work = blocks.join(pairs, F.col("block") == F.col("to_block")).drop("block")
    found = routes.groupBy("block", "part").cogroup(work.groupBy("to_block", "to_part")).applyInPandas(
        ranked, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "id", "score")


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = configure(spark).read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
