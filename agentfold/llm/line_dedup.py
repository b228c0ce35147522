"""Removal of lines that many documents repeat, from levelled sorted runs of line hashes.

Documents are taken in batches, largest ids first. A batch is reduced to one entry per line: how many of its
documents hold the line, and the largest of their ids. Entries whose line is already decided by an earlier run are
taken out by a merge anti-join; the rest become a new run, sorted by line hash. When a level holds ``fanout`` runs,
they are merged into one run of the next level, so the number of runs grows with the logarithm of the batches.
Runs are bucketed by line hash, so the anti-joins don't shuffle them again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import documents, stored
from agentfold.sources.tables import new_run_folder


def line_hash(line: bytes, min_length: int) -> bytes | None:
    """128 bits of a line without outer blanks and A-Z in lower case; None if that is under ``min_length`` characters."""
    key = line.strip().lower()
    if len(key) < min_length or not key.isascii() and len(key.decode("utf-8", "replace")) < min_length:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def line_entries(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, line): the hash of every line that is long enough, once per document row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [{line_hash(x, min_length) for x in (t or "").encode().split(b"\n")} - {None} for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "line": [list(x) for x in found]}).explode("line").dropna()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null").mapInPandas(
        hashed, "doc_id long, line binary")


class LineRuns:
    """Sorted runs of (line, n_docs, last_doc) in levels; batches must come with falling document ids."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_run_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def _run(self, entries: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (entries.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.read.schema("line binary, n_docs long, last_doc long").parquet(
            *[f"{self.folder}/{name}" for name in runs])
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (doc_id, line) whose ids are all below those of earlier batches."""
        entries = batch.groupBy("line").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in (run for level in self.levels for run in level):
            entries = entries.join(self.spark.table(run).filter(F.col("n_docs") >= self.min_docs), "line", "left_anti")
        self.levels[0].append(self._run(entries))
        for level, runs in enumerate(self.levels):
            if len(runs) == self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._run(self._merged(runs)))
                self.levels[level] = []

    def repeated(self) -> DataFrame:
        """(line, last_doc) of the lines that at least ``min_docs`` documents hold."""
        return self._merged([run for level in self.levels for run in level]).filter(
            F.col("n_docs") >= self.min_docs).select("line", "last_doc")


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Take lines held by at least ``min_docs`` documents out of all of them but the one with the largest id.

    Lines are compared without outer blanks and with A-Z in lower case, and only from ``min_length`` characters on.
    Returns the columns of ``docs``, with what stays of ``text``, plus n_lines and n_dropped. A null text counts as
    one empty line and becomes an empty text. Rows that share a doc_id count as one document. A row without doc_id is
    neither counted nor changed. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    entries = stored(line_entries(docs, min_length), "line-entries")
    cuts = sorted(set(entries.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    runs = LineRuns(spark, min_docs)
    for low, high in reversed(list(zip([None, *cuts], [*cuts, None]))):
        batch = entries if low is None else entries.filter(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.filter(F.col("doc_id") <= high))
    repeated = stored(runs.repeated(), "repeated-lines")
    drops = (entries.join(repeated, "line").filter(F.col("doc_id") < F.col("last_doc"))
             .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lines")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, drop: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, drop):
            lines = (text or "").encode().split(b"\n")
            gone = set() if gone is None else set(gone)
            stay = [x for x in lines if line_hash(x, min_length) not in gone] if gone else lines
            out.append((b"\n".join(stay).decode(), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # As one struct, the columns of docs can't clash with those added here.
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*names).alias("row")).join(drops, F.col("row.doc_id") == F.col("id"), "left").select(
        "row", kept("row.text", "lines").alias("kept"))
    return rows.select(*[F.col("kept.text" if c == "text" else f"row.`{c}`").alias(c) for c in names],
                       "kept.n_lines", "kept.n_dropped")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those dropped as repeated elsewhere, and the SHA-256 of what stays."""
    return drop_repeated_lines(documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
