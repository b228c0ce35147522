"""Credentials in texts, with a verdict from the whole corpus, in DataFrame functions only.

Patterns find candidates. Every candidate value is then counted over the corpus by distinct repositories and owners.
A value that several owners hold, or that stands in many repositories of one owner, is an example that people copy; any
other one that looks random may be live, and gets a span of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import counted_spans, documents, stored

KINDS = ("assign", "access", "hex")
LIVE = "live"
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Greedy runs, so that a minimum length in the pattern finds the same runs as a check of the length afterwards.
ACCESS, HEX = "AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _matches(kind: str, hits: Column, gaps: Column) -> Column:
    """Places of ``hits``, from the texts before, between and after them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        value = F.regexp_extract(pair["hit"], ASSIGN, 2) if kind == "assign" else pair["hit"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """doc_id, owner, repository and spans (kind, start, end, value) of every row of ``docs``; a null text has none."""
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX)))
    text = F.coalesce("text", F.lit(""))
    places = [F.col(c).cast("string").alias(name) for c, name in ((owner, "owner"), (repository, "repository"))]
    rows = docs.select("doc_id", *places, text.alias("text"), *[
        F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()])
    none = F.array().cast(f"array<{SPAN}>")
    spans = F.concat(*[F.when(F.size(k) > 0, _matches(k, F.col(k), F.split("text", p, -1))).otherwise(none)
                       for k, p in patterns.items()])
    return rows.select("doc_id", "owner", "repository", F.filter(
        spans, lambda s: (s["kind"] != "assign") | (F.length(s["value"]) >= 6)).alias("spans"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 1,
                 max_repositories: int = 10, min_length: int = 16) -> DataFrame:
    """doc_id, spans (kind, start, end) and n_copied for every row of ``docs``.

    KINDS are values assigned to words like password, access key ids and long hexadecimal numbers. A span of kind
    ``live`` marks a value of ``min_length`` characters or more, with a digit and a letter, that in the whole corpus
    ``max_owners`` owners at most hold, in ``max_repositories`` repositories at most: an owner may use a live value in a few
    places, but not in many. n_copied counts the spans whose value exceeds either bound. ``repository`` and ``owner`` name
    columns; null is one more owner or repository. A null or empty text has no spans. Repeated rows get equal results.
    """
    names = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(owner).alias("_owner"),
                        F.col(repository).alias("_repository"), "text")
    found = stored(candidates(names, "_owner", "_repository"), "secret-candidates")
    held = found.select("doc_id", "owner", "repository", F.explode(F.array_distinct(F.transform(
        "spans", lambda s: F.xxhash64(s["value"])))).alias("value"))
    # One row per value and holder first, so that a value that very many rows hold is counted in many tasks.
    holders = held.select("value", F.inline(F.array(*[
        F.struct(F.lit(c).alias("what"), F.col(c).alias("name")) for c in ("owner", "repository")]))).distinct()
    counts = holders.groupBy("value").agg(
        F.count_if(F.col("what") == "owner").alias("n_owners"),
        F.count_if(F.col("what") == "repository").alias("n_repositories"))
    copied = stored(counts.filter((F.col("n_owners") > max_owners) | (F.col("n_repositories") > max_repositories)).select(
        "value"), "copied-secrets")
    marks = held.join(copied, "value").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("value").alias("_copied"))
    rows = found.join(marks, found["doc_id"].eqNullSafe(marks["_doc"]), "left").withColumn(
        "_copied", F.coalesce("_copied", F.array().cast("array<bigint>")))
    is_copied = lambda s: F.array_contains(F.col("_copied"), F.xxhash64(s["value"]))
    looks_live = lambda s: (~is_copied(s) & (F.length(s["value"]) >= min_length)
                            & s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    live = lambda s: F.struct(F.lit(LIVE).alias("kind"), (s["end"] - F.length(s["value"])).alias("start"),
                              s["end"].alias("end"))
    return rows.select("doc_id", F.concat(F.transform("spans", plain), F.array_distinct(F.transform(
        F.filter("spans", looks_live), live))).alias("spans"), F.size(F.filter("spans", is_copied)).alias("n_copied"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of those spans, and all spans as text."""
    return counted_spans(find_secrets(documents(spark, root)), KINDS, (LIVE,))
