"""Mixing of sources to target weights by pivotal dependent rounding, in DataFrame functions only.

A source's target divided by its size gives the copies that each of its documents should get on average. The whole
part is taken as it is; the fraction is rounded so that the words taken from the source still add up. For that, two
documents with fractions trade words at random, without a change in their sum or in either's expected share, until one
of them is settled; the other goes on to trade with the next. Groups of documents do this apart from each other, their
unsettled rests meet in groups of groups, and so on up a tree, until one document per source is drawn by its fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agentfold.llm.base import WORD, documents, stored

# How many documents, or rests of groups, trade in one group of the tree.
GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, n_docs, target) from (source, size).

    Sources in order of code points, null last, get the weights in turn. ``share`` times all sizes is divided by
    weight; a source gets ``most`` times its size at most, and what it leaves goes to the others by weight.
    """
    everything, order = Window.partitionBy(), F.col("source").asc_nulls_last()
    fullest = Window.orderBy(F.col("room") / F.col("weight"), order)
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (
                (F.row_number().over(Window.orderBy(order)) - 1) % len(weights) + 1).cast("int")))
            .withColumn("room", F.col("source_size") * F.lit(float(most)))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("room_before", F.sum("room").over(fullest.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("weight_left", F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))))
    left = F.col("total") - F.coalesce("room_before", F.lit(0.0))
    rows = rows.withColumn("full", F.col("room") * F.col("weight_left") <= left * F.col("weight"))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything), F.lit(0.0))
    others = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return rows.withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight") / others)
                           ).select("source", "source_size", "n_docs", "target")


def _unit(seed: int, *ids: Column) -> Column:
    """A number from 0 to 1 that depends only on the seed and the ids."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ids), 11) * F.lit(2.0 ** -53)


def _trade(seed: int):
    """One trade between the unsettled document of a group and its next one."""

    def settled(doc: Column, extra: int) -> Column:
        return F.array(F.struct(doc["doc_id"].alias("doc_id"), F.lit(extra).alias("extra")))

    def going_on(doc: Column, words: Column) -> Column:
        part = F.least(F.greatest((doc["size"] * doc["part"] + words) / doc["size"], F.lit(0.0)), F.lit(1.0))
        return F.struct(doc["order"].alias("order"), doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
                        part.alias("part"))

    def trade(state: Column, new: Column) -> Column:
        old, done = state["rest"], state["done"]
        old_has, old_lacks = old["size"] * old["part"], old["size"] * (1 - old["part"])
        new_has, new_lacks = new["size"] * new["part"], new["size"] * (1 - new["part"])
        to_old, to_new = F.least(old_lacks, new_has), F.least(old_has, new_lacks)
        gains = _unit(seed, old["doc_id"], new["doc_id"]) * (to_old + to_new) < to_new

        def after(rest: Column, out: Column) -> Column:
            return F.struct(rest.alias("rest"), F.concat(done, out).alias("done"))

        return (F.when(old.isNull(), F.struct(new.alias("rest"), done.alias("done")))
                .when(gains & (old_lacks <= new_has), after(going_on(new, -old_lacks), settled(old, 1)))
                .when(gains, after(going_on(old, new_has), settled(new, 0)))
                .when(old_has <= new_lacks, after(going_on(new, old_has), settled(old, 0)))
                .otherwise(after(going_on(old, -new_lacks), settled(new, 1))))

    return trade


def rounded(parts: DataFrame, seed: int = 0) -> DataFrame:
    """(source, doc_id, extra) from (source, doc_id, size, part, n_docs): parts rounded to 0 or 1 within each source.

    The sum of size * extra in a source differs from that of size * part by the size of one document at most.
    """
    unsettled = "struct<order:bigint,doc_id:bigint,size:double,part:double>"
    groups = F.ceil(F.col("n_docs") / GROUP)
    level = parts.select("source", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), groups).alias("group"), F.struct(
        F.xxhash64("doc_id", F.lit(seed)).alias("order"), "doc_id", F.col("size").cast("double").alias("size"),
        F.col("part")).alias("rest"))
    most = parts.agg(F.max("n_docs")).first()[0] or 0
    done = []
    while True:
        start = F.struct(F.lit(None).cast(unsettled).alias("rest"),
                         F.array().cast("array<struct<doc_id:bigint,extra:int>>").alias("done"))
        level = stored(level.groupBy("source", "group").agg(F.array_sort(F.collect_list("rest")).alias("docs")).select(
            "source", "group", F.aggregate("docs", start, _trade(seed)).alias("out")).select(
            "source", "group", "out.*"), "mix-level")
        done.append(level.select("source", F.inline("done")))
        most = -(-most // GROUP)
        if most <= 1:
            break
        level = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), "rest")
    done.append(level.select("source", "rest.doc_id", (
        _unit(seed, F.col("rest.doc_id")) < F.col("rest.part")).cast("int").alias("extra")))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    return rows


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` with the copies of each that the mix takes: 0, 1 or 2.

    Returns the columns of ``docs`` plus size (words), source_size, target (words to take from the source) and copies.
    A null text has no words and gets no copies, as does an empty one. A null source is a source of its own. Rows that
    share doc_id and source are taken or left together. An empty table gives an empty table. The choice depends on
    ``seed`` and the rows alone, so that reruns agree.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")), "mix-sizes")
    targets = stored(source_targets(sized, weights, share), "mix-targets")
    asked = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    items = (sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).alias("a")
             .join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
             .select("doc_id", "a.source", "size", "source_size", "target", "n_docs", F.floor(asked).alias("whole"),
                     (asked - F.floor(asked)).alias("part")))
    extra = rounded(items.filter("size > 0 and part > 0"), seed)
    copies = stored(items.alias("a").join(extra.alias("b"), F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
                                          & F.col("a.source").eqNullSafe(F.col("b.source")), "left")
                    .select(F.col("a.doc_id").alias("id"), F.col("a.source").alias("source"), "source_size", "target",
                            F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
                            .cast("int").alias("copies")), "mix-copies")
    # As one struct, the columns of docs can't clash with those added here.
    own = docs.drop("size", "source_size", "target", "copies")
    rows = own.select(F.struct(*own.columns).alias("row"), words.alias("size"))
    return rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("source"))
                     ).select("row.*", "size", "source_size", "target", "copies")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix_sources(documents(spark, root).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
