"""Pairs of sets that share much, without comparing all pairs.

For two sets of given sizes, the wanted similarity fixes how many items they must share at least. So if the items of both
are in one order, rarest first, a pair that qualifies shares an item among the first few of each set. Only such pairs are
compared. A common item comes last in its sets and brings hardly any of them together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentfold.operators.graph import materialize


def agent_items(tables: dict[str, DataFrame]) -> DataFrame:
    """(id, item) of all that agents use; equal texts of different kinds are different items."""
    columns = [
        ("tool", "agent_tools", "tool_name"), ("object", "agent_data_sources", "source_object_id"),
        ("object", "agent_data_sources", "target_object_id"),
        ("application", "agent_business_applications", "business_application_id"),
        ("process", "agent_business_processes", "business_process_id"),
    ]
    return reduce(DataFrame.unionByName, [
        tables[t].filter(F.col(c) != "").select(F.col("agent_id").alias("id"), F.concat(F.lit(kind + ":"), c).alias("item"))
        for kind, t, c in columns])


def similar_sets(members: DataFrame, similarity: float) -> DataFrame:
    """(a, b, shared, similarity) of all pairs of sets, a < b, whose shared items are that part of all their items or more.

    ``members`` has (id, item); repeated rows count once. ``similarity`` is above 0.
    """
    members = members.distinct()
    frequency = members.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    sets = materialize(members.join(frequency, "item").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "item")))["item"].alias("items")))
    # A set of ``size`` items meets those of ``other`` items in the items that may come first in both. Sums are taken in
    # whole numbers, less a little, so that no rounding loses a pair.
    size = F.size("items")
    ways = sets.select("id", "items", size.alias("size"), F.explode(F.sequence(
        F.ceil(size * similarity - 1e-9).cast("int"), F.floor(size / similarity + 1e-9).cast("int"))).alias("other"))
    least = F.ceil((F.col("size") + F.col("other")) * (similarity / (1 + similarity)) - 1e-9).cast("int")
    keys = ways.select("id", "size", "other", F.explode(F.slice("items", 1, F.col("size") - least + 1)).alias("item"))
    a, b = keys.alias("a"), keys.alias("b")
    pairs = a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.size") == F.col("b.other"))
                   & (F.col("a.other") == F.col("b.size")) & (F.col("a.id") < F.col("b.id"))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    one, other = (sets.select(F.col("id").alias(k), F.col("items").alias(f"_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(one, "a").join(other, "b").select(
        "a", "b", shared.cast("long").alias("shared"), (shared / (F.size("_a") + F.size("_b") - shared)).alias("similarity")
    ).filter(F.col("similarity") >= similarity)
