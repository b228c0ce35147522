"""Graph jobs over lineage edges and tool delegations.

All traversals are frontier loops of equi-joins: each round joins only the
newest frontier to the edge list, removes pairs already seen with an
anti-join, and stops when the frontier is empty (or at a depth bound).  A pair
is visited once per start node, so cycles terminate.  Between rounds the
frontier is written to the shared work folder, which cuts its
lineage, so long traversals neither grow the plan nor replay old rounds after
a lost executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentfold.functions.json import string_items
from agentfold.sources.tables import stored


def materialize(df: DataFrame) -> DataFrame:
    """Make ``df`` concrete and cut its lineage, by a table in the shared folder.

    Unlike a checkpoint, it is compressed by column, and joins know its size.
    """
    return stored(df, "kept")


def lineage_tree(data_sources: DataFrame) -> DataFrame:
    """Root, depth and root-to-row path of each data-source relationship within its agent.

    A NULL or unknown parent makes a root; rows in a parent cycle, or below
    one, get NULL root, depth and path.
    """
    edges = data_sources.select("agent_id", "relationship_id", "parent_relationship_id").distinct()
    known = edges.select("agent_id", F.col("relationship_id").alias("parent_relationship_id"), F.lit(True).alias("_k"))
    tagged = edges.join(known, ["agent_id", "parent_relationship_id"], "left")
    roots = tagged.filter(F.col("parent_relationship_id").isNull() | F.col("_k").isNull())
    children = tagged.filter(F.col("parent_relationship_id").isNotNull() & F.col("_k")).select(
        "agent_id", "relationship_id", "parent_relationship_id"
    )
    level = materialize(roots.select(
        "agent_id", "relationship_id", F.col("relationship_id").alias("root_relationship_id"),
        F.lit(0).alias("depth"), F.array("relationship_id").alias("path"),
    ))
    placed = [level]
    while True:
        nxt = children.join(
            level.select(
                "agent_id", F.col("relationship_id").alias("parent_relationship_id"), "root_relationship_id",
                "depth", "path",
            ),
            ["agent_id", "parent_relationship_id"],
        ).select(
            "agent_id", "relationship_id", "root_relationship_id", (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array("relationship_id")).alias("path"),
        )
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        placed.append(nxt)
        level = nxt
    tree = placed[0]
    for p in placed[1:]:
        tree = tree.unionByName(p)
    return edges.select("agent_id", "relationship_id").join(tree, ["agent_id", "relationship_id"], "left").select(
        "agent_id", "relationship_id", "root_relationship_id", F.col("depth").cast("int"), "path"
    )


def reach(edges: DataFrame, starts: DataFrame, max_depth: int | None) -> DataFrame:
    """Fewest-hop reachability from each start over directed ``edges(src, dst)``.

    ``starts(start)``, or ``starts(start, node)`` to begin at several nodes
    under one name.  Returns (start, node, hops) for nodes reachable by 1
    to ``max_depth`` edges (no bound when None); a start is its own target
    only through a cycle.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    first = "node" if "node" in starts.columns else "start"
    frontier = materialize(starts.select("start", F.col(first).alias("node")).distinct())
    found = []
    seen = None
    hops = 0
    while max_depth is None or hops < max_depth:
        hops += 1
        nxt = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select("start", F.col("dst").alias("node"))
            .distinct()
        )
        if seen is not None:
            nxt = nxt.join(seen, ["start", "node"], "left_anti")
        nxt = materialize(nxt.withColumn("hops", F.lit(hops)))
        if nxt.isEmpty():
            break
        found.append(nxt)
        frontier = nxt.select("start", "node")
        seen = frontier if seen is None else seen.unionByName(frontier)
    if not found:
        return starts.sparkSession.createDataFrame([], "start string, node string, hops int")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


BITS = 15  # Spark's bitmaps hold 2 ** 15 bits.


def reach_from_each(edges: DataFrame, starts: DataFrame, max_depth: int) -> DataFrame:
    """What :func:`reach` gives for starts that are nodes, for graphs in which most starts reach most nodes.

    A node keeps one bit for each start that reaches it. So what is stored and shuffled grows with edges times starts, at a
    bit each, and the pairs themselves are only made as they are read.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    starts = materialize(starts.select("start").distinct().withColumn("_n", F.monotonically_increasing_id()))
    changed = materialize(starts.groupBy(F.col("start").alias("node"), F.shiftright("_n", BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("_n").bitwiseAND(2**BITS - 1)).alias("bits")))
    rounds, known = [], None
    for hops in range(1, max_depth + 1):
        found = changed.join(edges, changed["node"] == edges["src"]).select(
            F.col("dst").alias("node"), "part", "bits", F.lit(None).cast("binary").alias("before"))
        if known is not None:
            found = found.unionByName(known.select("node", "part", "bits", F.col("bits").alias("before")))
        known = materialize(found.groupBy("node", "part").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.max("before").alias("before")))
        changed = known.filter(~F.col("bits").eqNullSafe(F.col("before")))
        if changed.isEmpty():
            break
        rounds.append(changed.withColumn("hops", F.lit(hops)))
    if not rounds:
        return starts.sparkSession.createDataFrame([], "start string, node string, hops int")
    new = reduce(DataFrame.unionByName, rounds).mapInArrow(_new_bits(), "node string, hops int, _n long")
    return new.join(starts, "_n").select("start", "node", "hops")


def _new_bits():
    """A function that gives a row for each bit of ``bits`` that ``before`` lacks."""

    def unpack(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 32):  # Each row may hold thousands of bits.
                some = batch.slice(at, 32)
                column = lambda name: some.column(some.schema.get_field_index(name))
                bits = [np.frombuffer(b, np.uint8) for b in column("bits").to_pylist()]
                before = [np.frombuffer(b or bytes(len(now)), np.uint8) for b, now in zip(column("before").to_pylist(), bits)]
                row, bit = np.nonzero(np.unpackbits(np.stack(bits) & ~np.stack(before), axis=1, bitorder="little"))
                part = column("part").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [column("node").take(pa.array(row)), column("hops").take(pa.array(row)),
                     pa.array((part[row].astype(np.int64) << BITS) + bit)], ["node", "hops", "_n"])

    return unpack


def lineage_reach_sensitive(data_sources: DataFrame, max_depth: int = 10, each_seed: bool = True) -> DataFrame:
    """Objects downstream of objects that feed sensitive data, with fewest hops, across agents.

    One row per seed and object. Their number grows with the square of a connected graph, so they are never stored; without ``each_seed`` there is
    one row per object (object_id, hops), counted from the nearest seed.
    """
    edges = data_sources.filter(F.col("source_object_id").isNotNull() & F.col("target_object_id").isNotNull()).select(
        F.col("source_object_id").alias("src"), F.col("target_object_id").alias("dst")
    )
    flagged = F.col("contains_pii") | F.col("contains_phi") | F.col("contains_pci")
    seeds = data_sources.filter(F.coalesce(flagged, F.lit(False)) & F.col("source_object_id").isNotNull()).select(
        F.col("source_object_id").alias("start")
    )
    if not each_seed:
        r = reach(edges, seeds.select(F.lit("any").alias("start"), F.col("start").alias("node")), max_depth)
        return r.select(F.col("node").alias("object_id"), F.col("hops").cast("int"))
    r = reach_from_each(edges, seeds, max_depth)
    return r.select(
        F.col("start").alias("seed_object_id"), F.col("node").alias("object_id"), F.col("hops").cast("int")
    )


def delegation_pairs(tools: DataFrame) -> DataFrame:
    """(agent_id, tool_id, delegate_agent_id) for tools that allow delegation."""
    return (
        tools.filter(F.col("delegation_possible"))
        .select("agent_id", "tool_id", F.explode(string_items(F.col("allowed_delegates"))).alias("delegate_agent_id"))
        .distinct()
    )


def delegation_edges(tools: DataFrame, agents: DataFrame) -> DataFrame:
    """Delegation pairs, with whether the delegate is a known current agent."""
    known = agents.filter("is_current").select(F.col("agent_id").alias("delegate_agent_id")).distinct()
    known = known.withColumn("delegate_known", F.lit(True))
    return delegation_pairs(tools).join(known, "delegate_agent_id", "left").select(
        "agent_id", "tool_id", "delegate_agent_id", F.coalesce("delegate_known", F.lit(False)).alias("delegate_known")
    )


def delegation_closure(tools: DataFrame) -> DataFrame:
    """Every agent reachable from each agent through delegation chains, with fewest hops."""
    pairs = delegation_pairs(tools)
    edges = pairs.select(F.col("agent_id").alias("src"), F.col("delegate_agent_id").alias("dst"))
    starts = pairs.select(F.col("agent_id").alias("start"))
    r = reach(edges, starts, None)
    return r.select(F.col("start").alias("agent_id"), F.col("node").alias("reachable_agent_id"), F.col("hops").cast("int"))


def shared_object_groups(data_sources: DataFrame) -> DataFrame:
    """Connected components of agents linked by shared data objects.

    Label propagation on the agent-object graph: each round gives every object
    the smallest label of its agents and every agent the smallest label of its
    objects (both map-side aggregations), until no label changes.  The label
    is the smallest agent id of the component.
    """
    links = (
        data_sources.select("agent_id", F.col("source_object_id").alias("obj"))
        .unionByName(data_sources.select("agent_id", F.col("target_object_id").alias("obj")))
        .filter(F.col("obj").isNotNull())
        .distinct()
    )
    links = materialize(links)
    agents = data_sources.select("agent_id").distinct()
    labels = materialize(agents.withColumn("label", F.col("agent_id")))
    while True:
        obj_label = links.join(labels, "agent_id").groupBy("obj").agg(F.min("label").alias("label"))
        from_objs = links.join(obj_label, "obj").groupBy("agent_id").agg(F.min("label").alias("_new"))
        new = labels.join(from_objs, "agent_id", "left").select(
            "agent_id", F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label"),
            (F.col("_new") < F.col("label")).alias("_changed"),
        )
        new = materialize(new)
        changed = new.filter(F.col("_changed")).limit(1).count()
        labels = new.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("agent_id", F.col("label").alias("group_id"), "group_size")
