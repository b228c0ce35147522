"""What changed from card to card, or since an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentfold.operators.children import CHILDREN, element_rows
from agentfold.operators.history import CONFIG_FIELDS, config_observations
from agentfold.operators.inventory import schema_parameters
from agentfold.operators.sequence import sequence


def tool_schema_changes(cards: DataFrame) -> DataFrame:
    """Changes of tool parameters that break callers, against the agent's nearest earlier card with the same tool.

    ``cards`` are loaded cards with their number ``pos``. A parameter is removed, has another type (type_changed), or is
    required and was not before (now_required). Schemas are only taken apart where their text changed.
    """
    tools = element_rows(cards, CHILDREN["agent_tools"]).select(
        "agent_id", "pos", "tool_id", F.coalesce("input_schema_json_text", F.lit("")).alias("schema"))
    # A thousand cards at a time, so that an agent with very many is not sorted by one task.
    placed = sequence(tools, ["agent_id", "tool_id"], ["pos"], F.floor(F.col("pos") / 1000), pos="_nth", prev={"schema": "_before"})
    changed = placed.filter(F.col("_before") != F.col("schema"))
    before, after = schema_parameters(F.col("_before")), schema_parameters(F.col("schema"))
    key = ["agent_id", "pos", "tool_id", "name"]
    old = changed.select(*key[:3], F.explode(before).alias("_p")).select(
        *key[:3], "_p.name", F.col("_p.type").alias("old_type"), F.col("_p.required").alias("_old_required"),
        F.lit(True).alias("_old"))
    new = changed.select(*key[:3], F.explode(after).alias("_p")).select(
        *key[:3], "_p.name", F.col("_p.type").alias("new_type"), F.col("_p.required").alias("_new_required"),
        F.lit(True).alias("_new"))
    both = F.col("_old") & F.col("_new")
    kinds = F.array_compact(F.array(
        F.when(F.col("_new").isNull(), F.lit("removed")),
        F.when(both & ~F.col("old_type").eqNullSafe(F.col("new_type")), F.lit("type_changed")),
        F.when(F.col("_new_required") & ~F.coalesce("_old_required", F.lit(False)), F.lit("now_required"))))
    found = old.join(new, key, "full").select(*key, "old_type", "new_type", F.explode(kinds).alias("change"))
    return found.join(cards.select("agent_id", "pos", "ingest_id", "ingested_at"), ["agent_id", "pos"]).select(
        "ingest_id", "agent_id", "tool_id", F.col("name").alias("parameter_name"), "change", "old_type", "new_type",
        F.col("ingested_at").alias("changed_at"))


AREAS = {"tools": "agent_tools", "data_sources": "agent_data_sources", "ai_models": "agent_ai_models"}


def changed_since(cards: DataFrame, instants: DataFrame) -> DataFrame:
    """Agents whose configuration, tools, data sources or models differ from those at an instant of their own.

    ``cards`` are loaded cards with their number ``pos``, ``instants`` has (agent_id, assessment_ts). An agent's state at an
    instant is that of its newest card until then, so two cards of each agent are read and no more.
    """
    until = F.when(F.col("ingested_at") <= F.col("assessment_ts"), F.col("pos"))
    ends = cards.select("agent_id", "pos", "ingested_at").join(instants, "agent_id").groupBy("agent_id", "assessment_ts").agg(
        F.max("pos").alias("now"), F.max(until).alias("then")).filter(~F.col("now").eqNullSafe(F.col("then")))
    wanted = ends.select("agent_id", F.explode(F.array("now", "then")).alias("pos")).filter("pos is not null")
    two = cards.join(wanted, ["agent_id", "pos"])
    # Settings without a card are all null, as those of a card without a configuration.
    settings = config_observations(two).select("agent_id", *[n for n, _ in CONFIG_FIELDS], "ingest_id").join(
        two.select("ingest_id", "pos"), "ingest_id").select(
        "agent_id", "pos", F.lit("configuration").alias("area"), F.nullif(F.to_json(F.struct(*[n for n, _ in CONFIG_FIELDS])),
                                                                          F.lit("{}")).alias("value"))
    parts = settings.filter("value is not null")
    for area, table in AREAS.items():
        parts = parts.unionByName(element_rows(two, CHILDREN[table]).select(
            "agent_id", "pos", F.lit(area).alias("area"), F.col("_vh").alias("value")))
    side = lambda c: F.array_sort(F.collect_list(F.when(F.col("pos") == F.col(c), F.col("value"))))
    areas = ["configuration", *AREAS]
    order = F.array(*map(F.lit, areas))
    differs = ends.join(parts, "agent_id").groupBy("agent_id", "assessment_ts", "area").agg(
        side("now").alias("_now"), side("then").alias("_then")).filter("_now != _then")
    return differs.groupBy("agent_id", "assessment_ts").agg(F.collect_set("area").alias("_areas")).select(
        "agent_id", "assessment_ts", F.filter(order, lambda a: F.array_contains("_areas", a)).alias("changed_areas"))
