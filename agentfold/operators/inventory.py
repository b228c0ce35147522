"""Cross-table views: tool servers, tags, tool parameters, coverage and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentfold.functions import json as J
from agentfold.functions.text import normalize_label


# What stands between the scheme, or a user name, and the port or path of a URL.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^:/?#@\s]+)"


def zero() -> Column:
    return F.lit(0).cast("long")


def server_inventory(servers: DataFrame, tools: DataFrame, prompts: DataFrame, resources: DataFrame) -> DataFrame:
    """Each tool server id with its host and the agents, tools, prompts and resources using it."""
    ids = (
        servers.select(F.col("identifier").alias("server_id"))
        .unionByName(tools.select(F.col("mcp_server_id").alias("server_id")))
        .unionByName(prompts.select(F.col("mcp_server_id").alias("server_id")))
        .unionByName(resources.select(F.col("mcp_server_id").alias("server_id")))
        .filter(F.col("server_id").isNotNull())
        .distinct()
    )
    key = F.struct(F.col("updated_ts").isNotNull(), F.col("updated_ts"), F.col("agent_id"))
    desc = servers.groupBy(F.col("identifier").alias("server_id")).agg(
        F.max_by("url", key).alias("_url"), F.count_distinct("agent_id").alias("agents")
    )
    host = F.lower(F.nullif(F.regexp_extract("_url", HOST, 1), F.lit("")))
    t = tools.groupBy(F.col("mcp_server_id").alias("server_id")).agg(
        F.count_distinct("agent_id", "tool_id").alias("tools"))
    p = prompts.groupBy(F.col("mcp_server_id").alias("server_id")).agg(
        F.count_distinct("agent_id", "identifier").alias("prompts"))
    r = resources.groupBy(F.col("mcp_server_id").alias("server_id")).agg(F.count(F.lit(1)).alias("resources"))
    j = ids.join(desc, "server_id", "left").join(t, "server_id", "left").join(p, "server_id", "left")
    j = j.join(r, "server_id", "left")
    return j.select(
        "server_id", F.when(host != "", host).alias("host"),
        F.coalesce("agents", zero()).alias("agents"), F.coalesce("tools", zero()).alias("tools"),
        F.coalesce("prompts", zero()).alias("prompts"), F.coalesce("resources", zero()).alias("resources"),
    )


def tag_index(identifications: DataFrame, resources: DataFrame) -> DataFrame:
    """One row per tagged entity and tag, across array-encoded and text-encoded tags."""
    from agentfold.functions.text import strip_ws

    agent_tags = identifications.filter("is_current").select(
        F.lit("agent").alias("entity_type"), F.col("agent_id").alias("entity_id"),
        F.explode(F.filter(F.transform("tags", lambda s: strip_ws(s)), lambda s: s.isNotNull() & (s != ""))).alias("tag"),
    )
    res_tags = resources.select(
        F.lit("resource").alias("entity_type"),
        F.concat_ws("/", "mcp_server_id", "identifier").alias("entity_id"),
        F.explode(J.string_items(F.col("tags"))).alias("tag"),
    )
    return agent_tags.unionByName(res_tags).distinct()


def tool_parameters(tools: DataFrame, prompts: DataFrame) -> DataFrame:
    """Parameters of tools (JSON schema ``properties``) and prompts (``arguments`` objects)."""
    schema = F.try_parse_json("input_schema_json_text")
    props = F.when(J.is_object(J.field(schema, "properties")),
                   F.try_variant_get(schema, "$.properties", "map<string,variant>"))
    required = F.transform(J.as_array(J.field(schema, "required")), lambda e: J.as_string(e))
    t = tools.select("agent_id", F.col("tool_id").alias("owner_id"), F.explode(props).alias("parameter_name", "_p"),
                     F.coalesce(required, F.array().cast("array<string>")).alias("_req"))
    t = t.select(
        F.lit("tool").alias("source"), "agent_id", "owner_id", "parameter_name",
        J.as_string(J.field(F.col("_p"), "type")).alias("parameter_type"),
        F.array_contains("_req", F.col("parameter_name")).alias("is_required"),
        J.json_text(J.field(F.col("_p"), "default")).alias("default_value"),
    )
    args = J.as_array(F.try_parse_json("arguments"))
    p = prompts.select("agent_id", F.col("identifier").alias("owner_id"), F.posexplode(args).alias("_i", "_a"))
    p = p.select(
        "agent_id", "owner_id", "_i", J.as_string(J.field(F.col("_a"), "name")).alias("parameter_name"),
        F.coalesce(J.as_boolean(J.field(F.col("_a"), "required")), F.lit(False)).alias("is_required"),
    ).filter(F.col("parameter_name").isNotNull())
    w = Window.partitionBy("agent_id", "owner_id", "parameter_name").orderBy(F.col("_i").desc())
    p = p.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        F.lit("prompt").alias("source"), "agent_id", "owner_id", "parameter_name",
        F.lit(None).cast("string").alias("parameter_type"), "is_required",
        F.lit(None).cast("string").alias("default_value"),
    )
    return t.unionByName(p)


def component_impact(tables: dict[str, DataFrame]) -> DataFrame:
    """Per tool server, model provider and data object: its agents, and what they serve.

    An agent's components meet its own applications and processes only, so the work grows with the cards, however many
    agents share a component; repeated pairs are dropped before they are shuffled.
    """
    columns = [
        ("mcp_server", "agent_mcp_servers", "identifier"), ("mcp_server", "agent_tools", "mcp_server_id"),
        ("mcp_server", "agent_prompt_templates", "mcp_server_id"), ("model_provider", "agent_ai_models", "model_provider"),
        ("data_object", "agent_data_sources", "source_object_id"), ("data_object", "agent_data_sources", "target_object_id"),
    ]
    parts = [tables[t].select("agent_id", F.lit(kind).alias("component_type"), F.col(c).alias("component_id"))
             for kind, t, c in columns]
    users = reduce(DataFrame.unionByName, parts).filter("component_id is not null").distinct()
    key = ["component_type", "component_id"]
    critical = F.coalesce(normalize_label(F.col("criticality")) == "critical", F.lit(False))
    apps = users.join(tables["agent_business_applications"].select("agent_id", "business_application_id", critical.alias(
        "_critical")), "agent_id").groupBy(*key, "business_application_id").agg(F.max("_critical").alias("_critical")).groupBy(
        *key).agg(F.count(F.lit(1)).alias("applications"), F.count_if("_critical").alias("critical_applications"))
    processes = users.join(tables["agent_business_processes"].select("agent_id", "business_process_id"), "agent_id").groupBy(
        *key, "business_process_id").agg(F.lit(1)).groupBy(*key).agg(F.count(F.lit(1)).alias("processes"))
    return users.groupBy(*key).agg(F.count(F.lit(1)).alias("agents")).join(apps, key, "left").join(
        processes, key, "left").select(*key, "agents", *[
            F.coalesce(c, zero()).alias(c) for c in ("applications", "critical_applications", "processes")])


def schema_parameters(text: Column) -> Column:
    """The parameters of a tool's JSON schema, as an array of structs of name, type and required; null if unreadable."""
    schema = F.try_parse_json(text)
    props = F.when(J.is_object(J.field(schema, "properties")), F.try_variant_get(schema, "$.properties", "map<string,variant>"))
    required = F.coalesce(F.transform(J.as_array(J.field(schema, "required")), J.as_string), F.array().cast("array<string>"))
    return F.transform(F.map_entries(props), lambda p: F.struct(
        p["key"].alias("name"), J.as_string(J.field(p["value"], "type")).alias("type"),
        F.coalesce(F.array_contains(required, p["key"]), F.lit(False)).alias("required")))


def governance_coverage(agents: DataFrame, configurations: DataFrame, controls: DataFrame,
                        guardrails: DataFrame, regulations: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Per current agent: controls, guardrails, regulations, human oversight, sensitive knowledge."""
    cur = agents.filter("is_current").select("agent_id").distinct()

    def has(df: DataFrame, name: str, cond=None) -> DataFrame:
        d = df if cond is None else df.filter(cond)
        return d.select("agent_id").distinct().withColumn(name, F.lit(True))

    oversight = configurations.filter("is_current").filter(F.col("human_in_the_loop_flag")).select(
        "agent_id").distinct().withColumn("has_human_oversight", F.lit(True))
    j = cur
    for part in (has(controls, "has_controls"), has(guardrails, "has_guardrails"),
                 has(regulations, "has_regulations"), oversight,
                 has(knowledge, "has_sensitive_knowledge_source", F.col("is_sensitive"))):
        j = j.join(part, "agent_id", "left")
    flags = ["has_controls", "has_guardrails", "has_regulations", "has_human_oversight",
             "has_sensitive_knowledge_source"]
    j = j.select("agent_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    gaps = sum((F.when(~F.col(f), 1).otherwise(0) for f in flags[:4]), F.lit(0))
    return j.withColumn("gap_count", gaps.cast("int"))


def _count(df: DataFrame, rule: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "violations")


def _overlapping_pairs(history: DataFrame, key: str) -> DataFrame:
    """Pairs of versions of one key whose intervals intersect, counted by a sweep over start/end events."""
    # A version that ends when it starts was never in force.
    lasting = history.filter("valid_to_ts is null or valid_from_ts < valid_to_ts")
    v = lasting.select(key, "valid_from_ts", "valid_to_ts").withColumn("_id", F.monotonically_increasing_id())
    starts = v.select(key, F.col("valid_from_ts").alias("_t"), F.lit(1).alias("_o"), "_id", F.lit(1).alias("_d"))
    ends = v.filter(F.col("valid_to_ts").isNotNull()).select(
        key, F.col("valid_to_ts").alias("_t"), F.lit(0).alias("_o"), "_id", F.lit(-1).alias("_d"))
    w = Window.partitionBy(key).orderBy("_t", "_o", "_id").rowsBetween(Window.unboundedPreceding, 0)
    ev = starts.unionByName(ends).withColumn("_active", F.sum("_d").over(w))
    return ev.filter(F.col("_d") == 1).agg(
        F.coalesce(F.sum(F.col("_active") - 1), F.lit(0)).cast("long").alias("violations"))


def integrity_audit(tables: dict[str, DataFrame], child_keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Integrity faults per rule and table (zero counts included).

    ``tables`` holds core tables by name plus ``ingestion_log``;
    ``child_keys`` maps each child table to its key columns.
    """
    agents = tables["agents"]
    known = agents.select("agent_id").distinct()
    parts = []
    for t in [*child_keys, "agent_governance_events", "agent_risk_assessments"]:
        if t == "agent_resource":
            continue
        rows = tables[t].filter(F.col("agent_id").isNotNull())
        parts.append(_count(rows.join(known, "agent_id", "left_anti"), "orphan", t))
    server_ids = tables["agent_mcp_servers"].select(F.col("identifier").alias("mcp_server_id")).distinct()
    for t in ("agent_tools", "agent_prompt_templates"):
        rows = tables[t].filter(F.col("mcp_server_id").isNotNull())
        parts.append(_count(rows.join(server_ids, "mcp_server_id", "left_anti"), "orphan_server", t))
    for t, keys in child_keys.items():
        df = tables[t]
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))
        parts.append(dup.select(F.lit("duplicate_key").alias("rule"), F.lit(t).alias("table_name"), "violations"))
    versioned = {"agents": "agent_id", "agent_configurations": "agent_id",
                 "agent_risk_assessments": "risk_assessment_id"}
    for t, key in versioned.items():
        parts.append(_overlapping_pairs(tables[t], key).select(
            F.lit("overlap").alias("rule"), F.lit(t).alias("table_name"), "violations"))
    for t, key in {**versioned, "agent_identifications": "agent_id"}.items():
        multi = tables[t].filter("is_current").groupBy(key).count().filter("count > 1")
        parts.append(_count(multi, "multiple_current", t))
    prim = tables["agent_ai_models"].filter("is_primary_model").groupBy("agent_id").count().filter("count > 1")
    parts.append(_count(prim, "multiple_primary", "agent_ai_models"))
    bad = tables["ingestion_log"].filter(
        ~F.col("record_count").eqNullSafe(F.col("success_count") + F.col("failure_count")))
    parts.append(_count(bad, "bad_totals", "ingestion_log"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
