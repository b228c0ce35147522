"""Curated per-agent marts.

Every input is first reduced to one row per agent (counts, flags, latest
rows) with map-side-combining aggregations, then left-joined to the current
agents.  Joining raw child tables first would multiply rows (2 tools x 3
sources = 6); reducing first keeps every join one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentfold.operators.events import latest_event
from agentfold.operators.risk import latest_assessment


def zero() -> Column:
    return F.lit(0).cast("long")


def child_count(rows: DataFrame, id_col: str, name: str) -> DataFrame:
    """Distinct child ids per agent."""
    return rows.groupBy("agent_id").agg(F.count_distinct(id_col).alias(name))


def tri_state_any(c: Column) -> Column:
    """True if any is true; false if none is true and one is false; NULL when all are NULL."""
    return F.bool_or(c)


def data_source_summary(data_sources: DataFrame) -> DataFrame:
    """Per agent, in one pass: relationship count and the three sensitivity flags."""
    return data_sources.groupBy("agent_id").agg(
        F.count_distinct("relationship_id").alias("data_source_count"),
        tri_state_any(F.col("contains_pii")).alias("contains_pii"),
        tri_state_any(F.col("contains_phi")).alias("contains_phi"),
        tri_state_any(F.col("contains_pci")).alias("contains_pci"),
    )


def primary_model(ai_models: DataFrame) -> DataFrame:
    """Per agent, one primary model: greatest ``updated_ts`` (NULL last), then greatest id."""
    key = F.struct(F.col("updated_ts").isNotNull(), F.col("updated_ts"), F.col("ai_model_id"))
    return (
        ai_models.filter(F.col("is_primary_model"))
        .groupBy("agent_id")
        .agg(F.max_by(F.struct("model_name", "model_provider"), key).alias("_p"))
        .select(
            "agent_id",
            F.col("_p.model_name").alias("primary_ai_model_name"),
            F.col("_p.model_provider").alias("primary_ai_model_provider"),
        )
    )


def agent_360(core: dict[str, DataFrame], snapshot_ts) -> DataFrame:
    """The per-agent overview, one row per current agent.

    ``core`` holds the core tables by name: agents, agent_configurations,
    agent_tools, agent_data_sources, agent_business_applications,
    agent_business_processes, agent_ai_models, agent_risk_assessments and
    agent_governance_events.
    """
    snap = F.lit(snapshot_ts).cast("timestamp")
    agents = core["agents"].filter("is_current").select(
        "agent_id", "agent_name", "agent_description", "agent_internal_id"
    )
    conf = core["agent_configurations"].filter("is_current").select(
        "agent_id", "autonomy_level", "memory_type", "reasoning_model"
    )
    tools = child_count(core["agent_tools"], "tool_id", "tool_count")
    ds = data_source_summary(core["agent_data_sources"])
    apps = child_count(core["agent_business_applications"], "business_application_id", "business_application_count")
    procs = child_count(core["agent_business_processes"], "business_process_id", "business_process_count")
    models = child_count(core["agent_ai_models"], "ai_model_id", "ai_model_count")
    prim = primary_model(core["agent_ai_models"])
    risk = latest_assessment(core["agent_risk_assessments"].filter("is_current")).select(
        "agent_id", F.col("blended_risk_score").alias("latest_risk_score"),
        F.col("blended_risk_class").alias("latest_risk_class"), "summary",
    )
    ev = latest_event(core["agent_governance_events"]).select(
        "agent_id", F.col("status").alias("latest_event_status")
    )
    j = agents
    for part in (conf, tools, ds, apps, procs, models, prim, risk, ev):
        j = j.join(part, "agent_id", "left")
    return j.select(
        "agent_id", "agent_name", "agent_description", "autonomy_level", "memory_type", "reasoning_model",
        F.coalesce("tool_count", zero()).alias("tool_count"),
        F.coalesce("data_source_count", zero()).alias("data_source_count"),
        F.coalesce("business_application_count", zero()).alias("business_application_count"),
        F.coalesce("business_process_count", zero()).alias("business_process_count"),
        F.coalesce("ai_model_count", zero()).alias("ai_model_count"),
        "primary_ai_model_name", "primary_ai_model_provider", "contains_pii", "contains_phi", "contains_pci",
        "latest_risk_score", "latest_risk_class", "latest_event_status",
        snap.alias("snapshot_ts"), "agent_internal_id", "summary",
    )


def risk_dashboard(core: dict[str, DataFrame], snapshot_ts) -> DataFrame:
    """Latest scores per current agent that has an assessment, with primary model and business counts."""
    snap = F.lit(snapshot_ts).cast("timestamp")
    agents = core["agents"].filter("is_current").select("agent_id", "agent_internal_id", "agent_name")
    risk = latest_assessment(core["agent_risk_assessments"].filter("is_current"))
    apps = child_count(core["agent_business_applications"], "business_application_id", "business_application_count")
    procs = child_count(core["agent_business_processes"], "business_process_id", "business_process_count")
    prim = primary_model(core["agent_ai_models"])
    j = agents.join(risk, "agent_id", "inner")
    for part in (prim, apps, procs):
        j = j.join(part, "agent_id", "left")
    return j.select(
        "agent_id", "agent_internal_id", "agent_name", "assessment_ts", "blended_risk_score",
        "blended_risk_class", "aivss_score", "aivss_class", "regulatory_risk_score", "regulatory_risk_class",
        "state_name", "primary_ai_model_name",
        F.coalesce("business_application_count", zero()).alias("business_application_count"),
        F.coalesce("business_process_count", zero()).alias("business_process_count"),
        snap.alias("snapshot_ts"),
    )
