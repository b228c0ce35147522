"""Reports over the marts and core tables.

Each report reduces its inputs to one row per agent (or per group) before
joining, so joins stay one-to-one and every aggregation combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentfold.functions.text import normalize_label
from agentfold.operators.history import CONFIG_FIELDS, as_of, join_as_of
from agentfold.operators.ingest import loaded_cards
from agentfold.operators.sequence import sequence

def zero() -> Column:
    return F.lit(0).cast("long")
DAY_MICROS = 86400 * 1000000


def _ts(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x).cast("timestamp")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS)).cast("int")


def any_sensitive(prefix: str = "") -> Column:
    """True when any of the three sensitivity flags is true (NULL counts as not true)."""
    out = F.lit(False)
    for n in ("contains_pii", "contains_phi", "contains_pci"):
        out = out | F.coalesce(F.col(prefix + n), F.lit(False))
    return out


def primary_provider_concentration(a360: DataFrame) -> DataFrame:
    """Current agents per primary-model provider (NULL included) and their share of all agents."""
    g = a360.groupBy("primary_ai_model_provider").agg(F.count(F.lit(1)).alias("agents"))
    total = F.sum("agents").over(Window.partitionBy())
    return g.withColumn("share", F.col("agents") / total)


def human_oversight_gaps(a360: DataFrame, configurations: DataFrame) -> DataFrame:
    """Autonomous agents without a human in the loop that touch sensitive data."""
    conf = configurations.filter("is_current").select("agent_id", F.col("human_in_the_loop_flag"))
    j = a360.join(conf, "agent_id", "left")
    return j.filter(
        (F.col("autonomy_level") == "autonomous")
        & ~F.coalesce(F.col("human_in_the_loop_flag"), F.lit(False))
        & any_sensitive()
    ).select("agent_id", "agent_name", "human_in_the_loop_flag", "contains_pii", "contains_phi", "contains_pci",
             "latest_risk_class")


def model_inventory(ai_models: DataFrame) -> DataFrame:
    """Per model name: agents using it, agents using it as primary, and its providers."""
    return ai_models.groupBy("model_name").agg(
        F.count_distinct("agent_id").alias("agents"),
        F.count_distinct(F.when(F.col("is_primary_model"), F.col("agent_id"))).alias("primary_agents"),
        F.array_sort(F.collect_set("model_provider")).alias("providers"),
    )


def regulation_matrix(regulations: DataFrame) -> DataFrame:
    """Agents and distinct requirements per regulation name and jurisdiction."""
    return regulations.groupBy("name", "jurisdiction").agg(
        F.count_distinct("agent_id").alias("agents"), F.count_distinct("requirement").alias("requirements")
    )


def owner_portfolio(a360: DataFrame, identifications: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per owner: current agents, high-risk ones, ones with sensitive data, ones without oversight."""
    owner = identifications.filter("is_current").select("agent_id", "owner")
    cov = coverage.select("agent_id", "has_human_oversight")
    j = a360.join(owner, "agent_id", "left").join(cov, "agent_id", "left")
    return j.groupBy("owner").agg(
        F.count(F.lit(1)).alias("agents"),
        F.count_if(F.col("latest_risk_class") == "High").alias("high_risk"),
        F.count_if(any_sensitive()).alias("sensitive"),
        F.count_if(F.col("has_human_oversight") == F.lit(False)).alias("without_oversight"),
    )


def incident_rate_by_risk_class(a360: DataFrame, events: DataFrame) -> DataFrame:
    """Incidents per current agent, by latest risk class (NULL included)."""
    inc = events.filter(F.col("event_type") == "incident").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("_inc"))
    j = a360.select("agent_id", "latest_risk_class").join(inc, "agent_id", "left")
    g = j.groupBy("latest_risk_class").agg(
        F.count(F.lit(1)).alias("agents"), F.coalesce(F.sum("_inc"), zero()).cast("long").alias("incidents"))
    return g.withColumn("incidents_per_agent", F.col("incidents") / F.col("agents"))


def sensitive_exposure_report(a360: DataFrame, data_sources: DataFrame, reach: DataFrame,
                              configurations: DataFrame) -> DataFrame:
    """Current agents handling sensitive data directly, or through objects reached by lineage."""
    flagged = F.coalesce(F.col("contains_pii") | F.col("contains_phi") | F.col("contains_pci"), F.lit(False))
    seeds = data_sources.filter(flagged & F.col("source_object_id").isNotNull()).select(
        F.col("source_object_id").alias("obj"))
    touched = seeds.unionByName(reach.select(F.col("object_id").alias("obj"))).distinct()
    objs = (
        data_sources.select("agent_id", F.col("source_object_id").alias("obj"))
        .unionByName(data_sources.select("agent_id", F.col("target_object_id").alias("obj")))
        .filter(F.col("obj").isNotNull())
        .distinct()
    )
    indirect = objs.join(touched, "obj", "left_semi").select("agent_id").distinct().withColumn("indirect", F.lit(True))
    conf = configurations.filter("is_current").select("agent_id", "human_in_the_loop_flag")
    j = a360.select("agent_id", "contains_pii", "contains_phi", "contains_pci", "latest_risk_class")
    j = j.withColumn("direct", any_sensitive()).join(indirect, "agent_id", "left").join(conf, "agent_id", "left")
    j = j.withColumn("indirect", F.coalesce("indirect", F.lit(False)))
    return j.filter(F.col("direct") | F.col("indirect")).select(
        "agent_id", "direct", "indirect", "human_in_the_loop_flag", "latest_risk_class")


def assessment_gaps(agents: DataFrame, latest: DataFrame, as_of_ts, max_age_days: int = 180) -> DataFrame:
    """Current agents never assessed, or whose latest assessment is older than ``max_age_days``."""
    at = _ts(as_of_ts)
    cur = agents.filter("is_current").select("agent_id", "agent_name")
    lat = latest.select("agent_id", F.col("assessment_ts").alias("latest_assessment_ts"), F.lit(True).alias("_has"))
    j = cur.join(lat, "agent_id", "left")
    cutoff = at - F.make_interval(days=F.lit(max_age_days))
    reason = (
        F.when(F.col("_has").isNull(), F.lit("never_assessed"))
        .when(F.col("latest_assessment_ts").isNull() | (F.col("latest_assessment_ts") < cutoff), F.lit("stale"))
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "agent_id", "agent_name", "latest_assessment_ts",
        whole_days(F.col("latest_assessment_ts"), at).alias("age_days"), "reason")


def stale_agents(raw: DataFrame, as_of_ts, days: int = 90) -> DataFrame:
    """Agents whose last loaded card up to ``as_of`` is more than ``days`` days old."""
    at = _ts(as_of_ts)
    last = loaded_cards(raw).filter(F.col("ingested_at") <= at).groupBy("agent_id").agg(
        F.max("ingested_at").alias("last_seen_ts"))
    return last.filter(F.col("last_seen_ts") < at - F.make_interval(days=F.lit(days))).select(
        "agent_id", "last_seen_ts", whole_days(F.col("last_seen_ts"), at).alias("days_silent"))


def active_after_decommission(raw: DataFrame, events_feed: DataFrame) -> DataFrame:
    """Agents with cards that landed after their decommissioning was approved, and the systems that sent them.

    The newest row of a request counts, so a withdrawn approval doesn't.
    """
    latest = events_feed.groupBy("governance_event_id").agg(
        F.max_by(F.struct("agent_id", "event_type", "status", "received_at"), "received_at").alias("_r")).select("_r.*")
    approved = latest.filter((F.col("event_type") == "decommission_request") & (normalize_label(F.col("status")) == "approved")
                             & F.col("agent_id").isNotNull()).groupBy("agent_id").agg(F.max("received_at").alias("approved_at"))
    return loaded_cards(raw).join(approved, "agent_id").filter("ingested_at > approved_at").groupBy(
        "agent_id", "approved_at").agg(
        F.count(F.lit(1)).alias("cards_after"), F.max("ingested_at").alias("last_card_ts"),
        F.array_sort(F.collect_set("source_system")).alias("source_systems"))


def config_change_log(configurations: DataFrame) -> DataFrame:
    """Every configuration version that follows another, with the settings that changed."""
    names = [n for n, _ in CONFIG_FIELDS]
    prev = {n: "_prev_" + n for n in names}
    prev["valid_from_ts"] = "previous_valid_from_ts"
    # Versions that start at one instant follow each other in the order in which they end.
    end = F.coalesce("valid_to_ts", F.lit("9999-12-31").cast("timestamp")).alias("_end")
    s = sequence(configurations.select("agent_id", "valid_from_ts", end, *names), ["agent_id"], ["valid_from_ts", "_end"],
                 F.to_date("valid_from_ts"), prev=prev)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(n).eqNullSafe(F.col("_prev_" + n)), F.lit(n)) for n in names
    ]))
    return s.filter(F.col("previous_valid_from_ts").isNotNull()).select(
        "agent_id", "valid_from_ts", "previous_valid_from_ts", changed.alias("changed_columns"))


def agent_version_churn(agents: DataFrame, configurations: DataFrame) -> DataFrame:
    """New profile and configuration versions per agent and month."""
    month = F.trunc("valid_from_ts", "month").alias("month")
    a = agents.groupBy("agent_id", month).agg(F.count(F.lit(1)).alias("agent_versions"))
    c = configurations.groupBy("agent_id", month).agg(F.count(F.lit(1)).alias("configuration_versions"))
    return a.join(c, ["agent_id", "month"], "full").select(
        "agent_id", "month", F.coalesce("agent_versions", zero()).alias("agent_versions"),
        F.coalesce("configuration_versions", zero()).alias("configuration_versions"))


def agents_as_of(agents: DataFrame, configurations: DataFrame, at) -> DataFrame:
    """Profile and configuration of each agent as they stood at instant ``at``."""
    a = as_of(agents, _ts(at)).select("agent_id", "agent_name", "card_version",
                                      F.col("valid_from_ts").alias("agent_valid_from_ts"))
    c = as_of(configurations, _ts(at)).select("agent_id", "autonomy_level", "human_in_the_loop_flag",
                                              F.col("valid_from_ts").alias("config_valid_from_ts"))
    return a.join(c, "agent_id", "left").select(
        "agent_id", "agent_name", "card_version", "autonomy_level", "human_in_the_loop_flag",
        "agent_valid_from_ts", "config_valid_from_ts")


def events_with_config_version(events: DataFrame, configurations: DataFrame) -> DataFrame:
    """Each governance event with the agent configuration in force when it happened."""
    e = events.select("governance_event_id", "agent_id", "event_ts", "event_type")
    j = join_as_of(e, configurations, "agent_id", "event_ts", {
        "autonomy_level": "autonomy_level", "human_in_the_loop_flag": "human_in_the_loop_flag",
        "valid_from_ts": "config_valid_from_ts"})
    return j.select("governance_event_id", "agent_id", "event_ts", "event_type", "autonomy_level",
                    "human_in_the_loop_flag", "config_valid_from_ts")


def assessments_with_agent_version(current_assessments: DataFrame, agents: DataFrame) -> DataFrame:
    """Each current assessment with the agent profile version in force at its assessment time."""
    a = current_assessments.select("risk_assessment_id", "agent_id", "assessment_ts", "blended_risk_score")
    j = join_as_of(a, agents, "agent_id", "assessment_ts", {
        "agent_name": "agent_name", "card_version": "card_version", "valid_from_ts": "agent_valid_from_ts"})
    return j.select("risk_assessment_id", "agent_id", "assessment_ts", "blended_risk_score", "agent_name",
                    "card_version", "agent_valid_from_ts")
