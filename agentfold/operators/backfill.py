"""The agent overview of every day, from what changed on each day.

An agent's overview changes only on days with a card, an assessment or an event of its own. These states are worked out
once and hold until the next one; no day is built from the core tables as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentfold.functions.hashing import internal_id
from agentfold.operators.children import CHILDREN, element_rows
from agentfold.operators.graph import materialize
from agentfold.operators.history import config_observations, profile_observations
from agentfold.operators.sequence import run_starts
from agentfold.schemas import TABLES

COUNTS = {
    "tool_count": "agent_tools", "business_application_count": "agent_business_applications",
    "business_process_count": "agent_business_processes",
}
PROFILE = ("agent_name", "agent_description", "autonomy_level", "memory_type", "reasoning_model")
CARD = (*PROFILE, *COUNTS, "data_source_count", "ai_model_count", "contains_pii", "contains_phi", "contains_pci",
        "primary_ai_model_name", "primary_ai_model_provider")


def card_states(cards: DataFrame) -> DataFrame:
    """(agent_id, day, card): what the last card of each agent and day says. ``cards`` are numbered by ``pos``."""
    last = cards.groupBy("agent_id", F.to_date("ingested_at").alias("day")).agg(F.max("pos").alias("pos"))
    ends = materialize(cards.join(last, ["agent_id", "pos"]))
    key = ["agent_id", "pos"]
    settings = config_observations(ends).select("ingest_id", "autonomy_level", "memory_type", "reasoning_model")
    states = ends.select(*key, "day", "ingest_id").join(
        profile_observations(ends).select("ingest_id", "agent_name", "agent_description"), "ingest_id").join(settings, "ingest_id")
    for name, table in COUNTS.items():
        states = states.join(element_rows(ends, CHILDREN[table]).groupBy(*key).agg(F.count(F.lit(1)).alias(name)), key, "left")
    flags = [F.bool_or(c).alias(c) for c in ("contains_pii", "contains_phi", "contains_pci")]
    states = states.join(element_rows(ends, CHILDREN["agent_data_sources"]).groupBy(*key).agg(
        F.count(F.lit(1)).alias("data_source_count"), *flags), key, "left")
    # Of several primary models, the one that changed last counts: the start of its unbroken run of equal rows.
    model = ["agent_id", "ai_model_id", "_vh"]
    models = materialize(element_rows(cards, CHILDREN["agent_ai_models"]).select(
        *model, "pos", "ingested_at", "model_name", "model_provider", "is_primary_model"))
    starts = run_starts(models.select(*model, "pos", "ingested_at"), model, "pos").select(
        *model, F.col("pos").alias("_from"), F.col("ingested_at").alias("_since"))
    then = models.join(last.select(*key), key)
    found = then.groupBy(*key).agg(F.count(F.lit(1)).alias("ai_model_count"))
    primary = then.filter("is_primary_model").join(starts, model).filter("_from <= pos").groupBy(*key).agg(F.max_by(
        F.struct(F.col("model_name").alias("primary_ai_model_name"), F.col("model_provider").alias("primary_ai_model_provider")),
        F.struct("_since", "ai_model_id")).alias("_p")).select(*key, "_p.*")
    states = states.join(found, key, "left").join(primary, key, "left")
    none = F.lit(0).cast("long")
    return states.select("agent_id", "day", F.struct(*[
        F.coalesce(c, none).alias(c) if c.endswith("_count") else F.col(c) for c in CARD]).alias("card"))


def risk_states(assessments: DataFrame) -> DataFrame:
    """(agent_id, day, risk): the latest assessment by the end of each day on which a version began or ended."""
    versions = assessments.filter("agent_id is not null").select(
        "agent_id", F.to_date("valid_from_ts").alias("_from"), F.to_date("valid_to_ts").alias("_to"),
        F.struct(F.col("assessment_ts").isNotNull(), "assessment_ts", "risk_assessment_id").alias("_order"),
        F.struct(F.col("blended_risk_score").alias("latest_risk_score"), F.col("blended_risk_class").alias("latest_risk_class"),
                 "summary").alias("_risk"))
    days = versions.select("agent_id", F.explode(F.array("_from", "_to")).alias("day")).filter("day is not null").distinct()
    # At most one row per version and day of the calendar.
    lasting = F.expr("_from <= day and (_to is null or day < _to)")
    return days.join(versions, "agent_id").groupBy("agent_id", "day").agg(
        F.struct(F.max_by("_risk", F.when(lasting, F.col("_order"))).alias("_risk")).alias("risk"))


def event_states(events: DataFrame) -> DataFrame:
    """(agent_id, day, event): the newest event that arrived by the end of each day with arrivals."""
    order = F.struct(F.col("event_ts").isNotNull(), "event_ts", "governance_event_id", "status")
    found = events.filter("agent_id is not null").groupBy("agent_id", F.to_date("created_ts").alias("day")).agg(
        F.max(order).alias("_event"))
    return found.select("agent_id", "day", F.max("_event").over(Window.partitionBy("agent_id").orderBy("day")).alias("event"))


def daily_overviews(cards: DataFrame, assessments: DataFrame, events: DataFrame, first: str, last: str) -> DataFrame:
    """The agent overview at the end of each day from ``first`` to ``last``, for every agent with a card by then.

    What counts is what had arrived: cards by ``ingested_at``, versions of assessments by ``valid_from_ts``, events by
    ``created_ts``. ``snapshot_ts`` is the midnight that ends the day.
    """
    parts = [card_states(cards), risk_states(assessments), event_states(events)]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("agent_id", "day").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("card", "risk", "event")])
    # An agent has no more rows here than the calendar has days.
    w = Window.partitionBy("agent_id").orderBy("day")
    states = days.select("agent_id", "day", F.lead("day").over(w).alias("_next"), *[
        F.last(c, ignorenulls=True).over(w).alias(c) for c in ("card", "risk", "event")]).filter("card is not null")
    start = F.greatest("day", F.lit(first).cast("date"))
    end = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(last).cast("date")), F.lit(last).cast("date"))
    each = states.filter(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
    return each.select("agent_id", "card.*", "risk._risk.*", F.col("event.status").alias("latest_event_status"),
                       F.date_add("day", 1).cast("timestamp").alias("snapshot_ts"),
                       internal_id(F.col("agent_id")).alias("agent_internal_id")).select(*TABLES["agent_360"].columns)


def monthly_report(overviews: DataFrame, agents: DataFrame, changes: DataFrame, events: DataFrame, year: int) -> DataFrame:
    """Per month of ``year``: agents at its end, those with high risk or sensitive data, and what happened during it.

    ``overviews`` are those of :func:`daily_overviews`, ``changes`` the log of configuration changes.
    """
    months = agents.sparkSession.range(1, 13).select(F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1)).alias("month"))
    day = F.date_sub(F.col("snapshot_ts").cast("date"), 1)
    sensitive = F.coalesce(F.greatest("contains_pii", "contains_phi", "contains_pci"), F.lit(False))
    stand = overviews.filter(day == F.last_day(day)).groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("agents"), F.count_if(F.col("latest_risk_class") == "High").alias("high_risk_agents"),
        F.count_if(sensitive).alias("sensitive_agents"))
    count = lambda rows, time, name: rows.groupBy(F.trunc(time, "month").alias("month")).agg(F.count(F.lit(1)).alias(name))
    first = agents.groupBy("agent_id").agg(F.min("valid_from_ts").alias("_first"))
    parts = [stand, count(first, "_first", "new_agents"), count(changes, "valid_from_ts", "config_changes"),
             count(events.filter("event_type = 'incident'"), "event_ts", "incidents")]
    names = ("agents", "new_agents", "high_risk_agents", "sensitive_agents", "config_changes", "incidents")
    return reduce(lambda a, b: a.join(b, "month", "left"), parts, months).select(
        "month", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names])
