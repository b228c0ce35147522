"""Governance event log and the reports built on it.

The log keeps one row per event id: its first arrival (smallest
``received_at``).  Later redeliveries and corrections are ignored, so any
split of the feed into batches gives the same log.  First arrival is a
``min_by`` aggregation per id, which combines map-side, so the hot agent never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentfold.functions.hashing import internal_id
from agentfold.functions.text import normalize_label

EVENT_FIELDS = ["governance_event_id", "agent_id", "event_type", "event_ts", "actor_name", "status", "notes"]
LOG_COLUMNS = [*EVENT_FIELDS, "created_ts", "agent_internal_id"]


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One feed row per event id: the one received first (with ``received_at``)."""
    row = F.struct(*[F.col(c) for c in EVENT_FIELDS if c != "governance_event_id"], F.col("received_at"))
    return (
        feed.groupBy("governance_event_id")
        .agg(F.min_by(row, F.col("received_at")).alias("_r"))
        .select("governance_event_id", "_r.*")
    )


def append_governance_events(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Core event log rows for ``feed``; with ``existing`` (the stored log), only new ids.

    ``created_ts`` (the insert time) is the event's first arrival time, which
    keeps reruns and any batching identical.
    """
    first = first_arrivals(feed)
    if existing is not None:
        first = first.join(existing.select("governance_event_id"), "governance_event_id", "left_anti")
    return first.select(
        *EVENT_FIELDS,
        F.col("received_at").alias("created_ts"),
        internal_id(F.col("agent_id")).alias("agent_internal_id"),
    )


def event_daily_counts(events: DataFrame) -> DataFrame:
    """Events and distinct agents per UTC day of ``event_ts`` and event type."""
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("agent_id").alias("agents"))
    )


def event_arrival_lag(first: DataFrame) -> DataFrame:
    """Arrival lag per UTC arrival day: counts and nearest-rank p50/p95 of the lag in seconds.

    Percentiles are exact; they are found through a per-second histogram so
    that no day's lags are ever gathered in one place.
    """
    from agentfold.operators.stats import nearest_rank as exact_rank

    lag = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1e6)
    d = first.filter(F.col("event_ts").isNotNull()).select(F.to_date("received_at").alias("day"), lag.alias("lag"))
    counts = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > 3600).alias("late_events"),
    )
    pct = exact_rank(d, ["day"], "lag", {"p50_lag_s": 0.5, "p95_lag_s": 0.95}, F.floor("lag"))
    return counts.join(pct.drop("n"), "day").select(
        "day", "events", "late_events",
        F.col("p50_lag_s").cast("double").alias("p50_lag_s"),
        F.col("p95_lag_s").cast("double").alias("p95_lag_s"),
    )


def approx_daily_active_agents(feed: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct agents per UTC event day (HyperLogLog++, relative error ``rsd``).

    Days with few agents are counted exactly: all whose estimate is under twice ``exact_below``.
    """
    seen = feed.filter(F.col("agent_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        F.to_date("event_ts").alias("day"), "agent_id")
    estimates = seen.groupBy("day").agg(F.approx_count_distinct("agent_id", rsd).alias("estimate"))
    small = estimates.filter(F.col("estimate") < 2 * exact_below).select("day")
    exact = seen.join(small, "day", "left_semi").groupBy("day").agg(F.count_distinct("agent_id").alias("exact"))
    return estimates.join(exact, "day", "left").select("day", F.coalesce("exact", "estimate").alias("active_agents"))


def latest_event(events: DataFrame) -> DataFrame:
    """Per agent, its event with greatest ``event_ts`` (NULL last), then greatest id."""
    key = F.struct(F.col("event_ts").isNotNull(), F.col("event_ts"), F.col("governance_event_id"))
    row = F.struct("governance_event_id", "event_type", "event_ts", "status")
    return (
        events.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.max_by(row, key).alias("_l"), F.count(F.lit(1)).alias("events_seen"))
        .select("agent_id", "_l.*", "events_seen")
    )


def latest_status(events: DataFrame) -> DataFrame:
    """Per agent: latest status and time, and the number of events seen."""
    return latest_event(events).select(
        "agent_id", F.col("event_ts").alias("latest_event_ts"), F.col("status").alias("latest_status"), "events_seen"
    )


def open_governance_items(first: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Agents whose latest event (up to ``as_of``) is still open or pending after ``days`` days."""
    at = F.lit(as_of).cast("timestamp")
    ev = first.filter(F.col("event_ts").isNotNull() & (F.col("event_ts") <= at))
    lat = latest_event(ev)
    norm = normalize_label(F.col("status"))
    return lat.filter(
        norm.isin("open", "pending", "in_review") & (F.col("event_ts") < at - F.make_interval(days=F.lit(days)))
    ).select(
        "agent_id", "governance_event_id", "event_type", "status", "event_ts",
        F.floor((F.unix_micros(at) - F.unix_micros("event_ts")) / F.lit(86400 * 1000000)).cast("int").alias("age_days"),
    )


def event_volume_anomalies(first: DataFrame, window_days: int = 28, min_days: int = 7, k: float = 3.0) -> DataFrame:
    """Agent-days whose event count exceeds the agent's trailing mean by ``k`` standard deviations.

    The baseline covers the ``window_days`` preceding days, zero-count days
    included, from the agent's first event day.  Instead of filling every
    calendar day, each day's counts are spread forward over the days whose
    window they fall in: a sparse (agent, day) table of sums and sums of
    squares, aggregated map-side.
    """
    d = (
        first.filter(F.col("agent_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("agent_id", F.to_date("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    start = d.groupBy("agent_id").agg(F.min("day").alias("_first_day"))
    spread = d.select(
        "agent_id", "events",
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", window_days))).alias("day"),
    )
    sums = spread.groupBy("agent_id", "day").agg(
        F.sum("events").alias("_s"), F.sum(F.col("events") * F.col("events")).alias("_ss")
    )
    j = d.join(start, "agent_id").join(sums, ["agent_id", "day"], "left")
    n_days = F.least(F.datediff("day", "_first_day"), F.lit(window_days))
    s = F.coalesce(F.col("_s"), F.lit(0)).cast("double")
    ss = F.coalesce(F.col("_ss"), F.lit(0)).cast("double")
    mean = s / n_days
    var = F.greatest(ss / n_days - mean * mean, F.lit(0.0))
    out = j.withColumn("_n", n_days).filter(F.col("_n") >= min_days).select(
        "agent_id", "day", "events", mean.alias("baseline_mean"), F.sqrt(var).alias("baseline_std")
    )
    return out.filter(
        (F.col("baseline_std") > 0) & (F.col("events") > F.col("baseline_mean") + k * F.col("baseline_std"))
    )


def normalize_status(events: DataFrame) -> DataFrame:
    """Statuses trimmed and lower-cased, blank to NULL, with a ``changed`` flag."""
    new = normalize_label(F.col("status"))
    return events.select(
        "governance_event_id", new.alias("status"), (~new.eqNullSafe(F.col("status"))).alias("changed")
    )


def purge_events_before(events: DataFrame, cutoff) -> DataFrame:
    """The log without events that happened before ``cutoff``; unknown times stay."""
    c = F.lit(cutoff).cast("timestamp")
    return events.filter(F.col("event_ts").isNull() | (F.col("event_ts") >= c))
