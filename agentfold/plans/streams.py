"""Streaming jobs over the feed folder: each processes every available feed file
(``trigger(availableNow)``), writes into a fresh run folder and returns the sink.
Running the same job again with the same folders resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentfold.plans.layers import Layers
from agentfold.session import configure
from agentfold.sources import tables as T
from agentfold.streaming import events as S


def stream_event_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the governance event feed to the core event log as a stream, once per event id."""
    run = T.new_run_folder(configure(spark), "event-append")
    S.run_event_append(spark, root, f"{run}/core/agent_governance_events", f"{run}/_checkpoint")
    return S.read_log(spark, f"{run}/core/agent_governance_events").select(
        "governance_event_id", "agent_id", "event_type", "event_ts", "actor_name", "status", "notes",
        "agent_internal_id")


def stream_event_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event counts per type from the stream, dropping events more than a day late."""
    run = T.new_run_folder(configure(spark), "event-windows")
    S.run_window_counts(spark, root, f"{run}/core/agent_governance_events", f"{run}/window_counts", f"{run}/_checkpoint")
    return S.read_counts(spark, f"{run}/window_counts")


def stream_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's latest governance status maintained from the event stream."""
    run = T.new_run_folder(configure(spark), "latest-status")
    S.run_latest_status(spark, root, f"{run}/seen_events", f"{run}/latest_status", f"{run}/_checkpoint")
    return S.read_latest_status(spark, f"{run}/latest_status")


def stream_incident_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for incidents of agents that ran without a human in the loop when they happened."""
    lay = Layers(spark, root)
    run = T.new_run_folder(lay.spark, "incident-alerts")
    S.run_incident_alerts(spark, root, lay.configurations, f"{run}/core/agent_governance_events", f"{run}/alerts",
                          f"{run}/_checkpoint")
    return S.read_alerts(spark, f"{run}/alerts")
