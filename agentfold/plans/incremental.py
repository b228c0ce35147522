"""Incremental jobs: apply a batch of cards (runs started at or after a cutoff) to tables
built from earlier runs, rebuilding only the agents the batch touches.

Because history and child dating are rebuilt for a touched agent from all of
its stored and new cards, the result equals a full rebuild whatever order
cards arrive in, late files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.operators import children as C
from agentfold.operators import history as H
from agentfold.operators import ingest as I
from agentfold.operators.upsert import detect_changes, newest_profiles, replace_keys
from agentfold.plans.layers import Layers, keep
from agentfold.plans.maintenance import run_cutoff, split_by_cutoff
from agentfold.schemas import TABLES
from agentfold.sources import tables as T


def _batches(spark: SparkSession, root: str, cutoff):
    lay = Layers(spark, root)
    cutoff = cutoff or run_cutoff(lay)
    early_files, late_files = split_by_cutoff(lay, cutoff)
    stored_raw = keep(I.land_cards(early_files))
    batch_raw = keep(I.land_cards(late_files))
    return lay, stored_raw, batch_raw


def touched_agents(batch_raw: DataFrame) -> DataFrame:
    return I.loaded_cards(batch_raw).select("agent_id").distinct()


def apply_history(stored_raw: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """New versions of every agent the batch touches, rebuilt from its stored and new cards."""
    touched = touched_agents(batch_raw)
    cards = stored_raw.join(touched, "agent_id", "left_semi").unionByName(batch_raw.join(touched, "agent_id", "left_semi"))
    return H.load_agents_history(cards)


def apply_history_incremental(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Agents history after applying the batch of runs started at or after ``cutoff``
    (default: midway through the run history) to the stored history."""
    lay, stored_raw, batch_raw = _batches(spark, root, cutoff)
    spec = TABLES["agents"]
    run = T.new_run_folder(spark, "history")
    path = T.table_path(run, "agents")
    T.write_table(H.load_agents_history(stored_raw), path, spec.day_of, mode="overwrite")
    rebuilt = apply_history(stored_raw, batch_raw)
    replace_keys(spark, path, spec.day_of, spec.ddl, rebuilt, touched_agents(batch_raw), ["agent_id"], run)
    return T.read_table(spark, path, schema=spec.ddl)


def sync_children(stored_raw: DataFrame, batch_raw: DataFrame, table: str) -> DataFrame:
    """Child rows of every agent the batch touches, rebuilt from its stored and new cards."""
    touched = touched_agents(batch_raw)
    cards = stored_raw.join(touched, "agent_id", "left_semi").unionByName(batch_raw.join(touched, "agent_id", "left_semi"))
    return C.extract_child(cards, table)


def sync_children_incremental(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Tool rows after applying the batch: each sending agent's tools are replaced,
    keeping creation times and moving update times only on change."""
    lay, stored_raw, batch_raw = _batches(spark, root, cutoff)
    spec = TABLES["agent_tools"]
    run = T.new_run_folder(spark, "children")
    path = T.table_path(run, "agent_tools")
    T.write_table(C.extract_child(stored_raw, "agent_tools"), path, spec.day_of, mode="overwrite")
    rebuilt = sync_children(stored_raw, batch_raw, "agent_tools")
    replace_keys(spark, path, spec.day_of, spec.ddl, rebuilt, touched_agents(batch_raw), ["agent_id"], run)
    out = T.read_table(spark, path, schema=spec.ddl)
    return out.select("tool_id", "agent_id", "tool_name", "created_ts", "updated_ts")


def detect_agent_changes(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """New, changed or unchanged label for each agent with loaded cards in the batch."""
    lay, stored_raw, batch_raw = _batches(spark, root, cutoff)
    stored_current = H.current(H.load_agents_history(stored_raw))
    return detect_changes(stored_current, newest_profiles(batch_raw))
