"""Builders for small card-file inputs. All agents, ids and texts here are made up for the tests."""

import datetime as dt
import json

from agentfold.operators.graph import materialize
from agentfold.operators.ingest import land_cards

CARD_FILES_SCHEMA = "file_path string, file_name string, source_system string, run_id string, landed_at timestamp, payload string"


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


def card(agent_id, **fields):
    d = {"agent_id": agent_id}
    d.update(fields)
    return json.dumps(d)


def files(spark, rows):
    """rows: (name, run_id, landed_at, payload) tuples -> card_files DataFrame."""
    out = [(f"/landing/agent-cards/test/{name}", name, "test", run, at, payload) for name, run, at, payload in rows]
    return spark.createDataFrame(out, CARD_FILES_SCHEMA)


def landed(spark, rows):
    """The raw card table for such rows, kept, since the tables made from it read it many times."""
    return materialize(land_cards(files(spark, rows)))


def sorted_rows(df, cols=None):
    d = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in d.collect()), key=repr)
