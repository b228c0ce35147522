"""Raw, core and curated tables derived from one input folder.

``Layers(spark, root)`` builds a table when a job first asks for it. Raw, core and curated tables are written as Parquet,
partitioned by their day, into a folder of this run, and read back: jobs then read only the columns and days that they
need, and a lost executor costs no more than one table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.operators import children as C
from agentfold.operators import events as E
from agentfold.operators import history as H
from agentfold.operators import ingest as I
from agentfold.operators import marts as M
from agentfold.operators import risk as R
from agentfold.schemas import TABLES
from agentfold.session import CARD_CONF, configure
from agentfold.sources import feeds
from agentfold.sources import tables as T
from agentfold.sources.catalog import AT_ONCE


def keep(df: DataFrame) -> DataFrame:
    """Materialise a derived table that several outputs read, cutting its lineage.

    A table in the shared work folder is recomputed from nothing if an executor
    is lost, and keeps later plans small.
    """
    from agentfold.operators.graph import materialize

    return materialize(df)


class Layers:
    def __init__(self, spark: SparkSession, root: str, card_files: DataFrame | None = None,
                 events_feed: DataFrame | None = None, assessment_feed: DataFrame | None = None):
        self.spark = configure(spark, CARD_CONF)
        self.root = root
        self._card_files = card_files
        self._events_feed = events_feed
        self._assessment_feed = assessment_feed

    @cached_property
    def folder(self) -> str:
        """Where this run writes its tables."""
        return T.new_run_folder(self.spark, "tables")

    def stored(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``table`` by day, and read it back."""
        path, day_of = T.table_path(self.folder, table), TABLES[table].day_of
        T.write_table(rows, path, day_of, mode="overwrite")
        return self.spark.read.schema(T.with_day(rows, day_of).schema).parquet(path).drop(T.DAY)

    def set_aside(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows that a table can't take next to the tables, and read them back."""
        path = f"{self.folder}/quarantine/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    # feeds -------------------------------------------------------------
    @cached_property
    def card_files(self) -> DataFrame:
        return self._card_files if self._card_files is not None else feeds.card_files(self.spark, self.root)

    @cached_property
    def ingestion_runs(self) -> DataFrame:
        return feeds.ingestion_runs(self.spark, self.root)

    @cached_property
    def events_feed(self) -> DataFrame:
        if self._events_feed is not None:
            return self._events_feed
        return feeds.governance_events(self.spark, self.root)

    @cached_property
    def assessment_feed(self) -> DataFrame:
        if self._assessment_feed is not None:
            return self._assessment_feed
        return feeds.risk_assessment_feed(self.spark, self.root)

    @cached_property
    def bands(self):
        return R.read_bands(feeds.risk_bands(self.spark, self.root))

    @cached_property
    def weights(self):
        return R.read_weights(feeds.risk_weights(self.spark, self.root))

    # raw ---------------------------------------------------------------
    @cached_property
    def raw_cards(self) -> DataFrame:
        return self.stored("agent_card_json", I.land_cards(self.card_files))

    @cached_property
    def card_sequence(self) -> DataFrame:
        """Loaded cards numbered per agent; kept since every child table reads it."""
        return keep(I.card_sequence(self.raw_cards))

    @cached_property
    def ingestion_log(self) -> DataFrame:
        return self.stored("ingestion_log", I.summarize_runs(self.raw_cards, self.ingestion_runs))

    # core --------------------------------------------------------------
    @cached_property
    def agents(self) -> DataFrame:
        return self.stored("agents", H.load_agents_history(self.card_sequence))

    @cached_property
    def configurations(self) -> DataFrame:
        return self.stored("agent_configurations", H.load_configurations_history(self.card_sequence))

    @cached_property
    def identifications(self) -> DataFrame:
        return self.stored("agent_identifications", H.load_identifications(self.card_sequence))

    @cached_property
    def assessments(self) -> DataFrame:
        return self.stored("agent_risk_assessments", H.load_risk_assessments(self.assessment_feed))

    @cached_property
    def current_assessments(self) -> DataFrame:
        return H.current(self.assessments)

    @cached_property
    def first_events(self) -> DataFrame:
        return keep(E.first_arrivals(self.events_feed))

    @cached_property
    def events(self) -> DataFrame:
        return self.stored("agent_governance_events", E.append_governance_events(self.events_feed))

    def child(self, table: str) -> DataFrame:
        key = "_child_" + table
        if key not in self.__dict__:
            if table == "agent_resource":
                self.__dict__[key] = self.stored(table, C.extract_resources(self.card_sequence))
            else:
                self.__dict__[key] = self.stored(table, C.extract_child(self.raw_cards, table, self.card_sequence))
        return self.__dict__[key]

    def children(self, *tables: str) -> dict[str, DataFrame]:
        """Several child tables, written at the same time."""
        self.card_sequence  # They all read it.
        with ThreadPoolExecutor(AT_ONCE) as pool:
            return dict(zip(tables, pool.map(self.child, tables)))

    def core(self) -> dict[str, DataFrame]:
        """The core tables that the overviews read. Those that don't need each other are written at the same time."""
        with ThreadPoolExecutor(AT_ONCE) as pool:
            feeds_only = [pool.submit(lambda name=name: getattr(self, name)) for name in ("assessments", "events")]
            self.card_sequence  # All tables made from cards read it.
            history = [pool.submit(lambda name=name: getattr(self, name)) for name in ("agents", "configurations")]
            found = self.children("agent_tools", "agent_data_sources", "agent_business_applications",
                                  "agent_business_processes", "agent_ai_models")
            names = ("agent_risk_assessments", "agent_governance_events", "agents", "agent_configurations")
            return found | {name: task.result() for name, task in zip(names, feeds_only + history)}

    @cached_property
    def latest_assessment(self) -> DataFrame:
        return R.latest_assessment(self.current_assessments)

    @cached_property
    def coverage(self) -> DataFrame:
        from agentfold.operators.inventory import governance_coverage

        return keep(governance_coverage(
            self.agents, self.configurations, self.child("agent_controls"), self.child("agent_guardrails"),
            self.child("agent_regulations_or_frameworks"), self.child("agent_knowledge_sources"),
        ))

    @cached_property
    def card_midpoint(self) -> str:
        """Instant halfway between the first and last card landing, as ``yyyy-MM-dd HH:mm:ss``."""
        mid = F.timestamp_micros(((F.min(F.unix_micros("landed_at")) + F.max(F.unix_micros("landed_at"))) / 2)
                                 .cast("long"))
        return self.card_files.agg(F.date_format(mid, "yyyy-MM-dd HH:mm:ss")).first()[0]

    # curated -----------------------------------------------------------
    @cached_property
    def default_snapshot_ts(self) -> str:
        """End of the UTC day of the newest arrival, as ``yyyy-MM-dd HH:mm:ss``."""
        return next_midnight_after_arrivals(self)

    def agent_360(self, snapshot_ts=None) -> DataFrame:
        return self.stored("agent_360", M.agent_360(self.core(), snapshot_ts or self.default_snapshot_ts))

    def risk_dashboard(self, snapshot_ts=None) -> DataFrame:
        return self.stored("agent_risk_dashboard", M.risk_dashboard(
            self.core(), snapshot_ts or self.default_snapshot_ts))


def next_midnight_after_arrivals(layers: Layers) -> str:
    """Next UTC midnight after the newest arrival over the three feeds (small aggregates)."""
    days = [
        layers.card_files.agg(F.max(F.to_date("landed_at"))).first()[0],
        layers.events_feed.agg(F.max(F.to_date("received_at"))).first()[0],
        layers.assessment_feed.agg(F.max(F.to_date("received_at"))).first()[0],
    ]
    # Without any arrival, the first day that can be told.
    last = max((d for d in days if d is not None), default=dt.date(1970, 1, 1))
    return (last + dt.timedelta(days=1)).strftime("%Y-%m-%d 00:00:00")
