"""The daily job: brings all tables of a stored inventory up to a given time, from what has arrived since the last run.

The job has steps, and each of them changes some tables. A step first writes the new content of the days that it changes
to a folder of its own, notes that in the progress log, and only then puts these days in place. So a stopped run can
simply be started again: finished steps are passed over, staged days are put in place once more, and anything else is
computed from tables that are still as they were.

What a step has to redo follows from what is new: the agents that sent cards, the assessments that were observed again.
They are rebuilt from all of their stored observations, so that late arrivals end up where they belong, and every table
equals one built from nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from agentfold.operators import children as C
from agentfold.operators import events as E
from agentfold.operators import history as H
from agentfold.operators import ingest as I
from agentfold.operators import marts as M
from agentfold.operators import risk as R
from agentfold.operators.conform import conform
from agentfold.operators.graph import materialize
from agentfold.plans.layers import Layers
from agentfold.schemas import TABLES
from agentfold.session import CARD_CONF, configure
from agentfold.sources import feeds
from agentfold.sources import tables as T
from agentfold.sources.catalog import AT_ONCE, Inventory

PROGRESS = "until string, since string, step string, table_name string, folder string, days array<date>, " \
           "emptied array<date>, done boolean"
STEPS = ("arrivals", "agents", "overviews")


@dataclass(frozen=True)
class Change:
    """New rows of a table, and the stored rows that they replace.

    Those with equal ``keys`` to a row of ``touched``; none if ``keys`` is empty; all if it is None.
    """

    rows: DataFrame
    keys: tuple[str, ...] | None = None
    touched: DataFrame | None = None


class Refresh:
    """One run over the feeds below ``root``: what arrived from ``since`` (None: ever) to before ``until``.

    ``everything`` takes the feeds as they are, cards of unknown runs included; ``until`` then only dates the overviews.
    """

    def __init__(self, inventory: Inventory, root: str, until: str, since: str | None = None, everything: bool = False):
        self.spark, self.inventory, self.root = inventory.spark, inventory, root
        self.until, self.since, self.everything = until, since, everything

    def arrived(self, rows: DataFrame, time: str, new: bool = True) -> DataFrame:
        if self.everything:
            return rows
        rows = rows.filter(F.col(time) < F.lit(self.until).cast("timestamp"))
        return rows.filter(F.col(time) >= F.lit(self.since).cast("timestamp")) if new and self.since else rows

    @cached_property
    def new_runs(self) -> DataFrame:
        return self.arrived(feeds.ingestion_runs(self.spark, self.root), "started_at")

    @cached_property
    def sending_agents(self) -> DataFrame:
        """Agents with new cards."""
        raw = I.loaded_cards(self.inventory.read("agent_card_json"))
        runs = self.new_runs.select(F.col("run_id").alias("ingestion_run_id"))
        return materialize(raw.join(runs, "ingestion_run_id", "left_semi").select("agent_id").distinct())

    def replaced(self, rows: DataFrame) -> Change:
        return Change(rows) if self.since is None else Change(rows, ("agent_id",), self.sending_agents)

    @cached_property
    def cards_to_read(self) -> DataFrame:
        """All loaded cards of agents with new ones, numbered."""
        raw = self.inventory.read("agent_card_json")
        if self.since is not None:
            raw = raw.join(self.sending_agents, "agent_id", "left_semi")
        return materialize(I.card_sequence(raw))

    # steps -------------------------------------------------------------
    def arrivals(self) -> dict[str, Change]:
        """What comes from the feeds alone."""
        return {"agent_card_json": self.cards(), "agent_risk_assessments": self.assessments(),
                "agent_governance_events": self.events()}

    def agents(self) -> dict[str, Change]:
        """The log of runs, and all that cards tell of their agents."""
        return {"ingestion_log": self.runs(), **self.profiles(), **self.components()}

    def overviews(self) -> dict[str, Change]:
        core = {t: self.inventory.read(t) for t in TABLES if TABLES[t].layer == "core"}
        day = self.spark.range(1).select(F.lit(self.until).cast("timestamp").alias("snapshot_ts"))
        return {"agent_360": Change(M.agent_360(core, self.until), ("snapshot_ts",), day),
                "agent_risk_dashboard": Change(M.risk_dashboard(core, self.until), ("snapshot_ts",), day)}

    # tables ------------------------------------------------------------
    def cards(self) -> Change:
        files = feeds.card_files(self.spark, self.root)
        if not self.everything:
            files = files.join(self.new_runs.select("run_id"), "run_id", "left_semi")
        new = I.read_cards(files)
        if self.since is None:
            return Change(I.route_cards(new))
        # A late card can make the one after it a resend, or no longer one.
        agents = new.filter("load_error_message is null").select("agent_id").distinct()
        old = I.loaded_cards(self.inventory.read("agent_card_json")).join(agents, "agent_id", "left_semi")
        routed = I.route_cards(old.drop("load_status").unionByName(new))
        before = old.select("ingest_id", F.col("load_status").alias("_before"))
        changed = materialize(routed.join(before, "ingest_id", "left").filter(
            ~F.col("_before").eqNullSafe(F.col("load_status"))).drop("_before"))
        return Change(changed, ("ingest_id",), changed)

    def runs(self) -> Change:
        runs = self.new_runs
        raw = self.inventory.read("agent_card_json").join(
            runs.select(F.col("run_id").alias("ingestion_run_id")), "ingestion_run_id", "left_semi")
        return Change(I.summarize_runs(raw, runs), None if self.since is None else ())

    def profiles(self) -> dict[str, Change]:
        cards = self.cards_to_read
        return {"agents": self.replaced(H.load_agents_history(cards)),
                "agent_configurations": self.replaced(H.load_configurations_history(cards)),
                "agent_identifications": self.replaced(H.load_identifications(cards))}

    def assessments(self) -> Change:
        feed = feeds.risk_assessment_feed(self.spark, self.root)
        if self.since is None:
            return Change(H.load_risk_assessments(self.arrived(feed, "received_at")))
        ids = materialize(self.arrived(feed, "received_at").select("risk_assessment_id").distinct())
        known = self.arrived(feed, "received_at", new=False).join(ids, "risk_assessment_id", "left_semi")
        return Change(H.load_risk_assessments(known), ("risk_assessment_id",), ids)

    def events(self) -> Change:
        new = self.arrived(feeds.governance_events(self.spark, self.root), "received_at")
        if self.since is None:
            return Change(E.append_governance_events(new))
        stored = self.inventory.read("agent_governance_events")
        return Change(E.append_governance_events(new, stored), ())

    def components(self) -> dict[str, Change]:
        cards = self.cards_to_read
        tables = [t for t in C.CHILDREN if t != "agent_ai_use_cases"]
        with ThreadPoolExecutor(AT_ONCE) as pool:
            found = dict(zip(tables, map(self.replaced, pool.map(lambda t: C.extract_child(cards, t, cards), tables))))
        # A server's resources come from the newest card of any agent.
        found["agent_resource"] = Change(C.extract_resources(
            cards if self.since is None else self.inventory.read("agent_card_json")))
        # Use cases carry figures over all agents that share them.
        cases = C.extract_child(cards, "agent_ai_use_cases", cards)
        if self.since is not None:
            others = self.inventory.read("agent_ai_use_cases").join(self.sending_agents, "agent_id", "left_anti")
            cases = others.select(*cases.columns).unionByName(cases)
        latest = R.latest_assessment(H.current(self.inventory.read("agent_risk_assessments")))
        bands = R.read_bands(feeds.risk_bands(self.spark, self.root))
        cases = materialize(cases)
        found["agent_ai_use_cases"] = Change(cases.join(R.use_case_rollup(cases, latest, bands), ["agent_id", "identifier"]))
        return found

    # running -------------------------------------------------------------
    def stage(self, table: str, change: Change) -> T.Staged:
        """Write the new content of all days that ``change`` affects."""
        day_of, staging = TABLES[table].day_of, f"{self.inventory.root}/_staging"
        rows, rejected = conform(change.rows, table)
        if rejected is not None and not rejected.isEmpty():
            rejected.write.mode("append").parquet(f"{self.inventory.root}/_rejected/{table}")
        if day_of is None:
            return T.stage(self.spark, rows, None, staging)
        stored = self.inventory.read(table, keep_day=True)
        if change.keys is None:
            return T.stage(self.spark, rows, day_of, staging, days=stored)
        if not change.keys:
            return T.stage(self.spark, rows, day_of, staging, kept=stored)
        touched = change.touched.select(*change.keys).distinct()
        return T.stage(self.spark, rows, day_of, staging, kept=stored.join(touched, list(change.keys), "left_anti"),
                       days=stored.join(touched, list(change.keys), "left_semi"))

    def publish(self, table: str, staged: T.Staged) -> None:
        T.publish(self.spark, staged, self.inventory.path(table), TABLES[table].ddl, TABLES[table].day_of)
        self.inventory.refresh(table)

    def note(self, entries: list[tuple]) -> None:
        rows = self.spark.createDataFrame([(self.until, self.since, *e) for e in entries], PROGRESS)
        rows.coalesce(1).write.mode("append").parquet(progress_path(self.inventory))

    def run(self) -> None:
        log = [r for r in read_progress(self.inventory) if r.until == self.until]
        for step in STEPS:
            if any(r.step == step and r.done for r in log):
                continue
            staged = {r.table_name: T.Staged(r.folder, r.days, r.emptied) for r in log if r.step == step}
            # The tables of a step don't depend on each other.
            with ThreadPoolExecutor(AT_ONCE) as pool:
                if not staged:
                    changes = getattr(self, step)()
                    staged = dict(zip(changes, pool.map(self.stage, changes, changes.values())))
                    self.note([(step, table, s.folder, s.days, s.emptied, False) for table, s in staged.items()])
                list(pool.map(self.publish, staged, staged.values()))
            self.note([(step, None, None, None, None, True)])


def progress_path(inventory: Inventory) -> str:
    return f"{inventory.root}/_progress"


def read_progress(inventory: Inventory) -> list:
    """The progress log: a few rows per run."""
    try:
        return inventory.spark.read.schema(PROGRESS).parquet(progress_path(inventory)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def refresh(inventory: Inventory, root: str, until: str) -> None:
    """Bring ``inventory`` up to ``until`` (``yyyy-MM-dd HH:mm:ss``), after finishing a run that was stopped."""
    log = read_progress(inventory)
    ended = {r.until for r in log if r.step == STEPS[-1] and r.done}
    for earlier, since in sorted({(r.until, r.since) for r in log if r.until not in ended}, key=lambda r: r[0]):
        Refresh(inventory, root, earlier, since).run()
        ended.add(earlier)
    last = max(ended, default=None)
    if last and until < last:
        raise ValueError(f"the inventory already holds what arrived until {last}")
    if until != last:
        Refresh(inventory, root, until, last).run()


def new_inventory(spark: SparkSession, label: str) -> Inventory:
    """An empty inventory in a new folder."""
    return Inventory(configure(spark, CARD_CONF), T.new_run_folder(spark, label), f"{label.replace('-', '_')}_{uuid.uuid4().hex[:8]}_")


def build_inventory(spark: SparkSession, root: str, snapshot_ts: str | None = None,
                    inventory: Inventory | None = None) -> DataFrame:
    """Define all tables, fill them from the feeds below ``root``, and report what each holds.

    ``snapshot_ts`` dates the overviews (default: the end of the newest day with arrivals). Without an ``inventory`` a new
    one is made. Building it again from the same feeds changes nothing.
    """
    inventory = (inventory or new_inventory(spark, "inventory")).create()
    until = snapshot_ts or Layers(spark, root).default_snapshot_ts
    Refresh(inventory, root, until, everything=True).run()
    return inventory.report()


def daily_refresh(spark: SparkSession, root: str, day: str | None = None, inventory: Inventory | None = None) -> DataFrame:
    """Run the daily job for ``day`` (a UTC date; default the newest one with arrivals) and return its agents.

    The run takes in what arrived before the day ended and after the last run of ``inventory``; without one it starts
    from nothing.
    """
    inventory = (inventory or new_inventory(spark, "daily")).create()
    until = Layers(spark, root).default_snapshot_ts if day is None else (
        dt.date.fromisoformat(day) + dt.timedelta(days=1)).strftime("%Y-%m-%d 00:00:00")
    refresh(inventory, root, until)
    return inventory.read("agent_360").filter(F.col("snapshot_ts") == F.lit(until).cast("timestamp")).select(
        "agent_id", "agent_name", "latest_risk_score", "latest_risk_class", "latest_event_status", "snapshot_ts")
