"""Jobs over an input folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the feeds (``card_files``, ``ingestion_runs``,
``governance_events``, ``risk_assessment_feed``, ``risk_bands``,
``risk_weights``) as Parquet.  Jobs that write tables have writer
counterparts in :mod:`agentfold.sources.tables`; these functions return what
the job computes so it can be inspected, tested or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.operators import backfill as B
from agentfold.operators import changes as X
from agentfold.operators import events as E
from agentfold.operators import graph as G
from agentfold.operators import inventory as V
from agentfold.operators import reports as P
from agentfold.operators import ingest as I
from agentfold.operators import overlap as O
from agentfold.operators import risk as R
from agentfold.plans.layers import Layers


# ingestion ---------------------------------------------------------------
def land_cards(spark: SparkSession, root: str) -> DataFrame:
    """Raw card rows: ids, hashes, validity, agent id and load status of every listed file."""
    return Layers(spark, root).raw_cards


def ingestion_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One log row per ingestion run with counts, status and error summary."""
    return Layers(spark, root).ingestion_log


def card_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed cards per source system, landing day and reason."""
    return I.card_failure_report(Layers(spark, root).raw_cards)


def ingestion_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily landed volume per source system."""
    return I.ingestion_daily_volume(Layers(spark, root).raw_cards)


def resend_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of unchanged resends per source system."""
    return I.resend_rate_by_source(Layers(spark, root).raw_cards)


def unknown_card_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level card fields outside the known card layout."""
    return I.unknown_card_fields(Layers(spark, root).raw_cards)


# history -------------------------------------------------------------------
def load_agents_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned agents table from loaded cards."""
    return Layers(spark, root).agents


def load_configurations_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned agent configurations from loaded cards."""
    return Layers(spark, root).configurations


def load_identifications(spark: SparkSession, root: str) -> DataFrame:
    """Agent identification rows, one per change, newest flagged current."""
    return Layers(spark, root).identifications


def load_risk_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Versioned risk assessments from the assessment feed."""
    return Layers(spark, root).assessments


def append_governance_events(spark: SparkSession, root: str) -> DataFrame:
    """Core governance event log: one row per event id, first arrival wins."""
    return Layers(spark, root).events


# children ------------------------------------------------------------------
def _child(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return Layers(spark, root).child(table)

    job.__name__ = "extract_" + table.removeprefix("agent_")
    job.__doc__ = f"Current {table} rows from each agent's newest loaded card, with first-seen and changed times."
    return job


extract_tools = _child("agent_tools")
extract_data_sources = _child("agent_data_sources")
extract_ai_models = _child("agent_ai_models")
extract_llm_models = _child("agent_llm_models")
extract_business_applications = _child("agent_business_applications")
extract_business_processes = _child("agent_business_processes")
extract_ai_use_cases = _child("agent_ai_use_cases")
extract_controls = _child("agent_controls")
extract_guardrails = _child("agent_guardrails")
extract_regulations = _child("agent_regulations_or_frameworks")
extract_knowledge_sources = _child("agent_knowledge_sources")
extract_memories = _child("agent_memories")
extract_physical_ai = _child("agent_physical_ai")
extract_mcp_servers = _child("agent_mcp_servers")
extract_prompt_templates = _child("agent_prompt_templates")
extract_resources = _child("agent_resource")


def quarantine_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """Use-case score values that cannot take decimal(10,2), set aside for review."""
    from agentfold.operators.children import quarantine_bad_values as q

    lay = Layers(spark, root)
    return lay.set_aside("agent_ai_use_cases", q(lay.raw_cards, lay.card_sequence))


# marts ---------------------------------------------------------------------
def agent_360_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The per-agent overview at the end of the newest arrival day."""
    return Layers(spark, root).agent_360()


def risk_dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The risk dashboard at the end of the newest arrival day."""
    return Layers(spark, root).risk_dashboard()


def _backfill(lay: Layers, year: int) -> DataFrame:
    return lay.stored("agent_360", B.daily_overviews(
        lay.card_sequence, lay.assessments, lay.events, f"{year}-01-01", f"{year}-12-31"))


def agent_360_backfill(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """The per-agent overview at the end of every day of ``year`` (default: that of most of the cards)."""
    lay = Layers(spark, root)
    return _backfill(lay, year or int(lay.card_midpoint[:4]))


def monthly_governance_report(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """How the agents and their risk developed over the months of ``year`` (default: that of most of the cards)."""
    lay = Layers(spark, root)
    year = year or int(lay.card_midpoint[:4])
    return B.monthly_report(_backfill(lay, year), lay.agents, P.config_change_log(lay.configurations), lay.events, year)


# events ----------------------------------------------------------------------
def event_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Governance events and agents per event day and type."""
    return E.event_daily_counts(Layers(spark, root).first_events)


def event_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lag of governance events per arrival day."""
    return E.event_arrival_lag(Layers(spark, root).first_events)


def approx_daily_active_agents(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active agents per event day."""
    return E.approx_daily_active_agents(Layers(spark, root).events_feed)


def event_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Agent-days with event counts far above the agent's trailing 28-day normal."""
    return E.event_volume_anomalies(Layers(spark, root).first_events)


# risk ------------------------------------------------------------------------
def score_risk(spark: SparkSession, root: str) -> DataFrame:
    """Blended score and classes recomputed under the stored policy."""
    lay = Layers(spark, root)
    return R.score_risk(lay.current_assessments, lay.weights, lay.bands)


def risk_class_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Stored risk classes that disagree with the band of their score."""
    lay = Layers(spark, root)
    return R.risk_class_mismatch(lay.current_assessments, lay.bands)


def risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's latest assessment against the one before it."""
    return R.risk_trend(Layers(spark, root).current_assessments)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate blended-score quantiles per stored class."""
    return R.approx_score_quantiles(Layers(spark, root).current_assessments)


def use_case_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Use-case agent counts, blended risk, exposure, tier and classes."""
    lay = Layers(spark, root)
    cases = lay.child("agent_ai_use_cases")
    found = R.use_case_rollup(cases, lay.latest_assessment, lay.bands)
    # The filled table goes to a folder of its own, as it is made from the one without these columns.
    return Layers(spark, root).stored("agent_ai_use_cases", cases.join(found, ["agent_id", "identifier"])).select(*found.columns)


# relationships and checks --------------------------------------------------
def lineage_tree(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and path of each data-source relationship in its agent's lineage tree."""
    return G.lineage_tree(Layers(spark, root).child("agent_data_sources"))


def lineage_reach_sensitive(spark: SparkSession, root: str, max_depth: int = 10) -> DataFrame:
    """Data objects downstream of objects that feed sensitive data, with fewest hops."""
    return G.lineage_reach_sensitive(Layers(spark, root).child("agent_data_sources"), max_depth)


def delegation_edges(spark: SparkSession, root: str) -> DataFrame:
    """Which agents each agent's tools may delegate to."""
    lay = Layers(spark, root)
    return G.delegation_edges(lay.child("agent_tools"), lay.agents)


def delegation_closure(spark: SparkSession, root: str) -> DataFrame:
    """Agents reachable through chains of tool delegations, with fewest hops."""
    return G.delegation_closure(Layers(spark, root).child("agent_tools"))


def shared_object_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of agents connected through shared data objects."""
    return G.shared_object_groups(Layers(spark, root).child("agent_data_sources"))


def server_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Tool servers with host and agent, tool, prompt and resource counts."""
    lay = Layers(spark, root)
    return V.server_inventory(lay.child("agent_mcp_servers"), lay.child("agent_tools"),
                              lay.child("agent_prompt_templates"), lay.child("agent_resource"))


def component_impact(spark: SparkSession, root: str) -> DataFrame:
    """What fails with each tool server, model provider or data object."""
    found = Layers(spark, root).children(
        "agent_mcp_servers", "agent_tools", "agent_prompt_templates", "agent_ai_models", "agent_data_sources",
        "agent_business_applications", "agent_business_processes")
    return V.component_impact(found)


def redundant_agents(spark: SparkSession, root: str, similarity: float = 0.5) -> DataFrame:
    """Pairs of agents that use largely the same tools, data, applications and processes."""
    found = Layers(spark, root).children("agent_tools", "agent_data_sources", "agent_business_applications",
                                         "agent_business_processes")
    return O.similar_sets(O.agent_items(found), similarity).select(
        F.col("a").alias("agent_id"), F.col("b").alias("other_agent_id"), F.col("shared").alias("shared_items"), "similarity")


def tool_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Parameters that were removed, retyped or newly required from one card of an agent to the next."""
    return X.tool_schema_changes(Layers(spark, root).card_sequence)


def changed_since_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Agents that changed since their latest assessment, with the areas that did."""
    lay = Layers(spark, root)
    return X.changed_since(lay.card_sequence, lay.latest_assessment.select("agent_id", "assessment_ts"))


def active_after_decommission(spark: SparkSession, root: str) -> DataFrame:
    """Agents that still send cards after their decommissioning was approved, per sending system."""
    lay = Layers(spark, root)
    return P.active_after_decommission(lay.raw_cards, lay.events_feed)


def tag_index(spark: SparkSession, root: str) -> DataFrame:
    """Tags of agents and resources across both encodings."""
    lay = Layers(spark, root)
    return V.tag_index(lay.identifications, lay.child("agent_resource"))


def tool_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Parameters of every tool and prompt."""
    lay = Layers(spark, root)
    return V.tool_parameters(lay.child("agent_tools"), lay.child("agent_prompt_templates"))


def governance_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per current agent: controls, guardrails, regulations, oversight and sensitive knowledge sources."""
    return Layers(spark, root).coverage


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Integrity faults across the built tables, per rule and table."""
    from agentfold.operators.children import CHILDREN

    lay = Layers(spark, root)
    keys = {t: s.keys for t, s in CHILDREN.items()}
    keys = {t: ("agent_id", *k) for t, k in keys.items()}
    keys["agent_resource"] = ("mcp_server_id", "identifier")
    tables = lay.children(*keys)
    tables.update(agents=lay.agents, agent_configurations=lay.configurations,
                  agent_identifications=lay.identifications, agent_risk_assessments=lay.assessments,
                  agent_governance_events=lay.events, ingestion_log=lay.ingestion_log)
    return V.integrity_audit(tables, keys)


# reports -------------------------------------------------------------------
def primary_provider_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Current agents per primary-model provider and their share."""
    return P.primary_provider_concentration(Layers(spark, root).agent_360())


def human_oversight_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Autonomous agents without a human in the loop that touch sensitive data."""
    lay = Layers(spark, root)
    return P.human_oversight_gaps(lay.agent_360(), lay.configurations)


def model_inventory(spark: SparkSession, root: str) -> DataFrame:
    """AI models in use: agents, primary agents and providers per model."""
    return P.model_inventory(Layers(spark, root).child("agent_ai_models"))


def regulation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Agents subject to each regulation per jurisdiction."""
    return P.regulation_matrix(Layers(spark, root).child("agent_regulations_or_frameworks"))


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per owner: agents, high-risk agents, agents with sensitive data, agents without oversight."""
    lay = Layers(spark, root)
    return P.owner_portfolio(lay.agent_360(), lay.identifications, lay.coverage)


def incident_rate_by_risk_class(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per agent by latest risk class."""
    lay = Layers(spark, root)
    return P.incident_rate_by_risk_class(lay.agent_360(), lay.events)


def sensitive_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """Current agents handling sensitive data directly or through lineage."""
    lay = Layers(spark, root)
    ds = lay.child("agent_data_sources")
    return P.sensitive_exposure_report(lay.agent_360(), ds, G.lineage_reach_sensitive(ds, each_seed=False), lay.configurations)


def assessment_gaps(spark: SparkSession, root: str, as_of=None, max_age_days: int = 180) -> DataFrame:
    """Current agents never assessed or assessed too long ago (default: at the end of the data)."""
    lay = Layers(spark, root)
    return P.assessment_gaps(lay.agents, lay.latest_assessment, as_of or lay.default_snapshot_ts, max_age_days)


def stale_agents(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Agents silent for ``days`` days before ``as_of`` (default: the end of the data)."""
    lay = Layers(spark, root)
    return P.stale_agents(lay.raw_cards, as_of or lay.default_snapshot_ts, days)


def open_governance_items(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Agents whose latest governance event is still open after ``days`` days."""
    lay = Layers(spark, root)
    return E.open_governance_items(lay.first_events, as_of or lay.default_snapshot_ts, days)


def config_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration change with the names of the changed settings."""
    return P.config_change_log(Layers(spark, root).configurations)


def agent_version_churn(spark: SparkSession, root: str) -> DataFrame:
    """New profile and configuration versions per agent and month."""
    lay = Layers(spark, root)
    return P.agent_version_churn(lay.agents, lay.configurations)


def agents_as_of(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Agent profiles and configurations at instant ``at`` (default: midway through the card history)."""
    lay = Layers(spark, root)
    return P.agents_as_of(lay.agents, lay.configurations, at or lay.card_midpoint)


def events_with_config_version(spark: SparkSession, root: str) -> DataFrame:
    """Each governance event with the configuration in force when it happened."""
    lay = Layers(spark, root)
    return P.events_with_config_version(lay.events, lay.configurations)


def assessments_with_agent_version(spark: SparkSession, root: str) -> DataFrame:
    """Each current assessment with the agent profile in force at its time."""
    lay = Layers(spark, root)
    return P.assessments_with_agent_version(lay.current_assessments, lay.agents)


def risk_class_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted blended risk class for every current agent, trained on assessed agents."""
    from agentfold.operators.risk_model import profile_features, risk_class_model as fit_and_score

    lay = Layers(spark, root)
    return fit_and_score(profile_features(lay.agent_360(), lay.configurations))
