"""Child tables split out of agent cards.

An agent's newest loaded card holds its full current set of children of each
kind; older cards only date the rows:

* ``created_ts`` is the landing time of the first card of the latest unbroken
  run of the agent's cards that contain the child's key;
* ``updated_ts`` is the same for the latest unbroken run of cards that hold
  the child with its current values.

Runs are found without ordering an agent's whole history in one task: each
(agent, key) row knows its card number ``pos``; one join on ``pos + 1`` tells
what the card before held for the key, and the latest run start is a plain
``max`` aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentfold.functions import json as J
from agentfold.functions.hashing import internal_id
from agentfold.operators.ingest import CARD_ORDER, loaded_cards, numbered, parsed
from agentfold.sources.tables import stored

S, B, JSON, TS, DEC = "string", "boolean", "json", "iso_timestamp", "score"


@dataclass(frozen=True)
class ChildSpec:
    """How one child table is read from a card array.

    ``fields`` maps output column -> (kind, element member).  ``columns`` is
    the output column order.
    """

    table: str
    array: str
    keys: tuple[str, ...]
    fields: dict[str, tuple[str, str]]
    columns: tuple[str, ...]
    extra: dict[str, str] = field(default_factory=dict)


def _f(*names, kind=S):
    return {n: (kind, n) for n in names}


CHILDREN: dict[str, ChildSpec] = {}


def _add(spec: ChildSpec):
    CHILDREN[spec.table] = spec


_add(ChildSpec(
    "agent_tools", "tools", ("tool_id",),
    {**_f("tool_id", "tool_name", "tool_description"), **_f("delegation_possible", kind=B),
     **_f("allowed_delegates"),
     "input_schema_json_text": (JSON, "input_schema"), "output_schema_json_text": (JSON, "output_schema"),
     "default_config_json_text": (JSON, "default_config"), **_f("mcp_server_id")},
    ("tool_id", "agent_id", "tool_name", "tool_description", "delegation_possible", "allowed_delegates",
     "input_schema_json_text", "output_schema_json_text", "default_config_json_text", "created_ts",
     "updated_ts", "agent_internal_id", "mcp_server_id"),
))
_add(ChildSpec(
    "agent_data_sources", "data_sources", ("relationship_id",),
    {**_f("access_level"), **_f("contains_pii", "contains_phi", "contains_pci", kind=B),
     **_f("relationship_id", "parent_relationship_id", "source_object_id", "source_object_domain",
          "source_object_name", "source_object_type", "target_object_id", "target_object_domain",
          "target_object_name", "target_object_type")},
    ("agent_id", "access_level", "contains_pii", "contains_phi", "contains_pci", "created_ts", "updated_ts",
     "relationship_id", "parent_relationship_id", "source_object_id", "source_object_domain",
     "source_object_name", "source_object_type", "target_object_id", "target_object_domain",
     "target_object_name", "target_object_type", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_ai_models", "ai_models", ("ai_model_id",),
    {**_f("ai_model_id", "model_name", "model_provider", "model_version", "model_type"),
     **_f("is_primary_model", kind=B), **_f("usage_role", "owner", "department_executive", "description")},
    ("ai_model_id", "agent_id", "model_name", "model_provider", "model_version", "model_type",
     "is_primary_model", "usage_role", "created_ts", "updated_ts", "owner", "department_executive",
     "description", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_llm_models", "llm_models", ("name", "version_number"),
    _f("name", "version_number"),
    ("agent_id", "name", "version_number", "created_ts", "updated_ts", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_business_applications", "business_applications", ("business_application_id",),
    _f("business_application_id", "application_name", "application_type", "owning_team", "business_owner",
       "environment_name", "criticality", "integration_role"),
    ("business_application_id", "agent_id", "application_name", "application_type", "owning_team",
     "business_owner", "environment_name", "criticality", "integration_role", "created_ts", "updated_ts",
     "agent_internal_id"),
))
_add(ChildSpec(
    "agent_business_processes", "business_processes", ("business_process_id",),
    _f("business_process_id", "process_name", "process_stage", "process_owner", "business_function",
       "criticality", "integration_role"),
    ("business_process_id", "agent_id", "process_name", "process_stage", "process_owner", "business_function",
     "criticality", "integration_role", "created_ts", "updated_ts", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_ai_use_cases", "ai_use_cases", ("identifier",),
    {**_f("identifier", "name", "description", "proposed_by", "owner", "function", "problem_statement",
          "expected_benefits", "priority", "status"),
     **_f("inherent_risk_classification_score", "residual_risk_classification_score", kind=DEC),
     **_f("solution_approach")},
    ("agent_id", "identifier", "name", "description", "proposed_by", "owner", "function", "problem_statement",
     "expected_benefits", "priority", "status", "created_ts", "updated_ts", "agent_internal_id",
     "inherent_risk_classification_score", "residual_risk_classification_score", "solution_approach"),
))
_add(ChildSpec(
    "agent_controls", "controls", ("identifier",),
    _f("identifier", "name", "objective", "domain"),
    ("agent_id", "identifier", "name", "objective", "domain", "created_ts", "updated_ts", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_guardrails", "guardrails", ("name",),
    _f("name", "description", "model"),
    ("agent_id", "name", "description", "model", "created_ts", "updated_ts", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_regulations_or_frameworks", "regulations_or_frameworks", ("name", "requirement"),
    _f("name", "type", "regulatory_authority", "jurisdiction", "requirement"),
    ("agent_id", "name", "type", "regulatory_authority", "jurisdiction", "requirement", "created_ts",
     "updated_ts", "agent_internal_id"),
))
_add(ChildSpec(
    "agent_knowledge_sources", "knowledge_sources", ("identifier",),
    {**_f("identifier", "name", "access_mechanism", "description", "source_type", "connection_string",
          "format", "refresh_frequency"), **_f("is_sensitive", kind=B), **_f("owner", "status")},
    ("agent_id", "identifier", "name", "access_mechanism", "description", "source_type", "connection_string",
     "format", "refresh_frequency", "is_sensitive", "owner", "status", "created_ts", "updated_ts",
     "agent_internal_id"),
))
_add(ChildSpec(
    "agent_memories", "memories", ("identifier",),
    _f("identifier", "name", "type", "status", "description"),
    ("agent_id", "identifier", "name", "type", "status", "description", "created_ts", "updated_ts",
     "agent_internal_id"),
))
_add(ChildSpec(
    "agent_physical_ai", "physical_ai", ("identifier",),
    _f("identifier", "name", "type", "sensory_input_source"),
    ("agent_id", "identifier", "name", "type", "sensory_input_source", "created_ts", "updated_ts",
     "agent_internal_id"),
))
_add(ChildSpec(
    "agent_mcp_servers", "mcp_servers", ("identifier",),
    {**_f("name", "url", "version_number", "status"), "last_updated_ts": (TS, "last_updated_ts"),
     **_f("identifier")},
    ("agent_id", "name", "url", "version_number", "status", "last_updated_ts", "created_ts", "updated_ts",
     "agent_internal_id", "identifier", "source_hash"),
))
_add(ChildSpec(
    "agent_prompt_templates", "prompt_templates", ("identifier",),
    {**_f("identifier", "name", "description", "mcp_server_id"), "arguments": (JSON, "arguments")},
    ("agent_id", "identifier", "name", "description", "created_ts", "updated_ts", "agent_internal_id",
     "mcp_server_id", "arguments"),
))

RESOURCE_FIELDS = _f("identifier", "name", "description", "uri_template", "mime_type", "type", "tags", "version")
RESOURCE_COLUMNS = ("identifier", "mcp_server_id", "name", "description", "uri_template", "mime_type", "type",
                    "tags", "version", "created_ts", "updated_ts")

SCORE_LIMIT = 100000000


def score_value(text: Column) -> Column:
    """A score text rounded half-up to two places, as decimal(38,2) (NULL when not numeric)."""
    return F.round(text.try_cast("decimal(38,18)"), 2)


def _read(kind: str, v: Column) -> Column:
    if kind == S:
        return J.as_string(v)
    if kind == B:
        return J.as_boolean(v)
    if kind == JSON:
        return J.json_text(v)
    if kind == TS:
        # A time without a date would be read as one of today.
        return F.when(J.as_string(v).rlike(r"^\s*[0-9]{4}-"), F.try_to_timestamp(J.as_string(v)))
    if kind == DEC:
        return score_value(J.plain_decimal_text(v))
    raise ValueError(kind)


def _score_problem(v: Column) -> Column:
    text = J.plain_decimal_text(v)
    present = v.isNotNull() & (J.kind(v) != "VOID")
    val = score_value(text)
    return (
        F.when(present & text.isNull(), F.lit("not_a_number"))
        .when(present & (val.isNull() | (F.abs(val) >= SCORE_LIMIT)), F.lit("out_of_range"))
    )


def _last_of_each_key(rows: DataFrame, items: Column, key: Callable[[Column], list[Column]]) -> DataFrame:
    """``rows`` with each item of their list as ``_e``; of items with the same key the last one, and none without a key.

    Each list is looked at by itself, so that the items need no shuffle.
    """
    name = lambda e: F.concat(*[part for k in key(e) for part in (F.length(k).cast("string"), F.lit(":"), k)])
    # Written as rows of their own, the names are worked out once for each list.
    listed = rows.withColumn("_items", items).withColumn("_names", F.reverse(F.transform("_items", name)))
    each = listed.select(*rows.columns, "_names", F.posexplode("_items").alias("_idx", "_e"))
    last = F.array_position("_names", name(F.col("_e"))) == F.size("_names") - F.col("_idx")
    return each.filter(last).drop("_names", "_idx")


def element_rows(seq: DataFrame, spec: ChildSpec) -> DataFrame:
    """One row per (agent, card, key): the last element with that key in the card.

    Carries the card number ``pos``, ``ingested_at``, typed values, the raw
    score variants (for quarantine) and ``_vh``, a hash of the values.
    """
    cards = parsed(seq).select("agent_id", "pos", "ingested_at", "payload_hash", "is_newest",
                               F.col("_card")[spec.array].alias("_list"))
    base = _last_of_each_key(cards, J.records(F.col("_list"), [m for _, m in spec.fields.values()]),
                             lambda e: [J.as_string(e[spec.fields[k][1]]) for k in spec.keys])
    e = F.col("_e")
    cols = [_read(kind, e[member]).alias(out) for out, (kind, member) in spec.fields.items()]
    raw_scores = [e[m].alias("_raw_" + o) for o, (k, m) in spec.fields.items() if k == DEC]
    problems = [_score_problem(e[m]).alias("_bad_" + o) for o, (k, m) in spec.fields.items() if k == DEC]
    df = base.select("agent_id", "pos", "ingested_at", "payload_hash", "is_newest", *cols, *raw_scores, *problems)
    value_cols = list(spec.fields) + ["_bad_" + o for o, (k, _) in spec.fields.items() if k == DEC]
    return df.withColumn("_vh", F.sha2(F.to_json(F.struct(*[F.col(c) for c in value_cols])), 256))


def date_current_rows(elems: DataFrame, owner: str, keys: list[str]) -> DataFrame:
    """Current rows (those of the owner's newest card) with ``created_ts`` and ``updated_ts``.

    Only these need their values, so those of older cards are not stored.
    """
    key = [owner, *keys]
    dating = [*key, "pos", "ingested_at", "is_newest", "_vh"]
    elems = stored(elems.select(*dating, *[F.when(F.col("is_newest"), F.col(c)).alias(c) for c in elems.columns if c not in dating]),
                   "elements")
    before = elems.select(*key, (F.col("pos") + 1).alias("pos"), F.col("_vh").alias("_before"))
    # A current row is in its owner's newest card, so the latest start is that of its own run.
    latest = lambda start: F.max(F.when(start, F.col("ingested_at")))
    dates = elems.select(*key, "pos", "ingested_at", "_vh").join(before, [*key, "pos"], "left").groupBy(*key).agg(
        latest(F.col("_before").isNull()).alias("created_ts"),
        latest(~F.col("_before").eqNullSafe(F.col("_vh"))).alias("updated_ts"))
    return elems.filter("is_newest").join(dates, key)


def extract_child(raw: DataFrame, table: str, seq: DataFrame | None = None) -> DataFrame:
    """Current rows of child ``table`` from the raw card table (quarantined elements excluded)."""
    from agentfold.operators.ingest import card_sequence

    spec = CHILDREN[table]
    seq = card_sequence(raw) if seq is None else seq
    elems = element_rows(seq, spec).drop(*["_raw_" + o for o in spec.fields])
    rows = date_current_rows(elems, "agent_id", list(spec.keys))
    for o, (k, _) in spec.fields.items():
        if k == DEC:
            rows = rows.filter(F.col("_bad_" + o).isNull()).withColumn(o, F.col(o).cast("decimal(10,2)"))
    rows = rows.withColumn("agent_internal_id", internal_id(F.col("agent_id")))
    if "source_hash" in spec.columns:
        rows = rows.withColumn("source_hash", F.col("payload_hash"))
    return rows.select(*spec.columns)


def quarantine_bad_values(raw: DataFrame, seq: DataFrame | None = None) -> DataFrame:
    """Score fields of current use-case elements that cannot take decimal(10,2)."""
    from agentfold.operators.ingest import card_sequence

    spec = CHILDREN["agent_ai_use_cases"]
    seq = card_sequence(raw) if seq is None else seq
    cur = element_rows(seq.filter("is_newest"), spec)
    fields = ["agent_id", "identifier", *[p + o for o, (k, _) in spec.fields.items() if k == DEC for p in ("_bad_", "_raw_")]]
    cur = stored(cur.select(*[F.to_json(c).alias(c) if c.startswith("_raw_") else F.col(c) for c in fields]), "scores")
    parts = []
    for o, (k, _) in spec.fields.items():
        if k != DEC:
            continue
        parts.append(
            cur.filter(F.col("_bad_" + o).isNotNull()).select(
                "agent_id", "identifier", F.lit(o).alias("column_name"),
                F.col("_raw_" + o).alias("raw_value"), F.col("_bad_" + o).alias("reason"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_resources(raw: DataFrame) -> DataFrame:
    """Current resources of each tool server.

    The newest loaded card of any agent that describes a server supplies that
    server's full resource set; runs are counted over the server's describing
    cards, numbered per server in card order.
    """
    cards = parsed(loaded_cards(raw)).select(*CARD_ORDER, F.col("_card.mcp_servers").alias("_list"))
    identifier = lambda e: [J.as_string(e["identifier"])]
    servers = _last_of_each_key(cards, J.records(F.col("_list"), ["identifier", "resources"]), identifier)
    e = F.col("_e")
    servers = stored(servers.select(J.as_string(e["identifier"]).alias("mcp_server_id"), *CARD_ORDER,
                                    F.to_json(e["resources"]).alias("_resources")), "servers")
    seq = numbered(servers, "mcp_server_id").select("mcp_server_id", "pos", "ingested_at", "is_newest", "_resources")
    res = _last_of_each_key(seq, J.records(F.try_parse_json("_resources"), [m for _, m in RESOURCE_FIELDS.values()]), identifier)
    cols = [_read(kind, e[m]).alias(o) for o, (kind, m) in RESOURCE_FIELDS.items()]
    res = res.select("mcp_server_id", "pos", "ingested_at", "is_newest", *cols)
    res = res.withColumn("_vh", F.sha2(F.to_json(F.struct(*[F.col(c) for c in RESOURCE_FIELDS])), 256))
    return date_current_rows(res, "mcp_server_id", ["identifier"]).select(*RESOURCE_COLUMNS)
