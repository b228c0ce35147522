"""Landing agent cards: one raw row per listed file, validated and routed.

Statuses:

* ``FAILED`` with ``invalid_json``, ``not_an_object`` or ``missing_agent_id``;
* ``DUPLICATE`` when the agent's previous non-failed card, in card order
  (``ingested_at``, ``source_file_path``, ``ingest_id``), has the same payload
  hash (so a revert A, B, A loads all three);
* ``LOADED`` otherwise.

All cards stay in raw.  Only a narrow projection (ids, times, hashes) is
shuffled by agent; payload text is shuffled once, by (run, path), to drop
exact re-listings, and the status is joined back on that same key so the wide
side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentfold.functions import json as J
from agentfold.functions.hashing import sha256_hex
from agentfold.operators.sequence import sequence
from agentfold.sources.tables import stored

LOADED, DUPLICATE, FAILED = "LOADED", "DUPLICATE", "FAILED"
OK_STATUSES = (LOADED, DUPLICATE)

RAW_COLUMNS = [
    "ingest_id", "source_file_name", "source_file_path", "source_system", "agent_id", "card_version",
    "payload_json_text", "payload_hash", "ingestion_run_id", "ingested_at", "is_valid_json", "load_status",
    "load_error_message",
]

CARD_ORDER = ["ingested_at", "source_file_path", "ingest_id"]


def card_day(ts: str = "ingested_at"):
    return F.to_date(F.col(ts))


def read_cards(card_files: DataFrame) -> DataFrame:
    """Raw card rows before routing: ids, hash, validity, agent id and reason.

    Exact re-listings of a file by the same run count once. The rows are stored, since routing reads them several times,
    and conditions on what a card says would each parse it again.
    """
    files = card_files.dropDuplicates(["run_id", "file_path"])
    member = lambda name: F.try_variant_get("_items", f"$[0].{name}", "variant")
    return stored(
        files.withColumn("payload_hash", sha256_hex(F.col("payload")))
        .withColumn("_items", J.sealed(F.col("payload"), F.col("payload_hash")))
        .withColumn("is_valid_json", J.is_sealed(F.col("_items"), F.col("payload_hash")))
        .select(
            "run_id", "file_path", "file_name", "source_system", "landed_at", "payload", "payload_hash", "is_valid_json",
            F.when(F.col("is_valid_json"), member("agent_id")).alias("_agent_id"),
            F.when(F.col("is_valid_json"), member("card_version")).alias("_card_version"),
            F.ltrim("payload", F.lit(" \t\r\n")).startswith("{").alias("_is_object"),
        )
        .withColumn("agent_id", J.as_string(F.col("_agent_id")))
        .withColumn("card_version", J.as_string(F.col("_card_version")))
        .select(
            sha256_hex(F.concat_ws("|", "run_id", "file_path")).alias("ingest_id"),
            F.col("file_name").alias("source_file_name"),
            F.col("file_path").alias("source_file_path"),
            "source_system",
            "agent_id",
            "card_version",
            F.col("payload").alias("payload_json_text"),
            "payload_hash",
            F.col("run_id").alias("ingestion_run_id"),
            F.col("landed_at").alias("ingested_at"),
            "is_valid_json",
            F.when(~F.col("is_valid_json"), F.lit("invalid_json"))
            .when(~F.col("_is_object"), F.lit("not_an_object"))
            .when(F.col("agent_id").isNull() | (F.col("agent_id") == ""), F.lit("missing_agent_id"))
            .alias("load_error_message"),
        ),
        "cards-read",
    )


def route_cards(cards: DataFrame) -> DataFrame:
    """Set ``load_status`` on validated cards (see module doc)."""
    ok = cards.filter(F.col("load_error_message").isNull()).select(
        "ingestion_run_id", "source_file_path", "ingest_id", "agent_id", "ingested_at", "payload_hash"
    )
    seq = sequence(ok, ["agent_id"], CARD_ORDER, card_day(), prev={"payload_hash": "_prev_hash"})
    status = seq.select(
        "ingestion_run_id",
        "source_file_path",
        F.when(F.col("_prev_hash") == F.col("payload_hash"), F.lit(DUPLICATE))
        .otherwise(F.lit(LOADED))
        .alias("_status"),
    )
    return (
        cards.join(status, ["ingestion_run_id", "source_file_path"], "left")
        .withColumn(
            "load_status",
            F.when(F.col("load_error_message").isNotNull(), F.lit(FAILED)).otherwise(F.col("_status")),
        )
        .select(*RAW_COLUMNS)
    )


def land_cards(card_files: DataFrame) -> DataFrame:
    """Raw card table rows for a set of listed files (validate, hash, route)."""
    return route_cards(read_cards(card_files))


def loaded_cards(raw: DataFrame) -> DataFrame:
    """Cards that count as observations: ``LOADED`` or ``DUPLICATE``."""
    return raw.filter(F.col("load_status").isin(*OK_STATUSES))


def parsed(cards: DataFrame) -> DataFrame:
    """Add ``_card``, a struct of the payload's known members, unless it is there (cards here are valid objects).

    Once stored, each member can be read without the others.
    """
    if "_card" in cards.columns:
        return cards
    return cards.withColumn("_card", F.from_json("payload_json_text", J.variants(KNOWN_CARD_FIELDS)))


def numbered(cards: DataFrame, owner: str) -> DataFrame:
    """``cards`` with ``pos``, their 1-based number within the owner's card order, and whether each ``is_newest``."""
    return sequence(cards, [owner], CARD_ORDER, card_day(), nxt={"ingest_id": "_next"}).withColumn(
        "is_newest", F.col("_next").isNull()).drop("_next")


def card_sequence(raw: DataFrame) -> DataFrame:
    """Loaded cards numbered within their agent, with ``_card`` in place of the text.

    So a stored sequence is parsed once for all tables made from it.
    """
    return parsed(numbered(loaded_cards(raw), "agent_id")).drop("payload_json_text")


def summarize_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One ingestion log row per run, including runs that listed no file.

    ``created_at`` is the log write time; pass it in via ``with_created_at``.
    """
    counts = raw.groupBy("ingestion_run_id").agg(
        F.count_distinct("source_file_path").alias("file_count"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("load_status").isin(*OK_STATUSES)).alias("success_count"),
        F.count_if(F.col("load_status") == FAILED).alias("failure_count"),
        F.array_join(F.array_sort(F.collect_set("load_error_message")), ", ").alias("error_summary"),
    )
    j = runs.select(
        F.col("run_id").alias("ingestion_run_id"),
        "pipeline_name", "pipeline_version", "source_system", "started_at", "completed_at",
    ).join(counts, "ingestion_run_id", "left")
    zero = F.lit(0).cast("long")
    fc = F.coalesce("failure_count", zero)
    sc = F.coalesce("success_count", zero)
    return j.select(
        "ingestion_run_id", "pipeline_name", "pipeline_version", "source_system",
        F.coalesce("file_count", zero).alias("file_count"),
        F.coalesce("record_count", zero).alias("record_count"),
        sc.alias("success_count"),
        fc.alias("failure_count"),
        "started_at", "completed_at",
        F.when(fc == 0, F.lit("SUCCESS")).when(sc == 0, F.lit("FAILED")).otherwise(F.lit("PARTIAL")).alias("status"),
        F.when(F.col("error_summary") != "", F.col("error_summary")).alias("error_summary"),
        F.coalesce(F.col("completed_at"), F.col("started_at")).alias("created_at"),
    )


def card_failure_report(raw: DataFrame) -> DataFrame:
    """Failed cards per source system, landing day and reason."""
    return (
        raw.filter(F.col("load_status") == FAILED)
        .groupBy("source_system", card_day().alias("day"), "load_error_message")
        .agg(F.count(F.lit(1)).alias("failed_cards"), F.count_distinct("agent_id").alias("agents"))
    )


def ingestion_daily_volume(raw: DataFrame) -> DataFrame:
    """Landed volume per UTC day and source system: files, outcomes, payload bytes, agents."""
    st = F.col("load_status")
    return raw.groupBy(card_day().alias("day"), "source_system").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(st == LOADED).alias("loaded"),
        F.count_if(st == DUPLICATE).alias("duplicates"),
        F.count_if(st == FAILED).alias("failed"),
        F.coalesce(F.sum(F.octet_length("payload_json_text")), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count_distinct("agent_id").alias("agents"),
    )


def resend_rate_by_source(raw: DataFrame) -> DataFrame:
    """Share of unchanged resends among loaded cards, per source system and month."""
    return (
        loaded_cards(raw)
        .groupBy("source_system", F.trunc("ingested_at", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_if(F.col("load_status") == DUPLICATE).alias("duplicates"),
        )
        .withColumn("duplicate_share", F.col("duplicates") / F.col("cards"))
    )


# Top-level members a card may carry; anything else is schema drift.
KNOWN_CARD_FIELDS = [
    "agent_id", "agent_name", "agent_description", "protocol_version", "preferred_transport",
    "supports_auth_ext_card", "card_version", "configuration", "identification", "tools", "data_sources",
    "ai_models", "llm_models", "business_applications", "business_processes", "ai_use_cases", "controls",
    "guardrails", "regulations_or_frameworks", "knowledge_sources", "memories", "physical_ai", "mcp_servers",
    "prompt_templates",
]


def unknown_card_fields(raw: DataFrame) -> DataFrame:
    """Top-level card keys outside the known layout, with cards, sources and first sighting."""
    valid, v = J.parse_strict(F.col("payload_json_text"))
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return (
        raw.select("ingest_id", "source_system", "ingested_at", F.when(valid, keys).alias("_keys"))
        .select("ingest_id", "source_system", "ingested_at", F.explode("_keys").alias("field_name"))
        .filter(~F.col("field_name").isin(*KNOWN_CARD_FIELDS))
        .groupBy("field_name")
        .agg(
            F.count_distinct("ingest_id").alias("cards"),
            F.count_distinct("source_system").alias("source_systems"),
            F.min("ingested_at").alias("first_seen"),
        )
    )
