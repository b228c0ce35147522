"""Versioned (type-2) history built from observations.

An observation is one card (or feed row) for a key.  Consecutive observations
with the same record hash form one version; A, B, A gives three.  A version
runs ``[valid_from_ts, valid_to_ts)``; the open end is NULL and exactly that
row is current.  Rebuilding from all observations gives the same result
whatever order the observations arrived in, which is what makes incremental
application (rebuild only touched keys) equal to a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampType, DecimalType

from agentfold.functions import json as J
from agentfold.functions.hashing import internal_id, record_hash
from agentfold.operators.ingest import CARD_ORDER, card_day, loaded_cards, parsed
from agentfold.operators.sequence import sequence
from agentfold.sources.tables import stored

AGENT_FIELDS = [
    ("agent_name", "string"), ("agent_description", "string"), ("protocol_version", "string"),
    ("preferred_transport", "string"), ("supports_auth_ext_card", "boolean"), ("card_version", "string"),
]
CONFIG_FIELDS = [
    ("access_scope", "string"), ("memory_type", "string"), ("data_freshness_policy", "string"),
    ("autonomy_level", "string"), ("reasoning_model", "string"), ("human_in_the_loop_flag", "boolean"),
    ("execution_mode", "string"),
]
IDENT_FIELDS = [
    "goal_orientation", "role", "instruction", "owner", "environment", "governance_status", "reviewer",
    "cost_center",
]
ASSESSMENT_FIELDS = [
    ("agent_id", StringType()), ("assessment_name", StringType()), ("assessor_name", StringType()),
    ("assessment_ts", TimestampType()), ("blended_risk_score", DecimalType(10, 2)),
    ("blended_risk_class", StringType()), ("aivss_score", DecimalType(10, 2)), ("aivss_class", StringType()),
    ("regulatory_risk_score", DecimalType(10, 2)), ("regulatory_risk_class", StringType()),
    ("state_name", StringType()), ("summary", StringType()),
]

_TYPES = {"string": StringType(), "boolean": BooleanType()}


def typed(v: Column, kind: str) -> Column:
    return J.as_boolean(v) if kind == "boolean" else J.as_string(v)


def build_versions(
    obs: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    hash_col: str,
    ts_col: str,
) -> DataFrame:
    """Collapse consecutive equal hashes into versions.

    Returns the first observation of each version with ``valid_from_ts`` (its
    ``ts_col``), ``valid_to_ts`` (next version's start), ``is_current``,
    ``created_ts`` and ``updated_ts`` (when the version was closed, else when
    it opened).

    Ordering reads its rows twice, so observations and version starts are stored; else each would be read from the cards
    four times.
    """
    obs = stored(obs, "observations")
    prev = sequence(obs, keys, order, bucket, pos="_opos", prev={hash_col: "_prev_hash"})
    starts = prev.filter(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col(hash_col)))
    starts = stored(starts.drop("_prev_hash", "_opos", "pos"), "version-starts")
    out = sequence(starts, keys, order, bucket, pos="_vpos", nxt={ts_col: "valid_to_ts"}).drop("_vpos")
    return (
        out.withColumn("valid_from_ts", F.col(ts_col))
        .withColumn("is_current", F.col("valid_to_ts").isNull())
        .withColumn("created_ts", F.col("valid_from_ts"))
        .withColumn("updated_ts", F.coalesce(F.col("valid_to_ts"), F.col("valid_from_ts")))
    )


def profile_observations(seq: DataFrame) -> DataFrame:
    """Top-level profile values of each loaded card, with its record hash."""
    card = F.col("_card")
    vals = [typed(card[name], kind).alias(name) for name, kind in AGENT_FIELDS]
    df = parsed(seq).select("agent_id", *CARD_ORDER, "payload_hash", "source_system", *vals)
    h = record_hash([(F.col("agent_id"), StringType())] + [(F.col(n), _TYPES[k]) for n, k in AGENT_FIELDS])
    return df.withColumn("record_hash", h)


def load_agents_history(raw: DataFrame) -> DataFrame:
    """Versioned ``agents`` rows from the raw card table."""
    seq = loaded_cards(raw)
    obs = profile_observations(seq)
    v = build_versions(obs, ["agent_id"], CARD_ORDER, card_day(), "record_hash", "ingested_at")
    return v.select(
        "agent_id", *[n for n, _ in AGENT_FIELDS],
        F.col("payload_hash").alias("source_hash"), "source_system", "record_hash",
        "valid_from_ts", "valid_to_ts", "is_current", "created_ts", "updated_ts",
        internal_id(F.col("agent_id")).alias("agent_internal_id"),
    )


def config_observations(seq: DataFrame) -> DataFrame:
    conf = F.col("_card.configuration")
    vals = [typed(J.field(conf, name), kind).alias(name) for name, kind in CONFIG_FIELDS]
    df = parsed(seq).select("agent_id", *CARD_ORDER, *vals)
    h = record_hash([(F.col("agent_id"), StringType())] + [(F.col(n), _TYPES[k]) for n, k in CONFIG_FIELDS])
    return df.withColumn("record_hash", h)


def load_configurations_history(raw: DataFrame) -> DataFrame:
    """Versioned ``agent_configurations`` rows; a card without the object observes all NULLs."""
    seq = loaded_cards(raw)
    obs = config_observations(seq)
    v = build_versions(obs, ["agent_id"], CARD_ORDER, card_day(), "record_hash", "ingested_at")
    return v.select(
        "agent_id", *[n for n, _ in CONFIG_FIELDS], "record_hash",
        "valid_from_ts", "valid_to_ts", "is_current", "created_ts", "updated_ts",
        internal_id(F.col("agent_id")).alias("agent_internal_id"),
    )


def load_identifications(raw: DataFrame) -> DataFrame:
    """``agent_identifications``: one row per change of the identification object."""
    seq = loaded_cards(raw)
    ident = F.col("_card.identification")
    tags = F.transform(J.as_array(J.field(ident, "tags")), lambda e: J.as_string(e))
    tags = F.filter(tags, lambda s: s.isNotNull())
    vals = [J.as_string(J.field(ident, n)).alias(n) for n in IDENT_FIELDS] + [tags.alias("tags")]
    df = parsed(seq).select("agent_id", *CARD_ORDER, *vals)
    h = F.sha2(F.to_json(F.struct(*[F.col(n) for n in IDENT_FIELDS], F.col("tags"))), 256)
    df = df.withColumn("_values_hash", h)
    v = build_versions(df, ["agent_id"], CARD_ORDER, card_day(), "_values_hash", "ingested_at")
    return v.select(
        "agent_id", "goal_orientation", "role", "instruction", "owner", "environment", "tags",
        "governance_status", "reviewer", "cost_center", "is_current", "created_ts", "updated_ts",
        internal_id(F.col("agent_id")).alias("agent_internal_id"),
    )


def load_risk_assessments(feed: DataFrame) -> DataFrame:
    """Versioned ``agent_risk_assessments`` rows, one per version of each assessment id."""
    obs = feed.dropDuplicates(["risk_assessment_id", "received_at"])
    obs = obs.withColumn("record_hash", record_hash([(F.col(n), t) for n, t in ASSESSMENT_FIELDS]))
    key = ["risk_assessment_id"]
    v = build_versions(obs, key, ["received_at"], F.to_date("received_at"), "record_hash", "received_at")
    return v.select(
        "risk_assessment_id", "agent_id", "assessment_name", "assessor_name", "assessment_ts",
        "blended_risk_score", "blended_risk_class", "aivss_score", "aivss_class", "regulatory_risk_score",
        "regulatory_risk_class", "state_name", "record_hash", "valid_from_ts", "valid_to_ts", "is_current",
        "created_ts", "updated_ts", internal_id(F.col("agent_id")).alias("agent_internal_id"), "summary",
    )


def current(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def as_of(history: DataFrame, at) -> DataFrame:
    """Versions in force at instant ``at`` (a boundary belongs to the later version)."""
    at = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    return history.filter(
        (F.col("valid_from_ts") <= at) & (F.col("valid_to_ts").isNull() | (at < F.col("valid_to_ts")))
    )


def join_as_of(facts: DataFrame, history: DataFrame, key: str, ts: str, take: dict[str, str]) -> DataFrame:
    """Left-join each fact to the version of the same key in force at its ``ts``.

    A boundary instant belongs to the later version.  Facts and version starts
    are merged per (key, day of time) and the latest version started at or
    before each fact is carried forward with ``last(..., ignorenulls)``; a
    fact whose day holds no earlier start takes the last version of an earlier
    day from a small per-(key, day) table.  No key is ever gathered whole into
    one task, and no fact meets more than one day of versions.
    """
    vcols = {"_hfrom": F.col("valid_from_ts"), "_hto": F.col("valid_to_ts"),
             **{dst: F.col(src) for src, dst in take.items()}}
    ver = history.select(F.col(key).alias("_k"), F.struct(*[c.alias(n) for n, c in vcols.items()]).alias("_v"))
    ver = ver.withColumn("_t", F.col("_v._hfrom")).withColumn("_kind", F.lit(0))
    fac = facts.withColumn("_k", F.col(key)).withColumn("_t", F.col(ts)).withColumn("_kind", F.lit(1))
    both = fac.unionByName(ver, allowMissingColumns=True).withColumn("_d", F.to_date("_t"))
    # Of versions that start at one instant, the last one counts: the one that ends last.
    last = F.coalesce("_v._hto", F.lit("9999-12-31").cast("timestamp"))
    w = (Window.partitionBy("_k", "_d").orderBy("_t", "_kind", last)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = both.withColumn("_in_day", F.last("_v", ignorenulls=True).over(w))
    days = (
        both.filter(F.col("_k").isNotNull() & F.col("_d").isNotNull())
        .groupBy("_k", "_d")
        .agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct("_v._hfrom", last))).alias("_day_last"))
    )
    earlier = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_k", "_d", F.last("_day_last", ignorenulls=True).over(earlier).alias("_carried"))
    out = both.filter(F.col("_kind") == 1).join(days, ["_k", "_d"], "left")
    cand = F.coalesce(F.col("_in_day"), F.col("_carried"))
    in_force = cand.isNotNull() & (cand["_hto"].isNull() | (F.col(ts) < cand["_hto"]))
    out = out.withColumn("_c", F.when(in_force & F.col("_k").isNotNull() & F.col(ts).isNotNull(), cand))
    return out.select(*facts.columns, *[F.col("_c")[dst].alias(dst) for dst in take.values()])
