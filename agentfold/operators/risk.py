"""Risk scoring under a policy, and the latest assessment per agent.

The policy is data: ``risk_weights`` (component -> weight) and ``risk_bands``
(class -> lower bound).  Both have one row for each class or component; they are
read once and turned into column expressions, so applying them costs no join.
Stored scores and classes are never rewritten; recomputed values sit beside
them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _policy_rows(df: DataFrame):
    return df.agg(F.collect_set(F.struct(*df.columns))).first()[0]


def read_bands(bands: DataFrame) -> list[tuple[Decimal, str]]:
    """Bands as (lower_bound, class_name), ascending by bound."""
    rows = _policy_rows(bands.select("lower_bound", "class_name"))
    return sorted(((r["lower_bound"], r["class_name"]) for r in rows if r["lower_bound"] is not None),
                  key=lambda t: t[0])


def read_weights(weights: DataFrame) -> dict[str, Decimal]:
    rows = _policy_rows(weights.select("component", "weight"))
    return {r["component"]: r["weight"] for r in rows}


def band_of(score: Column, bands: list[tuple[Decimal, str]]) -> Column:
    """Class whose lower bound is the greatest not above ``score``; NULL below all bands or for NULL."""
    expr = F.lit(None).cast("string")
    for lower, name in bands:
        expr = F.when(score >= F.lit(lower), F.lit(name)).otherwise(expr)
    return F.when(score.isNotNull(), expr)


def blend(components: dict[str, Column], weights: dict[str, Decimal]) -> Column:
    """Weighted mean of the non-NULL components, rounded half-up to two places."""
    zero = F.lit(Decimal(0)).cast("decimal(20,4)")
    num = zero
    den = zero
    any_present = F.lit(False)
    for name, c in components.items():
        w = F.lit(weights.get(name, Decimal(0))).cast("decimal(10,2)")
        num = num + F.when(c.isNotNull(), c.cast("decimal(12,2)") * w).otherwise(zero)
        den = den + F.when(c.isNotNull(), w).otherwise(zero)
        any_present = any_present | c.isNotNull()
    mean = num.cast("decimal(30,8)") / den.cast("decimal(30,8)")
    return F.when(any_present & (den != 0), F.round(mean, 2).cast("decimal(10,2)"))


def score_risk(current_assessments: DataFrame, weights: dict[str, Decimal], bands) -> DataFrame:
    """Recomputed blended score and classes per current assessment, beside nothing stored."""
    comp = {"aivss_score": F.col("aivss_score"), "regulatory_risk_score": F.col("regulatory_risk_score")}
    b = blend(comp, weights)
    return current_assessments.select(
        "risk_assessment_id", "agent_id",
        b.alias("computed_blended_score"),
        band_of(b, bands).alias("computed_blended_class"),
        band_of(F.col("aivss_score"), bands).alias("aivss_band"),
        band_of(F.col("regulatory_risk_score"), bands).alias("regulatory_band"),
    )


def _latest_key() -> Column:
    return F.struct(F.col("assessment_ts").isNotNull(), F.col("assessment_ts"), F.col("risk_assessment_id"))


ASSESSMENT_VALUES = [
    "risk_assessment_id", "assessment_ts", "blended_risk_score", "blended_risk_class", "aivss_score",
    "aivss_class", "regulatory_risk_score", "regulatory_risk_class", "state_name", "summary",
]


def latest_assessment(current_assessments: DataFrame) -> DataFrame:
    """Per agent, its current assessment with greatest ``assessment_ts`` (NULL last), then greatest id."""
    return (
        current_assessments.groupBy("agent_id")
        .agg(F.max_by(F.struct(*ASSESSMENT_VALUES), _latest_key()).alias("_l"))
        .select("agent_id", "_l.*")
    )


def risk_trend(current_assessments: DataFrame) -> DataFrame:
    """Each agent's latest assessment beside the one before it (two map-side aggregations, no window)."""
    latest = latest_assessment(current_assessments).select(
        "agent_id", F.col("risk_assessment_id").alias("latest_assessment_id"),
        F.col("blended_risk_score").alias("latest_score"),
    )
    rest = current_assessments.join(
        latest.select("agent_id", F.col("latest_assessment_id").alias("risk_assessment_id")),
        ["agent_id", "risk_assessment_id"], "left_anti",
    )
    prev = latest_assessment(rest).select(
        "agent_id", F.col("risk_assessment_id").alias("previous_assessment_id"),
        F.col("blended_risk_score").alias("previous_score"),
    )
    change = (F.col("latest_score") - F.col("previous_score")).cast("decimal(10,2)")
    return latest.join(prev, "agent_id", "left").select(
        "agent_id", "latest_assessment_id", "latest_score", "previous_assessment_id", "previous_score",
        change.alias("score_change"),
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "same").alias("direction"),
    )


def risk_class_mismatch(current_assessments: DataFrame, bands) -> DataFrame:
    """Stored classes that disagree (NULL-safely) with the band of their stored score."""
    parts = []
    for comp, score, cls in [
        ("blended", "blended_risk_score", "blended_risk_class"),
        ("aivss", "aivss_score", "aivss_class"),
        ("regulatory", "regulatory_risk_score", "regulatory_risk_class"),
    ]:
        exp = band_of(F.col(score), bands)
        parts.append(
            current_assessments.select(
                "risk_assessment_id", F.lit(comp).alias("component"), "agent_id",
                F.col(score).alias("stored_score"), F.col(cls).alias("stored_class"), exp.alias("expected_class"),
            ).filter(~F.col("stored_class").eqNullSafe(F.col("expected_class")))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_score_quantiles(current_assessments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q50/q90/q99 blended score per stored class (mergeable sketch, rank error 1/accuracy)."""
    s = F.col("blended_risk_score").cast("double")
    return (
        current_assessments.filter(F.col("blended_risk_score").isNotNull())
        .groupBy("blended_risk_class")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "blended_risk_class", "n",
            F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
        )
    )


def use_case_rollup(use_cases: DataFrame, latest: DataFrame, bands) -> DataFrame:
    """Per use case row: agents sharing the identifier, their mean and max latest score, and classes."""
    per_agent = use_cases.select("agent_id", "identifier").distinct().join(
        latest.select("agent_id", "blended_risk_score"), "agent_id", "left"
    )
    roll = per_agent.groupBy("identifier").agg(
        F.count_distinct("agent_id").cast("int").alias("no_of_associated_agents"),
        # The mean in hundredths, rounded once from whole numbers.
        F.expr("cast(((2 * sum(cast(blended_risk_score * 100 as bigint)) + count(blended_risk_score)) "
               "div nullif(2 * count(blended_risk_score), 0)) / 100bd as decimal(10,2))").alias("blended_risk_score"),
        F.max("blended_risk_score").alias("agent_risk_exposure_are"),
    )
    j = use_cases.join(roll, "identifier", "left")
    return j.select(
        "agent_id", "identifier", "no_of_associated_agents", "blended_risk_score", "agent_risk_exposure_are",
        band_of(F.col("agent_risk_exposure_are"), bands).alias("agent_risk_tier_art"),
        band_of(F.col("inherent_risk_classification_score"), bands).alias("inherent_risk_classification"),
        band_of(F.col("residual_risk_classification_score"), bands).alias("residual_risk_classification"),
    )
