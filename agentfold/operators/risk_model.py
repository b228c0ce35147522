"""Predicting an agent's blended risk class from its card profile.

Assessed agents (with a latest risk class) train a multinomial logistic
regression over their configuration and inventory features; every current
agent gets a predicted class, so agents never assessed can be triaged.  The
split is a hash of the agent id, so it is stable across runs, and held-out
agents are scored but not trained on.  Training is Spark ML: distributed,
with features assembled by JVM transformers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["autonomy_level", "memory_type", "reasoning_model", "primary_ai_model_provider", "oversight"]
NUMERIC = ["tool_count", "data_source_count", "business_application_count", "business_process_count",
           "ai_model_count", "pii", "phi", "pci"]


def profile_features(a360: DataFrame, configurations: DataFrame) -> DataFrame:
    """One row per current agent: categorical and numeric features plus its stored latest class."""
    conf = configurations.filter("is_current").select("agent_id", "human_in_the_loop_flag")
    df = a360.join(conf, "agent_id", "left")

    def flag(c):
        return F.when(F.col(c), 1.0).when(~F.col(c), 0.0).otherwise(0.5)

    return df.select(
        "agent_id", "latest_risk_class",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL[:-1]],
        F.coalesce(F.col("human_in_the_loop_flag").cast("string"), F.lit("(none)")).alias("oversight"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC[:5]],
        flag("contains_pii").alias("pii"), flag("contains_phi").alias("phi"), flag("contains_pci").alias("pci"),
    )


def holdout_flag(agent_id, percent: int = 20):
    return (F.abs(F.xxhash64(agent_id)) % 100) < percent


def risk_class_model(features: DataFrame, holdout_percent: int = 20, max_iter: int = 50) -> DataFrame:
    """Predicted class and its probability for every agent, with the split it belongs to."""
    labelled = features.filter(F.col("latest_risk_class").isNotNull())
    train = labelled.filter(~holdout_flag(F.col("agent_id"), holdout_percent))
    label_indexer = StringIndexer(inputCol="latest_risk_class", outputCol="label").fit(train)
    stages = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL],
                                outputCols=[c + "_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[c + "_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features"))
    stages.append(label_indexer)
    stages.append(LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.01))
    stages.append(IndexToString(inputCol="prediction", outputCol="predicted_class", labels=label_indexer.labels))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(features.withColumn("latest_risk_class_in", F.col("latest_risk_class"))
                             .withColumn("latest_risk_class", F.coalesce("latest_risk_class", F.lit(
                                 label_indexer.labels[0]))))
    split = (
        F.when(F.col("latest_risk_class_in").isNull(), F.lit("unassessed"))
        .when(holdout_flag(F.col("agent_id"), holdout_percent), F.lit("holdout"))
        .otherwise(F.lit("train"))
    )
    return scored.select(
        "agent_id", F.col("latest_risk_class_in").alias("latest_risk_class"), "predicted_class",
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"), split.alias("split"),
    )
