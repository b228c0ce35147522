"""Readers for the landed feeds.

Every feed is one Parquet dataset under a root folder, named after the feed
(``<root>/card_files.parquet`` and so on).  Readers only select; filters and
column choices made later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "card_files",
    "ingestion_runs",
    "governance_events",
    "risk_assessment_feed",
    "risk_bands",
    "risk_weights",
)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def card_files(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "card_files")


def ingestion_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "ingestion_runs")


def governance_events(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "governance_events")


def risk_assessment_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "risk_assessment_feed")


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "risk_bands")


def risk_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "risk_weights")
