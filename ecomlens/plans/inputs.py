"""Shared inputs of the queries, each derived from the raw tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecomlens.operators import cleaning, rfm
from ecomlens.sources.tables import read_table

# Study date of the shop's data: the day after the last exported day.
STUDY_TIME = "2020-03-01 00:00:00"
STUDY_DATE = "2020-03-01"


def clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clickstream")


def normalized_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_events(clickstream(spark, folder))


def feature_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed clickstream of known types with repeated carts removed."""
    return cleaning.dedupe_carts(normalized_clickstream(spark, folder))


def campaign_purchases(spark: SparkSession, folder: str) -> DataFrame:
    typed = cleaning.typed_campaign_events(read_table(spark, folder, "campaign_events"))
    return cleaning.purchases_only(typed)


def campaign_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.purchase_sessions(campaign_purchases(spark, folder))


def campaign_rfm(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    return rfm.rfm_metrics(campaign_sessions(spark, folder), as_of)


def campaign_segments(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    return rfm.rfm_segments(rfm.rfm_quintile_scores(campaign_rfm(spark, folder, as_of)))


def campaign_deals(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    return rfm.session_deals(campaign_sessions(spark, folder), campaign_segments(spark, folder, as_of))


def clickstream_purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase sessions of the clickstream: parsed time, purchase type, a session id."""
    events = normalized_clickstream(spark, folder)
    timed = events.where(events.event_time.isNotNull())
    return rfm.purchase_sessions(cleaning.purchases_only(timed))


def clickstream_rfm(spark: SparkSession, folder: str, as_of: str = STUDY_TIME) -> DataFrame:
    return rfm.rfm_metrics(clickstream_purchase_sessions(spark, folder), as_of)
