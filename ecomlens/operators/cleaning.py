"""Parsing, filtering and cleaning of raw events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.dates import parse_date, parse_event_time

EVENT_TYPES = ("view", "cart", "purchase")
EVENT_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code",
                 "brand", "price", "user_id", "user_session")


def normalize_events(raw: DataFrame) -> DataFrame:
    """Type the raw clickstream: UTC event time, long ids, double price.

    Every row is kept; text that does not parse as a time gives a null time.
    Columns other than the nine event columns are dropped.
    """
    return raw.select(
        parse_event_time("event_time").alias("event_time"),
        F.col("event_type").cast("string"),
        F.col("product_id").cast("long"),
        F.col("category_id").cast("long"),
        F.col("category_code").cast("string"),
        F.col("brand").cast("string"),
        F.col("price").cast("double"),
        F.col("user_id").cast("long"),
        F.col("user_session").cast("string"))


def known_events(events: DataFrame) -> DataFrame:
    """Events with a time and one of the three known types."""
    return events.where(F.col("event_time").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))


def purchases_only(events: DataFrame) -> DataFrame:
    """Keep purchase events (exact, case-sensitive match)."""
    return events.where(F.col("event_type") == "purchase")


def typed_campaign_events(raw: DataFrame) -> DataFrame:
    """Campaign extract with parsed times and dates and snake-case flag names."""
    return raw.select(
        parse_event_time("event_time").alias("event_time"),
        "event_type", F.col("price").cast("double"), F.col("user_id").cast("long"), "user_session",
        *[F.col(f"campion_{i}").cast("int").alias(f"campaign_{i}") for i in range(1, 6)],
        parse_date("start_date").alias("start_date"),
        F.col("used_discount").cast("int"))


def dedupe_carts(events: DataFrame) -> DataFrame:
    """At most one cart per (product, user, session); views and purchases pass.

    Rows without a time or a known type drop out. Of repeated carts the
    earliest stays (equal times resolved by the remaining columns). This is a
    grouped aggregate, so repeats are collapsed map-side before the shuffle.
    """
    typed = known_events(events)
    cols = list(EVENT_COLUMNS)
    keys = ["product_id", "user_id", "user_session"]
    others = [c for c in cols if c not in keys]
    carts = (typed.where(F.col("event_type") == "cart")
             .groupBy(*keys).agg(F.min(F.struct(*others)).alias("_e"))
             .select(*[F.col(f"_e.{c}").alias(c) if c in others else F.col(c) for c in cols]))
    rest = typed.where(F.col("event_type") != "cart").select(*cols)
    return rest.unionByName(carts)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the given columns by constants; other values are kept."""
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def drop_sparse_nulls(df: DataFrame, column: str, threshold: float = 0.05) -> DataFrame:
    """Drop rows null in ``column`` only if the null share is strictly below ``threshold``.

    At or above the threshold the input is returned whole. The share is a
    scalar subquery, so the plan stays lazy.
    """
    share = df.agg((F.count_if(F.col(column).isNull()) / F.count(F.lit(1))).alias("s")).scalar()
    return df.where(F.col(column).isNotNull() | (F.coalesce(share, F.lit(0.0)) >= F.lit(threshold)))


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each set of rows equal in ``subset`` (all columns by default)."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()
