"""Profiling aggregates over raw and cleaned events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions.dates import utc_date
from ecomlens.functions.quantiles import quantiles


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column, one row per column, in one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], list(df.columns), "column_name", "null_count")


def _share_of_total(grouped: DataFrame, count_col: str, name: str, scale: float = 1.0) -> DataFrame:
    # The grouped result has one row per label of a small, fixed domain.
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(name, F.lit(scale) * F.col(count_col) / total)


def event_mix(events: DataFrame) -> DataFrame:
    """Each distinct event type (null included) with its count and share of rows."""
    grouped = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return _share_of_total(grouped, "events", "share")


def cardinalities(events: DataFrame) -> DataFrame:
    """Exact distinct counts of products, categories, codes, brands, users, sessions."""
    return events.agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category_id").alias("categories"),
        F.count_distinct("category_code").alias("category_codes"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"))


def single_category_products(events: DataFrame) -> DataFrame:
    """How many products were seen under exactly one category id."""
    per_product = events.groupBy("product_id").agg(F.count_distinct("category_id").alias("n"))
    return per_product.agg(
        F.count_if(F.col("n") == 1).alias("single_category"),
        F.count_if(F.col("n") > 1).alias("multi_category"),
        F.count(F.lit(1)).alias("products"))


def coded_categories(events: DataFrame) -> DataFrame:
    """Categories, and how many of them carry a category code on any row."""
    per_category = events.groupBy("category_id").agg(
        F.max(F.col("category_code").isNotNull()).alias("coded"))
    return per_category.agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("coded")).alias("coded"),
        F.count_if(~F.col("coded")).alias("uncoded"))


def daily_sessions(events: DataFrame) -> DataFrame:
    """Distinct sessions and events per UTC calendar day, in date order."""
    timed = events.where(F.col("event_time").isNotNull())
    return (timed.groupBy(utc_date("event_time").alias("event_date"))
            .agg(F.count_distinct("user_session").alias("sessions"), F.count(F.lit(1)).alias("events"))
            .orderBy("event_date"))


def pair_counts(events: DataFrame) -> DataFrame:
    """Raw views, carts and purchases per (user, product); null when a type is absent."""
    def count_of(kind):
        return F.sum(F.when(F.col("event_type") == kind, F.lit(1).cast("long")))
    return events.groupBy("user_id", "product_id").agg(
        count_of("view").alias("views"), count_of("cart").alias("carts"),
        count_of("purchase").alias("purchases"))


def long_metrics(df: DataFrame, cols: Sequence[str], key: str | None = None) -> DataFrame:
    """Stack metric columns into (metric, value) rows."""
    ids = [key] if key else []
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ids, list(cols), "metric", "value")


def describe_metrics(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per metric."""
    stacked = long_metrics(df, cols)
    basic = stacked.groupBy("metric").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = quantiles(stacked, "value", [0.25, 0.5, 0.75], by=["metric"])
    wide = qs.groupBy("metric").agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
                                      for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    stddev = F.when(F.col("count") > 1, F.col("stddev"))
    return basic.join(wide, "metric").select(
        "metric", "count", "mean", stddev.alias("stddev"), "min", "q25", "q50", "q75", "max")


def metric_histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Users per equal-width bin of each metric over [min, max]; the max falls in the last bin."""
    stacked = long_metrics(df, cols).where(F.col("value").isNotNull())
    bounds = stacked.groupBy("metric").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    raw_bin = F.floor((F.col("value") - F.col("_lo")) / width) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counted = (stacked.join(F.broadcast(bounds), "metric")
               .groupBy("metric", b.cast("int").alias("bin"), "_lo", "_hi")
               .agg(F.count(F.lit(1)).alias("users")))
    return counted.select(
        "metric", "bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"), "users")


def session_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day: sessions that viewed, carted and bought, and the step conversions.

    A session is (user_session, user_id) on one day; sessions without an id
    are left out. Sessions are first reduced to three flags, so each day's
    counts are sums over small rows.
    """
    flags = (events.where(F.col("event_time").isNotNull() & F.col("user_session").isNotNull())
             .groupBy(utc_date("event_time").alias("event_date"), "user_session", "user_id")
             .agg(F.max((F.col("event_type") == "view").cast("int")).alias("v"),
                  F.max((F.col("event_type") == "cart").cast("int")).alias("c"),
                  F.max((F.col("event_type") == "purchase").cast("int")).alias("p")))
    daily = flags.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("v").cast("long").alias("viewing_sessions"),
        F.sum("c").cast("long").alias("carting_sessions"), F.sum("p").cast("long").alias("buying_sessions"))
    return daily.select(
        "event_date", "sessions", "viewing_sessions", "carting_sessions", "buying_sessions",
        F.try_divide(F.col("carting_sessions"), F.col("viewing_sessions")).alias("cart_rate"),
        F.try_divide(F.col("buying_sessions"), F.col("carting_sessions")).alias("purchase_rate"))
