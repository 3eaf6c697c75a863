"""The way from first contact to first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions.ranges import distinct_in_ranges
from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table

PAIR = ["user_id", "product_id"]


def purchase_paths(events: DataFrame) -> DataFrame:
    """One row for each shopper and product they bought: what happened from first contact to first purchase.

    The path holds all events of the shopper in that time, both ends included. ``views``, ``carts`` and ``sessions``
    are those on the product, ``other_products_viewed`` counts different other products. One shuffle brings the events
    of each shopper and product together; the other products come from ``distinct_in_ranges``.
    """
    at, kind = F.col("event_time"), F.col("event_type")
    pair = Window.partitionBy(*PAIR)
    before = pair.orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    marked = checkpoint_table(events.select(
        *PAIR, "event_type", "user_session", "event_time", F.min(at).over(pair).alias("first_seen"),
        F.min(F.when(kind == "purchase", at)).over(pair).alias("purchased_at"),
        F.max(F.when(kind == "view", at)).over(before).alias("last_view")), run_folder(events.sparkSession, "path-events"))
    paths = checkpoint_table(
        marked.where(at <= F.col("purchased_at")).groupBy(*PAIR, "first_seen", "purchased_at").agg(
            F.count_if(kind == "view").alias("views"), F.count_if(kind == "cart").alias("carts"),
            F.count_distinct("user_session").alias("sessions")), run_folder(events.sparkSession, "paths"))
    views = marked.where(kind == "view").select(
        "user_id", F.unix_seconds(at).alias("at"), F.unix_seconds("last_view").alias("previous"))
    ranges = paths.select("user_id", F.col("product_id").alias("id"), F.unix_seconds("first_seen").alias("low"),
                          F.unix_seconds("purchased_at").alias("high"))
    viewed = distinct_in_ranges(views, ranges, "user_id").withColumnRenamed("id", "product_id")
    own = (F.col("views") > 0).cast("long")
    return paths.join(viewed, PAIR, "left").select(
        *PAIR, "first_seen", "purchased_at",
        ((F.unix_micros("purchased_at") - F.unix_micros("first_seen")) / 3.6e9).alias("hours_to_purchase"),
        "views", "carts", "sessions", (F.coalesce("distinct", F.lit(0)) - own).alias("other_products_viewed"))
