"""How recommended products do once shoppers have seen them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_WITHIN = 7 * 86_400


def recommendation_performance(shown: DataFrame, events: DataFrame, within: int = SECONDS_WITHIN) -> DataFrame:
    """Click-through and conversion of every recommended product.

    ``shown`` has a row for each product in each sent list: ``user_id, product_id, shown_at, position``. ``events`` has
    ``user_id, product_id, event_time, event_type``. A showing is clicked, or converted, if the shopper views, or
    buys, the product from then until before ``within`` seconds have passed. One event may serve several showings.

    That is so if the next view from then on is early enough. So one ordered pass over each shopper's showings and
    events of a product answers it. Nothing is joined, and no showing meets more than the next event.
    """
    kind, at = F.col("event_type"), F.col("event_time")
    happened = (events.where(kind.isin("view", "purchase") & at.isNotNull()).distinct()
                .select("user_id", "product_id", at.alias("at"), F.lit(None).cast("int").alias("position"),
                        F.when(kind == "view", at).alias("view"), F.when(kind == "purchase", at).alias("purchase")))
    none = F.lit(None).cast("timestamp")
    rows = happened.unionByName(shown.where(F.col("product_id").isNotNull()).select(
        "user_id", "product_id", F.col("shown_at").alias("at"), "position", none.alias("view"), none.alias("purchase")))
    # Backwards in time, so that what comes later has been seen; an event at the very moment counts as later.
    later = (Window.partitionBy("user_id", "product_id").orderBy(F.desc("at"), F.asc_nulls_first("position"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.timestamp_micros(F.unix_micros("at") + within * 1_000_000)
    found = (rows.select("product_id", "position", (F.min("view").over(later) < until).alias("clicked"),
                         (F.min("purchase").over(later) < until).alias("converted")).where("position is not null"))
    counted = found.groupBy("product_id").agg(
        F.count("*").alias("impressions"), F.avg("position").alias("average_position"),
        F.count_if("clicked").alias("clicks"), F.count_if("converted").alias("conversions"))
    return counted.withColumns({"click_through_rate": F.col("clicks") / F.col("impressions"),
                                "conversion_rate": F.col("conversions") / F.col("impressions")})
