"""A live list of carted products that the shopper hasn't bought in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.operators import warehouse as wh
from ecomlens.streaming.keyed_table import KeyedTable

KEYS = ["user_id", "user_session", "product_id"]


def cart_marks(events: DataFrame) -> DataFrame:
    """``cart`` (time and price) or ``bought`` for every cart and purchase that names a shopper and a product."""
    kind = F.col("event_type")
    rows = events.where(kind.isin("cart", "purchase") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return rows.select(*KEYS, F.when(kind == "cart", F.struct(F.col("event_time").alias("carted_at"), "price")).alias("cart"),
                       (kind == "purchase").alias("bought"))


def combine_marks(marks: DataFrame) -> DataFrame:
    """The earliest cart of each key, and whether it was bought. The order and number of equal marks don't matter."""
    return marks.groupBy(*KEYS).agg(F.min("cart").alias("cart"), F.bool_or("bought").alias("bought"))


def cart_table(folder: str, buckets: int = 64) -> KeyedTable:
    """All marks. Purchases stay in it, as the cart's own message may still be on its way."""
    return KeyedTable(folder, KEYS, combine_marks, buckets)


def abandoned_carts(spark: SparkSession, table: KeyedTable) -> DataFrame | None:
    """``user_id, user_session, product_id, carted_at, price`` of what is in a cart and not bought, or None before the first batch."""
    marks = table.read(spark)
    return marks if marks is None else marks.where("cart is not null and not bought").select(*KEYS, "cart.*")


def stream_carts(stream: DataFrame, table: KeyedTable, checkpoint: str):
    """Start updating ``table`` with all change messages that have arrived."""
    def update(batch: DataFrame, batch_id: int) -> None:
        table.merge(cart_marks(wh.decode_change_events(batch)), batch_id)

    return (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
