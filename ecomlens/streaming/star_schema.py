"""Stream change messages into the five warehouse tables plus a reject table.

Each micro-batch is decoded once, then written to every table under its
batch id. Facts and rejects are overwritten per batch, so a batch replayed
after a failure replaces its own output. Dimensions keep the latest row per
key and are stored as versioned buckets: a batch costs its own size plus the
buckets that its keys fall in, and a crash loses no earlier row. The
checkpoint records which input was consumed, so a restart neither repeats
nor loses messages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.functions.dates import hour_start
from ecomlens.operators import warehouse as wh
from ecomlens.streaming.keyed_table import KeyedTable

FACTS = ("transaction_fact", "campaign_fact")
DIMENSIONS = {"customer_dimension": "customer_id", "product_dimension": "product_id", "time_dimension": "time_id"}
_ORDER = ["_event_time", "_msg_time", "_msg_partition", "_msg_offset"]


def _dimension_rows(events: DataFrame) -> dict[str, DataFrame]:
    """Dimension rows of one batch, each with its ordering columns."""
    order = [F.col(name[1:]).alias(name) for name in _ORDER]
    return {"customer_dimension": events.select(*wh.customer_columns(), *order),
            "product_dimension": events.select(*wh.product_columns(), *order),
            "time_dimension": events.select(*wh.time_attributes(hour_start("event_time")), *order)}


def _latest_per_key(df: DataFrame, key: str) -> DataFrame:
    cols = [c for c in df.columns if c != key and c not in _ORDER]
    best = F.max(F.struct(*[F.col(c) for c in _ORDER], *[F.col(c) for c in cols]))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in _ORDER + cols])


def dimension_table(out: str, name: str, buckets: int = 64) -> KeyedTable:
    key = DIMENSIONS[name]
    return KeyedTable(f"{out}/{name}", [key], partial(_latest_per_key, key=key), buckets)


def read_dimension(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The current dimension table, or None before the first batch."""
    return dimension_table(out, name).read(spark)


def _spread(batch: DataFrame) -> DataFrame:
    """The messages of a few well-compressed files, which few tasks would read, dealt out to all cores."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(cores) if batch.rdd.getNumPartitions() < cores else batch


def write_batch(batch: DataFrame, batch_id: int, out: str, buckets: int = 64) -> None:
    """Fan one micro-batch out to rejects, facts and merged dimensions."""
    parsed = wh.parse_change_events(_spread(batch)).persist()
    try:
        rejects = parsed.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "reason", "value")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        events = wh.usable_events(parsed, keep=("msg_time",))
        wh.transaction_fact(events).write.mode("overwrite").parquet(f"{out}/transaction_fact/batch={batch_id}")
        wh.campaign_fact(events).write.mode("overwrite").parquet(f"{out}/campaign_fact/batch={batch_id}")
        for name, rows in _dimension_rows(events).items():
            dimension_table(out, name, buckets).merge(rows, batch_id)
    finally:
        parsed.unpersist()


def stream_star_schema(stream: DataFrame, out: str, checkpoint: str, buckets: int = 64):
    """Start the fan-out query; call ``awaitTermination`` or ``processAllAvailable`` on the result.

    ``buckets`` fixes the dimension layout and must stay the same across
    restarts; more buckets make each batch's merge touch less of a large
    dimension, fewer make small dimensions cheaper to write.
    """
    return (stream.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, out, buckets))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_fact(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{name}").drop("batch")
