"""Publish the star-schema rows of change messages to five topics, each message once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.dates import hour_start
from ecomlens.operators import warehouse as wh
from ecomlens.sources.topics import PublishedBatches, json_message

#: Names of the topics that warehouse loaders subscribe to.
TRANSACTIONS, PRODUCTS, CUSTOMERS, TIMES, CAMPAIGNS = (
    "Transaction", "ProductINFO", "CustomerINFO", "TimeINFO", "campignData")


def topic_columns() -> dict[str, list[Column]]:
    """The fields of each topic's messages. All come from one change message, never from a later one of the same key."""
    return {TRANSACTIONS: wh.transaction_columns(), PRODUCTS: wh.product_columns(), CUSTOMERS: wh.customer_columns(),
            TIMES: wh.time_attributes(hour_start("event_time")), CAMPAIGNS: wh.campaign_columns()}


def topic_messages(events: DataFrame, topic: str) -> DataFrame:
    """``key, msg_partition, msg_offset, value``: one JSON message for each event; null fields are absent.

    The key names the change message, so that consumers can tell a message that is sent again.
    """
    key = F.concat_ws(":", "msg_partition", "msg_offset").alias("key")
    return events.select(key, "msg_partition", "msg_offset", json_message(*topic_columns()[topic]).alias("value"))


def publish_batch(batch: DataFrame, batch_id: int, sinks: PublishedBatches) -> None:
    """Send one micro-batch to all five topics, but for those that have it from an earlier attempt."""
    topics = [topic for topic in topic_columns() if not sinks.has(batch.sparkSession, topic, batch_id)]
    if not topics:
        return
    events = wh.decode_change_events(batch).persist()
    try:
        for topic in topics:
            sinks.publish(topic_messages(events, topic), topic, batch_id)
    finally:
        events.unpersist()


def stream_topics(stream: DataFrame, sinks: PublishedBatches, checkpoint: str):
    """Start publishing all change messages that have arrived; a restart goes on after the last complete batch."""
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, sinks))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
