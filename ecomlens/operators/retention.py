"""Which shoppers come back next month: monthly snapshots and a forecast learned from past months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.dates import MICROS_PER_DAY, utc_date
from ecomlens.operators.rfm import exact_sum
from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table

FEATURES = ("days_inactive", "views", "carts", "purchases", "sessions", "spend")
MODEL_SEED = 42
# Rows are dealt to this many partitions, since the forest's samples follow them.
MODEL_PARTITIONS = 64


def monthly_snapshots(events: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """What each shopper of the month before a snapshot had done until then, and whether they stayed away afterwards.

    ``snapshots`` are first days of successive months. ``churned`` is 1 without an event in the month that starts at the
    snapshot, and null for the last snapshot, whose month isn't over. Events are summed by session and month first.
    """
    count = lambda kind: F.count_if(F.col("event_type") == kind)
    spent = events.withColumn("spent", F.when(F.col("event_type") == "purchase", F.col("price")).otherwise(0.0))
    months = spent.groupBy("user_id", "user_session", F.trunc(utc_date("event_time"), "month").alias("month")).agg(
        F.max("event_time").alias("latest"), count("view").alias("views"), count("cart").alias("carts"),
        count("purchase").alias("purchases"), exact_sum("spent").alias("spend"))
    months = checkpoint_table(months, run_folder(events.sparkSession, "shopper-months"))
    dates = F.array(*[F.lit(day).cast("date") for day in snapshots])
    known = months.withColumn("snapshot_date", F.explode(F.filter(dates, lambda day: day > F.col("month"))))
    inactive = (F.unix_date("snapshot_date") * F.lit(MICROS_PER_DAY) - F.unix_micros(F.max("latest"))) / F.lit(MICROS_PER_DAY)
    rows = known.groupBy("snapshot_date", "user_id").agg(
        inactive.alias("days_inactive"), *[F.sum(c).alias(c) for c in ("views", "carts", "purchases")],
        F.count_distinct("user_session").alias("sessions"), exact_sum("spend").alias("spend"), F.max("month").alias("month"))
    back = months.select("user_id", F.col("month").alias("snapshot_date"), F.lit(True).alias("back")).distinct()
    churned = F.when(F.col("snapshot_date") < F.lit(snapshots[-1]).cast("date"), F.col("back").isNull().cast("int"))
    return (rows.where(F.col("month") == F.add_months("snapshot_date", -1)).join(back, ["snapshot_date", "user_id"], "left")
            .select("snapshot_date", "user_id", *FEATURES, churned.alias("churned")))


def churn_forecast(snapshots: DataFrame, first_forecast: str, seed: int = MODEL_SEED) -> DataFrame:
    """``snapshots`` with ``churn_probability`` from ``first_forecast`` on, by a forest that learns from those before."""
    rows = checkpoint_table(snapshots, run_folder(snapshots.sparkSession, "snapshots"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    past = F.col("snapshot_date") < F.lit(first_forecast).cast("date")
    train = (assembled.where(past).withColumn("label", F.col("churned").cast("double"))
             .repartition(MODEL_PARTITIONS, "user_id").sortWithinPartitions("user_id", "snapshot_date"))
    model = RandomForestClassifier(numTrees=25, maxDepth=3, featureSubsetStrategy="all", seed=seed).fit(train)
    scored = model.transform(assembled.where(~past)).withColumn("churn_probability", vector_to_array("probability")[1])
    return (rows.where(past).withColumn("churn_probability", F.lit(None).cast("double"))
            .unionByName(scored.select(*rows.columns, "churn_probability")))
