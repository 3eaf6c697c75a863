"""Dense numbers for distinct values, without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table

# monotonically_increasing_id keeps the row's place in its partition in the lower 33 bits.
_PLACE_BITS = 33


def sorted_ranks(values: DataFrame, column: str, name: str) -> DataFrame:
    """``column`` and its 0-based rank ``name`` among the sorted distinct values; null has none.

    The sort runs over all tasks. Its result is saved, so that one count per
    partition is all that has to be added up to turn places into ranks.
    """
    spark = values.sparkSession
    ordered = values.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    table = checkpoint_table(ordered.withColumn("_place", F.monotonically_increasing_id()), run_folder(spark, "ranks"))
    part = F.shiftright("_place", _PLACE_BITS).alias("_part")
    before, starts = 0, []
    for row in table.groupBy(part).count().orderBy("_part").collect():
        starts.append((row["_part"], before))
        before += row["count"]
    offsets = spark.createDataFrame(starts, "_part long, _before long")
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return (table.select("*", part).join(F.broadcast(offsets), "_part")
            .select(column, (place + F.col("_before")).cast("int").alias(name)))


def ranks_among(values: DataFrame, column: str, known: str, name: str) -> DataFrame:
    """``column`` and how many smaller distinct values occur in rows where ``known`` holds; null has none.

    So known values get their 0-based rank among each other, and others the place where they would stand. As in
    ``sorted_ranks``, the sort runs over all tasks and only one count per partition is added up.
    """
    spark = values.sparkSession
    ordered = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.bool_or(known).alias("_known")).orderBy(column)
    place = F.monotonically_increasing_id()
    table = checkpoint_table(ordered.select("*", place.alias("_place"), F.shiftright(place, _PLACE_BITS).alias("_part")),
                             run_folder(spark, "ranks"))
    before, starts = 0, []
    for part, count in table.groupBy("_part").agg(F.count_if("_known")).orderBy("_part").collect():
        starts.append((part, before))
        before += count
    offsets = spark.createDataFrame(starts, "_part long, _before long")
    smaller = F.count_if("_known").over(Window.partitionBy("_part").orderBy("_place")
                                        .rowsBetween(Window.unboundedPreceding, -1))
    return (table.select("*", smaller.alias("_smaller")).join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_smaller") + F.col("_before")).cast("int").alias(name)))
