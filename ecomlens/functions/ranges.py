"""Distinct counts over arbitrary ranges of time, without meeting each range with each event.

An occurrence is new in a range if the same thing last occurred before the range began. So the distinct things in a range
are its occurrences whose previous one lies before the range. Time is cut into blocks of 1, 8, 64, ... seconds. Each
range is a few whole blocks, and each occurrence lies in one block of every size. Range and occurrences meet on equal
blocks, where one ordered pass counts those with an early enough previous time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 3
#: The largest blocks last 2**18 seconds, about three days.
SIZES = 7


def _numbers(start: Column, end: Column) -> Column:
    """All whole numbers from ``start`` to before ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _sized(blocks: Column, size: int) -> Column:
    return F.transform(blocks, lambda block: F.struct(F.lit(size).alias("size"), block.alias("block")))


def covering_blocks(low: Column, high: Column) -> Column:
    """``size, block`` of the fewest blocks that make up the seconds from ``low`` to ``high``, both included."""
    def rounded(size: int) -> tuple[Column, Column]:
        return (F.shiftright(low + ((1 << BITS * size) - 1), BITS * size), F.shiftright(high + 1, BITS * size))

    parts = []
    for size in range(SIZES):
        start, end = rounded(size)
        left, right = end, end
        if size + 1 < SIZES:
            larger_start, larger_end = rounded(size + 1)
            inside = larger_start < larger_end
            left = F.when(inside, larger_start * (1 << BITS)).otherwise(end)
            right = F.when(inside, larger_end * (1 << BITS)).otherwise(end)
        parts.append(_sized(F.concat(_numbers(start, left), _numbers(right, end)), size))
    return F.concat(*parts)


def distinct_in_ranges(occurrences: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """``key, id, distinct``: how many different things occur in each range; ranges without any are left out.

    ``occurrences`` has ``key``, ``at`` and ``previous``: when the same thing last occurred for the same key, or null.
    ``ranges`` has ``key``, ``id``, ``low`` and ``high``, both ends included. All times are whole seconds.
    """
    spans = ranges.groupBy(key).agg(F.min("low").alias("_low"), F.max("high").alias("_high"))
    sizes = F.array(*[F.struct(F.lit(size).alias("size"), F.shiftright("at", BITS * size).alias("block"))
                      for size in range(SIZES)])
    met = (occurrences.join(spans, key).where(F.col("at").between(F.col("_low"), F.col("_high")))
           .select(key, F.col("previous").alias("time"), F.lit(None).cast("long").alias("id"), F.inline(sizes)))
    asked = ranges.select(key, F.col("low").alias("time"), "id", F.inline(covering_blocks(F.col("low"), F.col("high"))))
    # Without a previous time comes first; a range stands before occurrences whose previous one is at its start.
    earlier = (Window.partitionBy(key, "size", "block").orderBy(F.asc_nulls_first("time"), F.asc_nulls_last("id"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = met.unionByName(asked).select(key, "id", F.count_if(F.col("id").isNull()).over(earlier).alias("new"))
    return counted.where("id is not null").groupBy(key, "id").agg(F.sum("new").alias("distinct"))
