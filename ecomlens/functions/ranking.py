"""Top-k lists, overall and per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPLITS = 16


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] | None = None,
          rank_col: str = "rank", splits: int = DEFAULT_SPLITS) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k, overall or per group.

    ``order`` must break every tie so that ranks are deterministic. Overall
    lists use Spark's take-ordered plan (a partial top-k per partition).
    Per-group lists rank first within ``splits`` hash slices of each group, so
    a group holding a third of all rows is still ranked by many tasks, then
    rank the at most ``k * splits`` survivors of each group.
    """
    order = list(order)
    if not by:
        return (df.orderBy(*order).limit(k)
                .withColumn(rank_col, F.row_number().over(Window.orderBy(*order))))
    keys = list(by)
    slice_col = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(splits))
    sliced = df.withColumn("_slice", slice_col)
    first = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col(rank_col) <= k))
