"""Shared steps of the vector operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared, components as doubles.

    Null and zero vectors, those with null or non-finite components and those of another length than most take
    no part.
    """
    def broken(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    whole = (table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
             .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
             .where(~F.exists("embedding", broken) & F.exists("embedding", lambda x: x != 0)))
    length = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").head()
    return whole.where(F.size("embedding") == (length["length"] if length else 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps tiny and huge values exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
