"""Typed intermediate tables: write once, read back with the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the reloaded table.

    The reload uses the written schema, so types survive exactly; reruns
    replace the folder. Cutting the lineage here means later stages, and any
    recomputation after a lost executor, start from the saved files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
