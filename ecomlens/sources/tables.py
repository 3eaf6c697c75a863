"""Batch scans of the shop's exports with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ecomlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the shop's tables stored as ``{folder}/{name}.parquet``."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_clickstream(spark: SparkSession, paths: str | Sequence[str],
                     columns: Sequence[str] | None = None, fmt: str | None = None) -> DataFrame:
    """Scan one or more monthly clickstream exports with the declared schema.

    Several paths are read as one union. CSV exports are headered; Parquet
    exports are read as they are. ``columns`` keeps only those columns, so
    the scan prunes the rest.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    fmt = fmt or ("csv" if all(p.endswith(".csv") for p in paths) else "parquet")
    reader = spark.read.schema(schemas.CLICKSTREAM)
    if fmt == "csv":
        df = reader.option("header", True).option("mode", "PERMISSIVE").csv(paths)
    else:
        df = reader.parquet(*paths)
    return df.select(*columns) if columns else df
