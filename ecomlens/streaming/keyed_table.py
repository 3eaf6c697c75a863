"""Tables with one row per key that a stream keeps up to date, safe against a crash at any moment.

Rows are stored in hash buckets of their key. A batch never touches stored files. It writes the buckets that its keys fall
in anew, under its own number, and then a list of which version of each bucket is current. Only a complete
list counts, so a reader sees all of a batch or nothing. A batch that is run again starts from the list before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """A table in ``folder`` with one row for each value of ``keys``.

    ``combine`` turns any rows of some keys into one row each, with the same columns. It must give the same whatever
    the order of rows, in one go or step by step, and repeated rows must change nothing. Then neither does a batch that is run again.

    One stream with one checkpoint writes the table, as its batch numbers order the versions. ``buckets`` must stay the
    same. Replaced versions stay in the folder; remove them as old files when no reader needs them.
    """

    def __init__(self, folder: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame],
                 buckets: int = 64) -> None:
        self.folder, self.keys, self.combine, self.buckets = folder, list(keys), combine, buckets

    def _complete_lists(self, spark: SparkSession) -> list[int]:
        """Batches whose list of versions is complete."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/current")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(path):
            return []
        done = [entry.getPath() for entry in files.listStatus(path)
                if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS"))]
        return sorted(int(found.getName().split("=")[1]) for found in done)

    def _versions(self, spark: SparkSession) -> dict[int, int]:
        """Current version of each bucket."""
        complete = self._complete_lists(spark)
        if not complete:
            return {}
        rows = spark.read.schema("bucket int, version long").parquet(f"{self.folder}/current/batch={complete[-1]}")
        return {row["bucket"]: row["version"] for row in rows.collect()}

    def _stored(self, spark: SparkSession, versions: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.folder}/version={version}/bucket={bucket}" for bucket, version in sorted(versions.items())]
        return spark.read.parquet(*paths) if paths else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table after the last complete batch, or None before the first."""
        return self._stored(spark, self._versions(spark))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine the rows of a batch with those stored for their keys. A batch that is complete is left as it is."""
        spark = rows.sparkSession
        if batch_id in self._complete_lists(spark):
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows = self.combine(rows).persist()
        try:
            touched = [row["bucket"] for row in rows.select(bucket.alias("bucket")).distinct().collect()]
            versions = self._versions(spark)
            stored = self._stored(spark, {b: versions[b] for b in touched if b in versions})
            merged = rows if stored is None else self.combine(stored.unionByName(rows))
            # Each bucket is brought together, or every task would write a file for each.
            (merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.folder}/version={batch_id}"))
        finally:
            rows.unpersist()
        versions |= dict.fromkeys(touched, batch_id)
        (spark.createDataFrame(sorted(versions.items()), "bucket int, version long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/current/batch={batch_id}"))
