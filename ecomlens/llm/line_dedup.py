"""Fuzzy line deduplication: character shingles, MinHash bands, exact comparison, one line kept of each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ecomlens.llm import hashing, linking

SHINGLE_CHARS = 6
BANDS, BAND_ROWS = 14, 5
NEWLINE = 10


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, without its line break, and the number of lines of each text."""
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    return starts, ends, np.diff(np.searchsorted(breaks, offsets)) + 1


def filled_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, number, start, end) of the lines that hold more than white space."""
    starts, ends, counts = line_spans(data, offsets)
    texts = np.repeat(np.arange(len(counts)), counts)
    numbers = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    letters = np.concatenate([[0], np.cumsum(~hashing.SPACES[data])])
    filled = letters[ends] > letters[starts]
    return texts[filled], numbers[filled], starts[filled], ends[filled]


def line_shingles(data: np.ndarray, sums: np.ndarray, starts: np.ndarray,
                  ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``SHINGLE_CHARS`` characters, line by line, and how many each line has.

    A shorter line is one shingle as a whole.
    """
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    counts = np.maximum(last - first - SHINGLE_CHARS + 1, 1)
    before = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(first - before, counts)
    until = np.minimum(at + SHINGLE_CHARS, np.repeat(last, counts))
    return hashing.span_hashes(sums, letters[at], letters[until]), counts


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line``: a hash for each line that holds more than white space."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.chunks(batch["text"]):
                texts, numbers, starts, ends = filled_lines(data, offsets)
                keys = hashing.span_hashes(hashing.running_sum(data), starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row + texts)), pa.array(numbers.astype(np.int32)),
                     pa.array(keys.view(np.int64))], ["doc_id", "line_no", "line"])

    return docs.select("doc_id", "text").mapInArrow(number, "doc_id long, line_no int, line long")


def band_rows(docs: DataFrame) -> DataFrame:
    """``bucket, id``: lines that share a bucket are likely to be similar.

    Lines of a chunk that share a bucket are joined on the spot: the first one stands for them in the
    bucket, and each other one meets it in a bucket of their own. A very common bucket
    so sends one row for each chunk of texts.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in hashing.chunks(batch["text"]):
                _, _, starts, ends = filled_lines(data, offsets)
                if not len(starts):
                    continue
                sums = hashing.running_sum(data)
                keys, one = np.unique(hashing.span_hashes(sums, starts, ends).view(np.int64), return_index=True)
                order = np.sort(one)
                keys = hashing.span_hashes(sums, starts[order], ends[order]).view(np.int64)
                values, counts = line_shingles(data, sums, starts[order], ends[order])
                signature = hashing.min_hashes(values, np.cumsum(counts) - counts, BANDS * BAND_ROWS)
                buckets = hashing.band_hashes(signature, BANDS).ravel()
                ids = np.repeat(keys, BANDS)
                place = np.lexsort((ids, buckets))
                buckets, ids = buckets[place], ids[place]
                fresh = np.concatenate([[True], buckets[1:] != buckets[:-1]])
                pivots = ids[np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))][~fresh]
                others = ids[~fresh]
                own = hashing.mix(others.view(np.uint64) ^ hashing.mix(pivots.view(np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([buckets[fresh], own, own])),
                     pa.array(np.concatenate([ids[fresh], others, pivots]))], ["bucket", "id"])

    return docs.select("text").mapInArrow(sign, "bucket long, id long")


def _line_texts(docs: DataFrame, lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, items``: the bytes of the lines in ``ids``, each cut out of one document that has it."""
    places = (lines.join(ids, F.col("line") == F.col("id"), "left_semi").groupBy("line")
              .agg(F.min(F.struct("doc_id", "line_no")).alias("place")).select("line", "place.*")
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"]
            for row, data, offsets in hashing.chunks(batch["text"]):
                wanted = places.slice(row, len(offsets) - 1)
                owners = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
                starts, ends, counts = line_spans(data, offsets)
                flat = wanted.flatten()
                numbers, keys = flat.field("line_no").to_numpy(), flat.field("line").to_numpy()
                there = numbers < counts[owners]
                at, keys = ((np.cumsum(counts) - counts)[owners] + numbers)[there], keys[there]
                # Where several texts have the same doc_id, one of them has the line.
                right = hashing.span_hashes(hashing.running_sum(data), starts[at], ends[at]).view(np.int64) == keys
                texts = [data[a:b].tobytes() for a, b in zip(starts[at[right]], ends[at[right]], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[right]), pa.array(texts, pa.binary())], ["id", "items"])

    places = linking.save(places, "places")
    texts, _ = linking.parted(docs.select("doc_id", "text"), "doc_id", places.select(F.col("doc_id").alias("id")))
    found = texts.join(linking.spread(places), "doc_id").select("text", "places")
    return found.mapInArrow(cut, "id long, items binary")


def _shingle_sets(lines: pd.Series) -> list[np.ndarray]:
    """The distinct character shingles of each line."""
    data = np.frombuffer(b"".join(lines), dtype=np.uint8)
    ends = np.cumsum(lines.map(len).to_numpy())
    values, counts = line_shingles(data, hashing.running_sum(data), np.append(0, ends[:-1]), ends)
    cuts = np.cumsum(counts)[:-1]
    return [np.unique(part) for part in np.split(values, cuts)]


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, lines``: the numbers (from 0) of lines that repeat an earlier one, exactly or nearly.

    Two lines are linked if the Jaccard similarity of their character shingles is at least
    ``percent`` / 100. Of all lines that links connect, the first stays: smallest doc_id, then smallest
    number. Lines with nothing but white space are never removed. Texts with the same doc_id count as one: the
    same line number in all of them is kept or removed together.
    """
    hashing.small_batches(docs)
    lines = linking.save(line_keys(docs), "lines")
    bucket = Window.partitionBy("bucket")
    likely = (band_rows(docs).withColumn("a", F.min("id").over(bucket)).where("a <> id")
              .select("a", F.col("id").alias("b")))
    groups = linking.save(linking.components(likely).withColumnRenamed("component_id", "group_id"), "groups")
    texts = linking.save(_line_texts(docs, lines, linking.spread(groups).select("id")), "line_texts")
    found = linking.components(linking.links_within(groups, texts, percent, _shingle_sets))
    named = linking.spread(lines).join(found.withColumnRenamed("id", "line"), "line", "left").select(
        F.coalesce("component_id", "line").alias("line"), "doc_id", "line_no")
    first = (named.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("line", "first"))
    return (named.join(first, "line").where(F.struct("doc_id", "line_no") != F.col("first"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("lines")))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str, lines: np.ndarray) -> str:
        gone = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([text if lines is None or text is None else cut(text, lines)
                      for text, lines in zip(texts, removed, strict=True)], dtype=object)


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; ``removed_lines`` has their numbers, or null.

    Null and empty texts stay as they are. Other columns pass unchanged, but for an own ``removed_lines``.
    """
    removed = linking.save(repeated_lines(docs, percent).select(F.col("doc_id").alias("id"), "lines"), "repeats")
    changed, others = linking.parted(docs.drop("removed_lines"), "doc_id", removed)
    removed = linking.spread(removed).select(F.col("id").alias("_id"), F.col("lines").alias("_lines"))
    joined = changed.join(removed, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return (joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text"))
                              .otherwise(_without_lines("text", "_lines")))
            .withColumnRenamed("_lines", "removed_lines")
            .unionByName(others.withColumn("removed_lines", F.lit(None).cast("array<int>"))))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the lines removed as repeats, and length and digest of the text that is left."""
    docs = dedup_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
                       F.length("text").alias("kept_chars"), F.sha2("text", 256).alias("kept_sha256"))
