"""Packing of tokenized documents into sequences of fixed size, by patterns fitted to their lengths."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ecomlens.llm import hashing, linking

SEQUENCE_TOKENS = 1024
END_ID = 2
LEAST_SLICES, MOST_SLICES, SLICE_PIECES = 16, 1024, 1_000_000
LEAST_REPEATS = 10
#: The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNUSUAL = re.compile("[^\x00-\x7f\xa0-ɏ‐-…]")


@lru_cache(maxsize=2)
def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids under the byte-level BPE tokenizer file ``path``.

    Texts of common Latin characters go through ``tiktoken`` with the same vocabulary, which gives the same
    ids in a third of the time; others, and those that hold special tokens, through ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = [token["content"] for token in content["added_tokens"]]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): number for token, number in content["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("fast", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @lru_cache(maxsize=1)
    def tokenizer() -> Tokenizer:
        return Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        if UNUSUAL.search(text) or any(token in text for token in special):
            return np.array(tokenizer().encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return fast.encode_to_numpy(text, disallowed_special=())

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each text as token ids, with ``end_id`` after the last.

    A document with more than ``size`` tokens is cut into pieces of that size; the first takes what is
    over. ``start`` counts the tokens before the piece and ``ids`` holds little-endian unsigned 32-bit
    numbers. Null counts as an empty text, which is one piece of one token.
    """
    hashing.small_batches(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer_path)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                rows, pieces, starts, lengths, blobs = [], [], [], [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = np.append(encoder(text or ""), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        blobs.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(blobs, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Every choice of two or three lengths that occur and fill ``size`` exactly, one a row; two end with a 0."""
    lengths = np.flatnonzero(counts[:size])
    lengths = np.concatenate([[0], lengths[lengths > 0]])
    first, second = (side.ravel() for side in np.meshgrid(lengths, lengths, indexing="ij"))
    last = size - first - second
    kept = (first <= second) & (second <= last) & (second > 0)
    kept[kept] = counts[last[kept]] > 0
    return np.stack([last, second, first], axis=1)[kept]


def fit_patterns(counts: np.ndarray, size: int, rounds: int = 100) -> list[tuple[tuple[int, ...], int]]:
    """Full patterns of two or three lengths, and how often to repeat each, by non-negative least squares.

    ``counts[n]`` is the number of pieces of length n. Patterns of two lengths are fitted first, those of three to what
    they leave. Multiplicative steps keep the repeat counts non-negative while the squared distance to the counts
    falls. They are then rounded down. Patterns of three that repeat less than ``LEAST_REPEATS`` times count as 0, as
    rounding would spoil them and take short pieces that fill gaps better.
    """
    left, chosen = counts.copy(), []
    left[[0, size]] = 0
    patterns = full_patterns(left, size)
    for members, least in ((patterns[patterns[:, 2] == 0], 1), (patterns[patterns[:, 2] > 0], LEAST_REPEATS)):
        target, repeats = left.astype(float), np.ones(len(members))
        for _ in range(rounds):
            fitted = np.bincount(members.ravel(), weights=np.repeat(repeats, 3), minlength=size + 1)
            fitted[0] = 0
            repeats *= target[members].sum(axis=1) / np.maximum(fitted[members].sum(axis=1), 1e-12)
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats >= least)]:
            lengths, uses = np.unique(members[i][members[i] > 0], return_counts=True)
            times = min(int(repeats[i]), int((left[lengths] // uses).min()))
            if times > 0:
                left[lengths] -= times * uses
                chosen.append((tuple(np.repeat(lengths, uses)[::-1].tolist()), times))
    return chosen


def best_fit_patterns(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what is left: the longest piece first, then each time the longest that still fits."""
    left, chosen = counts.copy(), []
    while (lengths := np.flatnonzero(left)).size:
        used: dict[int, int] = {}
        room, pattern = size, []
        while (fitting := lengths[lengths <= room]).size:
            free = [n for n in fitting[::-1][:len(used) + 1].tolist() if left[n] > used.get(n, 0)]
            if not free:
                break
            used[free[0]] = used.get(free[0], 0) + 1
            pattern.append(free[0])
            room -= free[0]
        times = min(int(left[n]) // uses for n, uses in used.items())
        for n, uses in used.items():
            left[n] -= times * uses
        chosen.append((tuple(pattern), times))
    return chosen


def packing_plan(counts: np.ndarray, size: int) -> pd.DataFrame:
    """Where the pieces of each length go: those ranked ``low`` to ``high`` start at ``offset`` of one sequence each.

    Full sequences follow fitted patterns; best fit packs the pieces that these leave.
    """
    chosen = [((size,), int(counts[size]))] if counts[size] else []
    left = counts.copy()
    left[size] = 0
    fitted = fit_patterns(left, size)
    for pattern, times in fitted:
        np.subtract.at(left, list(pattern), times)
    chosen += fitted + best_fit_patterns(left, size)
    taken, sequence, rows = np.zeros(size + 1, dtype=np.int64), 0, []
    for pattern, times in chosen:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "low", "high", "first_sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that each goes to (``sequence_id``) and its place there (``offset``).

    ``pieces`` has ``doc_id``, ``piece``, ``length`` (1 to ``size``) and any other columns, whatever their names; own
    ``sequence_id`` and ``offset`` are replaced. Every row gets a place of its own, repeated ones too, and an empty
    table stays empty. Only the counts of the lengths reach the driver; the plan made from them grows with the number
    of different patterns, not of pieces. Pieces are numbered within their length in slices, so that a frequent length
    is spread over many tasks, and without their other columns, which only meet their places at the end.
    """
    pieces = pieces.drop("sequence_id", "offset")
    kept = linking.save(pieces.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "pieces")
    spark = pieces.sparkSession
    slices = min(MOST_SLICES, LEAST_SLICES + kept.count() // SLICE_PIECES)
    slim = kept.select("number", "row.doc_id", "row.piece", "row.length",
                       F.pmod(F.xxhash64("number"), F.lit(slices)).alias("slice"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slim.groupBy("length", "slice").agg(F.count("*").alias("count"))
    sizes = linking.save(sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "sizes")
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("total")).collect():
        counts[row["length"]] = row["total"]
    plan = spark.createDataFrame(packing_plan(counts, size), "length long, low long, high long, first_sequence long, offset long")
    by_length = plan.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("low", "high", "first_sequence", "offset"))).alias("plan"))
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "number")) - 1
    ranked = (slim.withColumn("rank", rank)
              .join(F.broadcast(sizes.drop("count")), ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("before"))
              .join(F.broadcast(by_length), "length"))
    place = F.filter("plan", lambda p: (p["low"] <= F.col("rank")) & (F.col("rank") < p["high"]))[0]
    places = ranked.withColumn("place", place).select(
        "number", (F.col("place.first_sequence") + F.col("rank") - F.col("place.low")).alias("sequence_id"), "place.offset")
    return kept.join(places.hint("shuffle_hash"), "number").select("row.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 1024 tokens; the ids themselves are returned as a checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
