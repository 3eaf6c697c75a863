"""Removal of byte passages that repeat earlier text, from merged runs of sorted suffixes.

Every passage of ``length`` bytes holds a sampled position: the start of the 32 bytes with the smallest
hash in it. Equal passages sample the same one, so only suffixes that start at sampled positions are
compared, about one in thirty-five. Neighbouring passages with the same sampled position form a stretch. A
stretch that occurs as a whole before needs no further look, nor does one whose 32 bytes occur nowhere
else. The suffixes of the rest are sorted in runs, exchanged front-coded by ranges and
merged with loser trees, which bring stretches with the same 32 bytes together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ecomlens.llm import hashing, linking

LENGTH = 100
GRAM = 32
POSITION_BITS = 24
SEGMENT_BYTES = 1 << 22
RANGE_ITEMS, MOST_RANGES = 4096, 4096


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """First and last start of neighbouring passages that sample the same position; that position; two hashes.

    The hashes are those of the sampled 32 bytes and of all bytes that the passages cover.
    """
    count = len(data) - length + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums = hashing.running_sum(data)
    grams = hashing.gram_hashes(sums, GRAM)
    places = np.uint64((1 << POSITION_BITS) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width, have = length - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    sampled = (least & places).astype(np.int64)
    inside = np.arange(length, length + count) <= np.repeat(offsets[1:], np.diff(offsets))[:count]
    change = np.ones(count + 1, dtype=bool)
    change[1:-1] = (sampled[1:] != sampled[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(change)
    first, last = cuts[:-1], cuts[1:] - 1
    whole = inside[first]
    first, last = first[whole], last[whole]
    at = sampled[first]
    return first, last, at, grams[at], hashing.span_hashes(sums, first, last + length)


def _segments(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, bytes before, bytes, offsets); a very long text comes in overlapping segments."""
    for row, data, offsets in hashing.chunks(texts):
        if len(data) <= SEGMENT_BYTES:
            yield row, 0, data, offsets
            continue
        for low in range(0, len(data), SEGMENT_BYTES):
            part = data[low:low + SEGMENT_BYTES + length - 1]
            yield row, low, part, np.array([0, len(part)])


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    """``gram, whole, doc_id, place``; ``place`` packs start, distance to the sampled position and passages.

    A stretch that repeats one of the same chunk has ``whole`` 0 and a ``gram`` of its own: it needs no other
    proof. A passage in a third of all texts so sends one row a chunk.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, before, data, offsets in _segments(batch["text"], length):
                first, last, at, grams, whole = stretches(data, offsets, length)
                texts = np.searchsorted(offsets, first, side="right") - 1
                docs_at = ids[row + texts]
                place = ((first - offsets[texts] + before) << 16) | ((at - first) << 8) | (last - first + 1)
                order = np.lexsort((place, docs_at, whole, grams))
                grams, whole, docs_at, place = grams[order], whole[order], docs_at[order], place[order]
                # A repeated row is the same document, not an earlier one.
                once = np.ones(len(order), dtype=bool)
                once[1:] = (whole[1:] != whole[:-1]) | (docs_at[1:] != docs_at[:-1]) | (place[1:] != place[:-1])
                grams, whole, docs_at, place, order = (c[once] for c in (grams, whole, docs_at, place, order))
                again = np.zeros(len(order), dtype=bool)
                again[1:] = (grams[1:] == grams[:-1]) & (whole[1:] == whole[:-1])
                whole[again] = 0
                grams[again] = hashing.mix(docs_at[again].view(np.uint64) ^ hashing.mix(place[again].view(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs_at),
                     pa.array(place)], ["gram", "whole", "doc_id", "place"])

    return docs.mapInArrow(sample, "gram long, whole long, doc_id long, place long")


def _pieces(wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each open stretch: ``before`` and ``suffix`` are what stands left and right of the sample."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.as_bytes(batch["text"])
            places = batch["places"]
            rows = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            packed = places.flatten().to_numpy()
            starts = offsets[rows] + (packed >> 16)
            middle, ends = starts + ((packed >> 8) & 255), starts + (packed & 255) + length - 1
            whole = memoryview(data)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), pa.array(packed >> 16),
                 pa.array([bytes(whole[a:b]) for a, b in zip(starts, middle, strict=True)], pa.binary()),
                 pa.array([bytes(whole[a:b]) for a, b in zip(middle, ends, strict=True)], pa.binary())],
                ["doc_id", "start", "before", "suffix"])

    return wanted.mapInArrow(cut, "doc_id long, start long, before binary, suffix binary")


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    most = min(len(left), len(right))
    if left[known:most] == right[known:most]:
        return most
    step = 16
    while left[known:known + step] == right[known:known + step]:
        known += step
    while left[known] == right[known]:
        known += 1
    return known


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Of each sorted suffix, how much it shares with the one before, and the rest."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:])]
    return shared, [s[n:] for s, n in zip(suffixes, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs: (run, place in it, prefix shared with the suffix before, suffix), in order.

    A loser tree holds for each run how much its head shares with the last winner. Of two
    heads, the one that shares more is smaller; only heads that share equally much are compared,
    from that byte on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    heads: list[bytes | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (width - len(runs))
    shared, place, losers = [0] * width, [0] * width, [0] * width

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        known = common_prefix(heads[a], heads[b], shared[a])
        first = heads[a][known:known + 1] <= heads[b][known:known + 1]
        shared[b if first else a] = known
        return first

    winners = list(range(width))
    while len(winners) > 1:
        half = len(winners) // 2
        up = []
        for i in range(half):
            a, b = winners[2 * i], winners[2 * i + 1]
            won = beats(a, b)
            losers[half + i] = b if won else a
            up.append(a if won else b)
        winners = up
    best = winners[0]
    while heads[best] is not None:
        yield best, place[best], shared[best], heads[best]
        place[best] += 1
        lengths, rests = runs[best]
        if place[best] < len(rests):
            shared[best] = lengths[place[best]]
            heads[best] = heads[best][:shared[best]] + rests[place[best]]
        else:
            heads[best] = None
        node = (best + width) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _sorted_runs(pieces: DataFrame, splits: list[bytes]) -> DataFrame:
    """Sort each batch of suffixes and cut it into front-coded runs, one for each range."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array(splits, dtype=object)
        for batch in batches:
            suffixes = batch["suffix"].to_pylist()
            order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
            ordered = [suffixes[i] for i in order]
            ranges = np.searchsorted(bounds, np.array([s[:GRAM] for s in ordered], dtype=object), side="right")
            cuts = np.flatnonzero(np.diff(ranges, prepend=-1)).tolist() + [len(ordered)]
            sorted_rows = batch.take(pa.array(order, pa.int64()))
            for low, high in zip(cuts, cuts[1:]):
                shared, rests = front_coded(ordered[low:high])
                part = sorted_rows.slice(low, high - low)
                columns = [pa.array(shared, pa.int32()), pa.array(rests, pa.binary()), part["before"], part["doc_id"],
                           part["start"]]
                offsets = pa.array([0, high - low], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ranges[low])], pa.int32())]
                    + [pa.ListArray.from_arrays(offsets, pa.concat_arrays([c])) for c in columns],
                    ["range", "shared", "rests", "before", "doc_ids", "starts"])

    return pieces.mapInArrow(sort, "range int, shared array<int>, rests array<binary>, before array<binary>, "
                                   "doc_ids array<long>, starts array<long>")


def _later_passages(texts: list[bytes], sampled: list[int], docs: np.ndarray, starts: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, start) of every passage of these stretches that also starts earlier among them."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    rows = np.repeat(np.arange(len(texts)), counts)
    inner = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[rows] + inner
    keys = hashing.span_hashes(hashing.running_sum(data), at, at + length)
    doc, start = docs[rows], starts[rows] + inner
    order = np.lexsort((start, doc, keys))
    again = np.zeros(len(order), dtype=bool)
    keys, doc, start = keys[order], doc[order], start[order]
    again[1:] = (keys[1:] == keys[:-1]) & ((doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))
    return doc[again], start[again]


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """Merge the runs of each range; passages that repeat earlier ones, as ``doc_id, start, size``."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        befores, docs, starts = list(rows["before"]), list(rows["doc_ids"]), list(rows["starts"])
        found, group = [], []

        def close() -> None:
            if len(group) > 1:
                found.append(_later_passages(
                    [befores[r][i] + s for r, i, s in group], [len(befores[r][i]) for r, i, _ in group],
                    np.array([docs[r][i] for r, i, _ in group]), np.array([starts[r][i] for r, i, _ in group]), length))
            group.clear()

        for run, i, shared, suffix in merge_runs([(list(a), list(b)) for a, b in zip(rows["shared"], rows["rests"])]):
            if shared < GRAM:
                close()
            group.append((run, i, suffix))
        close()
        doc = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
        start = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)
        return pd.DataFrame({"doc_id": doc, "start": start, "size": np.full(len(doc), length)})

    return runs.groupBy("range").applyInPandas(merge, "doc_id long, start long, size long")


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, places``: stretches (start << 16 | size) of bytes that repeat earlier text.

    A byte repeats if a string of ``length`` bytes that covers it also starts earlier: in a document with a
    smaller id, or further left in the same one. Stretches may overlap.
    """
    hashing.small_batches(docs)
    texts = docs.select("doc_id", "text")
    same = Window.partitionBy("gram", "whole")
    gram = Window.partitionBy("gram")
    here = F.struct("doc_id", "place")
    rows = (_stretch_rows(texts, length)
            .withColumn("again", (F.col("whole") == 0) | (F.min(here).over(same) != here))
            .withColumn("open", F.min("whole").over(gram) != F.max("whole").over(gram))
            .where("again or open").select("doc_id", "place", "again"))
    rows = linking.save(rows, "stretches")
    passages = F.col("place").bitwiseAND(255)
    sure = rows.where("again").select("doc_id", F.shiftright("place", 16).alias("start"),
                                      (passages + length - 1).alias("size"))
    wanted = rows.where("not again").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    pieces = linking.save(_pieces(texts.join(wanted, "doc_id"), length), "pieces")
    ranges = min(MOST_RANGES, 1 + pieces.count() // RANGE_ITEMS)
    sample = (pieces.select(F.substring("suffix", 1, GRAM).alias("gram"), F.xxhash64("doc_id", "start").alias("turn"))
              .orderBy("turn").limit(16 * ranges).collect())
    ordered = sorted(bytes(row["gram"]) for row in sample)
    splits = sorted(set(ordered[16::16]))
    found = sure.union(_merged(_sorted_runs(pieces, splits), length))
    return (found.groupBy("doc_id")
            .agg(F.collect_list(F.shiftleft("start", 16).bitwiseOR(F.col("size"))).alias("places")))


def _kept(data: bytes, places: np.ndarray | None) -> tuple[bytes, int]:
    """What is left of a text, and the number of maximal removed stretches."""
    if places is None or not len(places):
        return data, 0
    places = np.sort(places)
    starts, ends = places >> 16, (places >> 16) + (places & 0xFFFF)
    reach = np.maximum.accumulate(ends)
    fresh = np.concatenate([[True], starts[1:] > reach[:-1]])
    begins, stops = starts[fresh], np.append(reach[:-1][fresh[1:]], reach[-1])
    edges = [0, *np.stack([begins, stops], axis=1).ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), len(begins)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes, n_removed, n_spans, kept``: each text, as bytes, without what repeats earlier text.

    Null counts as an empty text. Texts shorter than ``length`` bytes stay whole. ``n_spans`` is the number of
    separate stretches removed. A cut can fall inside a character; ``readable`` turns ``kept`` into
    text. Other columns pass unchanged, but for own ones of these names. Repeated rows, with equal ``doc_id`` and
    text, are one document: all lose what it repeats of earlier text, and nothing to each other.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*added)
    places = repeated_passages(docs, length).select(F.col("doc_id").alias("_id"), F.col("places").alias("_places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.as_bytes(batch["text"])
            found = batch["_places"]
            out = [_kept(data[a:b].tobytes(), found[i].values.to_numpy() if found[i].is_valid else None)
                   for i, (a, b) in enumerate(zip(offsets, offsets[1:]))]
            sizes = np.diff(offsets)
            left = np.array([len(kept) for kept, _ in out], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes), pa.array(sizes - left), pa.array([n for _, n in out], pa.int64()),
                 pa.array([kept for kept, _ in out], pa.binary())], [*batch.schema.names[:-1], *added])

    kinds = [LongType(), LongType(), LongType(), BinaryType()]
    schema = StructType([*docs.schema.fields, *map(StructField, added, kinds)])
    return docs.join(places, F.col("doc_id") == F.col("_id"), "left").drop("_id").mapInArrow(cut, schema)


@F.pandas_udf(StringType())
def readable(kept: pd.Series) -> pd.Series:
    """Bytes as text, without characters that a cut went through."""
    return kept.map(lambda data: data.decode(errors="ignore"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to earlier text, and a digest of the bytes it keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                 F.sha2("kept", 256).alias("kept_sha256"))
