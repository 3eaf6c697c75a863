"""Vectorised hashing of words and byte strings inside Arrow batches.

A batch of texts is cut into chunks of about 256 kB, so that memory stays
bounded whatever the batch holds. Within a chunk every byte string is hashed
from one running sum: with ``S[i] = sum(T[b_j] * P**j for j < i)`` modulo 2**64,
the string from ``s`` to ``e`` hashes to ``(S[e] - S[s]) * P**-s``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 1000
CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 4096
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20190)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWERED = BYTE_VALUES.copy()
LOWERED[65:91] = BYTE_VALUES[97:123]
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def small_batches(docs: DataFrame) -> None:
    """Let the session of ``docs`` hand texts to Python workers in batches of at most ``BATCH_ROWS`` rows.

    Texts are long rows: at the usual batch size a few tasks would fill an executor.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        docs.sparkSession.conf.set(setting, BATCH_ROWS)


def _power_table(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for ``i < size``, grown by doubling and kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.ones(1, dtype=np.uint64)
        while len(table) < size:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string column and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), at


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows holding about ``CHUNK_BYTES`` each."""
    data, at = as_bytes(texts)
    first, rows = 0, len(at) - 1
    while first < rows:
        last = int(np.searchsorted(at, at[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, rows)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last
    pa.default_memory_pool().release_unused()


def running_sum(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte string ``starts[i]:ends[i]``; equal strings get equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on."""
    count = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:count]) * _power_table(_INVERSE, len(sums))[:count])


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES,
                values: np.ndarray = LOWERED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ``breaks`` bytes), and how many each row has.

    A-Z count as a-z, unless ``values`` tells them apart.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    word = ~breaks[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | fresh[1:-1]
    stops[:-1] &= ~word[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return span_hashes(running_sum(data, values), starts, ends), np.diff(np.searchsorted(starts, offsets))


def _fold(parts: list[np.ndarray]) -> np.ndarray:
    total = np.zeros_like(parts[0])
    for part in parts:
        total = mix(total * np.uint64(_BASE) + part)
    return total


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words within a row.

    A row with fewer words gives its whole sequence as one; a row without words gives nothing.
    """
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(words) < size:
        rows, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    else:
        reach = len(words) - size + 1
        whole = owner[:reach] == owner[size - 1:]
        rows = owner[:reach][whole]
        values = _fold([words[i:i + reach] for i in range(size)])[whole]
    for have in range(1, size):
        short = np.flatnonzero(counts == have)
        if len(short):
            first = ends[short] - have
            rows = np.concatenate([rows, short])
            values = np.concatenate([values, _fold([words[first + i] for i in range(have)])])
    return rows, values


def distinct_per_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (row, value) pairs; values keep their upper 52 bits, as positive numbers."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (values >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)


def min_hashes(values: np.ndarray, starts: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """``count`` MinHash values for each set ``values[starts[i]:starts[i + 1]]``; no set is empty."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, count, dtype=np.uint32)
    low = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    out = np.empty((len(starts), count), dtype=np.uint32)
    room = np.empty_like(low)
    for i in range(count):
        np.multiply(low, factors[i], out=room)
        np.add(room, shifts[i], out=room)
        out[:, i] = np.minimum.reduceat(room, starts)
    return out


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash for each band of consecutive MinHash values, different between bands."""
    rows = signature.shape[1] // bands
    parts = signature[:, :bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    total = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(rows):
        total = mix(total * np.uint64(_BASE) + parts[:, :, i])
    return total.view(np.int64)
