"""How the wording of sources differs: term counts by source, gathered as stripes, and divergences from them.

A stripe belongs to one term of a language: in how many documents it occurs, and how often in each source.
Tasks fold whole documents into stripes and send them out when they hold many. Spark merges stripes of
the same term. Each merged stripe then adds to the divergence of every two sources by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecomlens.functions.ranking import top_k
from ecomlens.llm import hashing
from ecomlens.llm.linking import save

LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
#: Probabilities are whole numbers of parts in so many.
PARTS_STEP, PARTS_STEPS = 1000, 3
HELD_COUNTS = 1 << 19
DENSE_CELLS = 1 << 20
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def term_column(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(text, term) for every run of letters (A-Z, a-z and whatever isn't ASCII), A-Z lowered."""
    letter = LETTERS[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    begins = letter.copy()
    begins[1:] &= ~letter[:-1] | fresh[1:-1]
    starts = np.flatnonzero(begins)
    kept = np.append(0, np.cumsum(letter))
    cuts = np.append(kept[starts], kept[-1]).astype(np.int64)
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                             [None, pa.py_buffer(cuts), pa.py_buffer(LOWER[data[letter]])])
    return np.searchsorted(offsets, starts, side="right") - 1, terms


def counted(rows: np.ndarray, terms: pa.Array, groups: pa.Table) -> pa.Table:
    """``lang, term, source, docs, times`` of a chunk: documents with the term and its occurrences."""
    coded = terms.dictionary_encode()
    size = max(1, len(coded.dictionary))
    keys, times = np.unique(rows * size + coded.indices.to_numpy(), return_counts=True)
    found = groups.take(pa.array(keys // size))
    return pa.table({"lang": found["lang"], "term": coded.dictionary.take(pa.array(keys % size)),
                     "source": found["source"], "docs": np.ones(len(keys), np.int64), "times": times.astype(np.int64)})


def folded(parts: list[pa.Table]) -> pa.Table:
    whole = pa.concat_tables(parts).group_by(["lang", "term", "source"], use_threads=False)
    return whole.aggregate([("docs", "sum"), ("times", "sum")]).rename_columns(["lang", "term", "source", "docs", "times"])


def as_stripes(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each (lang, term), with a list of its counts by source."""
    counts = counts.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    if not len(counts):
        return
    lang, term = (counts[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "term"))
    first = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | (term[1:] != term[:-1])))
    cuts = pa.array(np.append(first, len(counts)).astype(np.int32))
    by_source = pa.StructArray.from_arrays(
        [counts["source"].combine_chunks(), counts["docs"].combine_chunks(), counts["times"].combine_chunks()],
        ["source", "docs", "times"])
    keys = counts.select(["lang", "term"]).take(pa.array(first))
    yield from keys.append_column("stripe", pa.ListArray.from_arrays(cuts, by_source)).to_batches(max_chunksize=10_000)


def term_stripes(docs: DataFrame) -> DataFrame:
    """``lang, term, stripe``, the last as one ``source, docs, times`` for each source; a term may have many rows.

    A task holds at most about ``HELD_COUNTS`` counts before it folds them, and sends out what folding leaves if
    that is still more than half.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            groups = pa.table({"lang": batch["lang"], "source": batch["source"]})
            for first, data, offsets in hashing.chunks(batch["text"]):
                rows, terms = term_column(data, offsets)
                held.append(counted(rows, terms, groups.slice(first, len(offsets) - 1)))
                if sum(map(len, held)) > HELD_COUNTS:
                    held = [folded(held)]
                    if len(held[0]) > HELD_COUNTS // 2:
                        yield from as_stripes(held.pop())
        if held:
            yield from as_stripes(folded(held))

    return docs.mapInArrow(fold, "lang string, term binary, stripe array<struct<source: string, docs: long, times: long>>")


def merged_stripes(stripes: DataFrame) -> DataFrame:
    """``lang, term, docs, stripe``: one row for each term of a language, from one shuffle of the stripes."""
    counts = (stripes.repartition("lang", "term").select("lang", "term", F.inline("stripe"))
              .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("stripe")))


def probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)``, exact in 64 bits: a long division, three digits at a time."""
    parts, rest = np.zeros_like(counts), counts
    for _ in range(PARTS_STEPS):
        rest = rest * PARTS_STEP
        parts = parts * PARTS_STEP + rest // totals
        rest = rest % totals
    return parts + 1


def divergences(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From occurrences (terms by sources) and smoothed totals (sources, then the language): what these terms add.

    The first result has the sum of differences for every two sources, the second how far each term's share in
    a source lies above its share in the language, or 0.
    """
    whole = np.column_stack([counts, counts.sum(axis=1)])
    shares = probabilities(whole + SMOOTHING, totals[None, :])
    own, all_sources = shares[:, :-1], shares[:, -1:]
    pairs = np.stack([np.abs(own - own[:, i:i + 1]).sum(axis=0) for i in range(own.shape[1])])
    return pairs, np.where(counts > 0, np.maximum(own - all_sources, 0), 0)


def _scored(batches: Iterator[pa.RecordBatch], top_terms: int) -> Iterator[pa.RecordBatch]:
    """``lang, source, part, item, value`` of stripes that come with their language's sources and totals."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(langs.indices.to_numpy() == code)
            groups = batch["groups"][int(rows[0])].as_py()
            sources = [g["source"] for g in groups]
            number = {source: i for i, source in enumerate(sources)}
            terms = batch["vocabulary"][int(rows[0])].as_py()
            totals = np.array([g["total"] for g in groups], dtype=np.int64)
            totals = np.append(totals, totals.sum()) + SMOOTHING * terms
            pairs = np.zeros((len(sources), len(sources)), dtype=np.int64)
            out: list[tuple[str, str, str, int]] = []
            step = max(1, DENSE_CELLS // len(sources))
            for low in range(0, len(rows), step):
                part = batch.take(pa.array(rows[low:low + step]))
                stripes = part["stripe"]
                flat = stripes.flatten()
                counts = np.zeros((len(part), len(sources)), dtype=np.int64)
                owner = np.repeat(np.arange(len(part)), stripes.value_lengths().to_numpy())
                counts[owner, [number[s] for s in flat.field("source").to_pylist()]] = flat.field("times").to_numpy()
                more, above = divergences(counts, totals)
                pairs += more
                names = [t.decode() for t in part["term"].to_pylist()]
                for i, source in enumerate(sources):
                    column = above[:, i]
                    wanted = np.flatnonzero(column)
                    if len(wanted) > top_terms:
                        least = np.partition(column[wanted], -top_terms)[-top_terms]
                        wanted = wanted[column[wanted] >= least]
                    out += [(source, "term", names[j], int(column[j])) for j in wanted]
            out += [(a, "pair", b, int(pairs[i, j])) for i, a in enumerate(sources)
                    for j, b in enumerate(sources) if i != j]
            if out:
                columns = [pa.array(column) for column in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(out)), *columns],
                                                 ["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                       top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far the wording of each source is from others of its language.

    A language keeps the terms that at least ``least_documents`` of its documents have. Each source's
    share of a term is smoothed by 5 occurrences and counted in parts of 10**9, exactly. Part ``pair`` has, for
    every other source (``item``), the sum of differences over all kept terms. Part ``term`` has the up to
    ``top_terms`` terms whose share in the source exceeds that in the language most. Ranks start at 1 for each source
    and part: value descending, then item in order of its UTF-8 bytes.

    Null ``text``, ``lang`` and ``source`` count as ''. Repeated rows count each time. A source without terms, or a
    language that keeps none, still has its pairs. Other columns are not read. An empty table gives no rows. A text
    is held whole, so memory grows with the longest. So does a row with the number of sources of a language, of
    which the result has a row for every two.
    """
    hashing.small_batches(docs)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = save(merged_stripes(term_stripes(docs)).where(F.col("docs") >= least_documents).drop("docs"), "stripes")
    times = (kept.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("times").alias("times")))
    groups = docs.select("lang", "source").distinct().join(times, ["lang", "source"], "left")
    by_lang = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("times", F.lit(0)).alias("total")))).alias("groups"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    by_lang = save(by_lang.join(vocabulary, "lang", "left"), "sources")
    found = save(kept.join(by_lang.where("vocabulary > 0"), "lang").mapInArrow(
        lambda batches: _scored(batches, top_terms),
        "lang string, source string, part string, item string, value long"), "divergences")
    other = by_lang.select("lang", F.explode("groups.source").alias("item"), "groups")
    pairs = (other.select("lang", "item", F.explode("groups.source").alias("source")).where("item <> source")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    pairs = pairs.union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    order, by = [F.desc("value"), F.asc("item")], ["lang", "source", "part"]
    ranked = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return pairs.withColumn("rank", ranked).union(top_k(found.where("part = 'term'"), order, top_terms, by))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergences(spark.read.parquet(f"{folder}/documents.parquet"))
