"""Nearest neighbours from a forest of hash-prefix trees.

A tree gives every vector a long string of symbols. The first names the axis, with its sign, that the randomly
rotated vector is closest to; each further one tells on which side of a random plane it lies. Near vectors tend to
share long prefixes. A tree is stored as sorted arrays of these strings, one for each first symbol, cut into slices
if many vectors share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecomlens.llm import linking
from ecomlens.llm.vectors import matrix, unit_rows, usable_vectors

TREES = 8
SIDES = 24
SUBTREES = 12
ENOUGH, ENOUGH_SHARE = 4096, 1 / 3
SLICE_ROWS = 1024


def _directions(size: int, tree: int) -> tuple[np.ndarray, np.ndarray]:
    """The axes of the first symbol, and one direction for each further symbol."""
    random = np.random.default_rng([size, tree])
    return np.linalg.qr(random.normal(size=(size, size)))[0], random.normal(size=(size, SIDES))


def _strings(table: DataFrame, searched: float) -> DataFrame:
    """One row for each vector and tree: its string (``symbols``) and, for queries, the best first symbols.

    These are a share of ``searched`` of all first symbols, but at least ``SUBTREES``.
    """
    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                rows = batch.iloc[low:low + 1024]
                units = unit_rows(matrix(rows["embedding"]))
                subtrees = max(SUBTREES, int(np.ceil(2 * units.shape[1] * searched)))
                for tree in range(TREES):
                    axes, planes = _directions(units.shape[1], tree)
                    along = units @ axes
                    best = np.argsort(-np.concatenate([along, -along], axis=1), axis=1)[:, :subtrees].astype(np.int32)
                    symbols = np.concatenate([best[:, :1], units @ planes > 0], axis=1).astype(np.int32)
                    yield pd.DataFrame({"vec_id": rows["vec_id"].to_numpy(), "embedding": list(rows["embedding"]),
                                        "tree": tree, "symbols": list(symbols), "best": list(best)})

    return table.mapInPandas(hash_rows, "vec_id long, embedding array<double>, tree int, symbols array<int>, "
                                        "best array<int>")


def prefix_matches(strings: np.ndarray, query: np.ndarray, enough: int) -> slice:
    """The rows of a sorted array that share the longest prefix with ``query`` that ``enough`` rows share.

    Descends symbol by symbol, then ascends until there are enough; the first level is the whole array.
    """
    found, levels = slice(0, len(strings)), []
    for level in range(strings.shape[1]):
        levels.append(found)
        column = strings[found, level]
        found = slice(found.start + int(np.searchsorted(column, query[level], "left")),
                      found.start + int(np.searchsorted(column, query[level], "right")))
    levels.append(found)
    return next((s for s in reversed(levels) if s.stop - s.start >= enough), levels[0])


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 10, enough: int = ENOUGH) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, by Euclidean distance.

    Ranks count from 1, nearest first, ties to the smaller vec_id; the query itself is left out. A table with
    fewer other vectors gives them all. Null and zero vectors and those with null or non-finite
    components take no part, neither as query nor as neighbour.

    A query descends into the most likely first symbols of each tree: ``SUBTREES``, or more if these hold fewer than
    about ``enough`` vectors. There it ascends from its longest match until ``enough`` vectors of the subtree, and
    ``ENOUGH_SHARE`` of them, share the prefix; with a fixed number alone, ever more neighbours would be missed as
    the table grows. In a table of up to ``enough`` vectors it so meets all, and the result is exact.
    """
    vectors = linking.save(usable_vectors(table.select("vec_id", "embedding")), "vectors")
    rows = linking.save(_strings(vectors, min(1.0, enough / max(1, vectors.count()))), "strings")
    rows = rows.withColumn("subtree", F.col("symbols")[0])
    sizes = (rows.groupBy("tree", "subtree").agg(F.count("*").alias("size"))
             .withColumn("slices", F.ceil(F.col("size") / SLICE_ROWS).cast("int")))
    columns = ["tree", "subtree", "slice", "size", "asks", "vec_id", "symbols", "embedding"]
    stored = (rows.join(F.broadcast(sizes), ["tree", "subtree"])
              .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
              .withColumn("asks", F.lit(False)).select(columns))
    asked = (rows.where(is_query).withColumn("subtree", F.explode("best")).join(F.broadcast(sizes), ["tree", "subtree"])
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumn("asks", F.lit(True)).select(columns))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        queries, here = group[asks], group[~asks]
        found = []
        if len(queries) and len(here):
            strings = np.stack(here["symbols"].to_numpy())[:, 1:]
            order = np.lexsort(strings.T[::-1])
            share = int(np.ceil(len(here) * max(enough / group["size"].iat[0], ENOUGH_SHARE)))
            strings, ids, points = strings[order], here["vec_id"].to_numpy()[order], matrix(here["embedding"])[order]
            for query, symbols, vector in zip(queries["vec_id"], queries["symbols"], queries["embedding"], strict=True):
                part = prefix_matches(strings, symbols[1:], share)
                distance = np.sqrt(((points[part] - np.asarray(vector, dtype=np.float64)) ** 2).sum(axis=1))
                others = ids[part]
                best = np.lexsort((others, distance))[:k + 1]
                best = best[others[best] != query][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": others[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = (stored.union(asked).groupBy("tree", "subtree", "slice")
            .applyInPandas(search, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
