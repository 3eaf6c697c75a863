"""Near-duplicate vectors: spherical k-means cells, and blocked cosine products within each cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.llm import linking
from ecomlens.llm.vectors import matrix, unit_rows, usable_vectors

CELL_VECTORS, MOST_CELLS = 512, 16384
SAMPLE_PER_CELL = 16
MISSED, TRIED_PAIRS, TRIED_VECTORS = 0.001, 8192, 2048
BLOCK_ROWS = 2048


def spherical_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; an empty cell takes a random vector."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(sample[i:i + 4096] @ centres.T, axis=1)
                                  for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lost = np.linalg.norm(sums, axis=1) < 1e-9
        sums[lost] = sample[random.integers(0, len(sample), lost.sum())]
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def cells_to_share(sample: np.ndarray, centres: np.ndarray, least_cosine: float, seed: int = 7) -> int:
    """In how many of its nearest cells a vector must be for all but ``MISSED`` of the links to share one.

    Tried on pairs at exactly ``least_cosine``, the hardest to find: sampled vectors, each turned towards another
    one. The centres must not be fitted on these vectors, as they would lie too near to them.
    """
    random = np.random.default_rng(seed)
    needed = []
    for _ in range(0, TRIED_PAIRS, 512):
        one, other = sample[random.integers(0, len(sample), (2, 512))]
        other = other + 1e-6 * random.normal(size=other.shape)
        aside = unit_rows(other - (other * one).sum(axis=1, keepdims=True) * one)
        turned = least_cosine * one + np.sqrt(max(0.0, 1 - least_cosine ** 2)) * aside
        ranks = [np.argsort(np.argsort(-(units @ centres.T), axis=1), axis=1) for units in (one, turned)]
        needed.append(np.maximum(*ranks).min(axis=1) + 1)
    return int(np.quantile(np.concatenate(needed), 1 - MISSED, method="higher"))


def _placed(classes: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """``id, copies, unit, cells``: the ``probes`` nearest cells of every vector."""
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                rows = batch.iloc[low:low + 1024]
                units = unit_rows(matrix(rows["embedding"]))
                near = units @ shared.value.T
                cells = np.sort(np.argpartition(-near, probes - 1, axis=1)[:, :probes], axis=1).astype(np.int32)
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(),
                                    "unit": list(units), "cells": list(cells)})

    return classes.mapInPandas(place, "id long, copies long, unit array<double>, cells array<int>")


def near_duplicate_vectors(table: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (``vec_id``, ``embedding``).

    Vectors with a cosine of at least ``least_cosine`` are linked. Each vector is compared with all vectors
    in its nearest cells, so a link is missed only if two vectors share none of them. The more cells there are, the
    more of them a vector is in, so that about one link in a thousand is missed at most. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id reachable over links, and
    one vector of each component is ``kept``. Vectors without a direction (null, zero, null or
    non-finite components) are linked with nothing. Other columns are not read. Repeated rows stay, and
    count as copies of each other.

    Equal vectors are one row with a number of copies. Centres are fitted on at most ``SAMPLE_PER_CELL``
    vectors for each cell; all vectors are assigned and compared. A large cell is cut into blocks.
    """
    vectors = usable_vectors(table)
    classes = linking.save(vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                           "vectors")
    total = classes.count()
    cells = min(MOST_CELLS, 1 + total // CELL_VECTORS)
    fitted = cells * SAMPLE_PER_CELL
    sample = classes.orderBy(F.xxhash64("id")).limit(fitted + TRIED_VECTORS).select("embedding").toPandas()
    if not len(sample):
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    units = unit_rows(matrix(sample["embedding"]))
    centres = spherical_centres(units[:fitted], min(cells, len(units)))
    probes = cells_to_share(units[fitted:] if len(units) > fitted else units, centres, least_cosine)
    placed = linking.save(_placed(classes, centres, probes), "placed")

    rows = placed.select("*", F.explode("cells").alias("cell"))
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("slices"))
    dealt = (rows.join(F.broadcast(sizes), "cell")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("slices", "other"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids, copies, own = (block[c].to_numpy() for c in ("id", "copies", "own"))
        units, at = matrix(block["unit"]), np.stack(block["cells"].to_numpy())
        linked = units @ units.T >= least_cosine
        np.fill_diagonal(linked, True)
        if block["low"].iat[0] != block["high"].iat[0]:
            linked &= (own[:, None] != own[None, :]) | np.eye(len(ids), dtype=bool)
        links = np.zeros(len(ids), dtype=np.int64)
        near = np.flatnonzero(linked.sum(axis=1) > 1)
        if len(near):
            cell = block["cell"].iat[0]
            earlier = linking.shared_counts([cells[cells < cell] for cells in at[near]], columns=256) > 0
            counted = linked[np.ix_(near, near)] & ~earlier
            np.fill_diagonal(counted, False)
            links[near] = counted @ copies[near]
        first = ids[linking.spanning_links(linked)]
        some = (links > 0) | (first != ids)
        return pd.DataFrame({"id": ids[some], "links": links[some], "first": first[some]})

    found = linking.save(dealt.groupBy("cell", "low", "high").applyInPandas(compare, "id long, links long, first long"),
                         "links")
    groups = linking.components(found.select(F.col("first").alias("a"), F.col("id").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (classes.join(counts, "id", "left").join(groups, "id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    members = (vectors.join(result, "embedding").groupBy("vec_id")
               .agg(F.min(F.struct("component_id", "n_links")).alias("found")).select("vec_id", "found.*"))
    return (table.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
