"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ecomlens.llm import hashing

WEIGHTS = 1 << 20
FIT_DOCUMENTS = 16384
TOXIC_FROM = 0.3
BREAKS = hashing.SPACES.copy()
BREAKS[[ord(c) for c in string.punctuation]] = True


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, weight number) of each word, each two adjacent words and each two words around a third."""
    words, counts = hashing.word_hashes(data, offsets, BREAKS)
    owner = np.repeat(np.arange(len(counts)), counts)
    owners, values = [owner], [words]
    for gap in (1, 2):
        same = owner[:-gap] == owner[gap:]
        owners.append(owner[:-gap][same])
        values.append(hashing.mix(words[:-gap][same] * np.uint64(2 * gap + 1) + words[gap:][same]))
    return np.concatenate(owners), (np.concatenate(values) >> np.uint64(44)).astype(np.int64)


def _distinct(owners: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(owners * WEIGHTS + features)
    return keys // WEIGHTS, keys % WEIGHTS


class FtrlProximal:
    """Online logistic regression with a learning rate for each weight and an L1 term that keeps most at zero."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.bias, self.bias_n = 0.0, 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        """One step on a text with these distinct features."""
        weights = self.weights(features)
        error = 1 / (1 + np.exp(-np.clip(self.bias + weights.sum(), -35, 35))) - label
        before = self.n[features]
        after = before + error * error
        self.z[features] += error - (np.sqrt(after) - np.sqrt(before)) / self.alpha * weights
        self.n[features] = after
        self.bias_n += error * error
        self.bias -= self.alpha * error / (self.beta + np.sqrt(self.bias_n))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> tuple[float, np.ndarray, np.ndarray]:
    """(bias, weight numbers, weights) learned from ``labels`` (``doc_id``, ``toxic``) and the texts they name.

    At most ``fit_documents`` labelled documents are used, chosen by a hash of their id. Labels that are null count
    as absent. Only weights other than zero are returned. Without labels, the bias says nothing is toxic.
    """
    hashing.small_batches(docs)
    turn = F.xxhash64("doc_id")
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(turn, "toxic").limit(fit_documents))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.chunks(batch["text"]):
                rows, features = _distinct(*word_features(data, offsets))
                cuts = np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(offsets) - 1), batch["toxic"].slice(row, len(offsets) - 1),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(features.astype(np.int32)))],
                    ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = FtrlProximal(WEIGHTS), 0
        for batch in batches:
            seen += len(batch)
            for features, label in zip(batch["features"], batch["toxic"], strict=True):
                model.learn(features, int(label))
        if not seen:
            return
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"number": np.append(used, -1), "weight": np.append(weights[used], model.bias)})

    # One task takes the bounded sample in a fixed order, a batch at a time.
    features = (texts.mapInArrow(extract, "doc_id long, toxic int, features array<int>")
                .repartition(1).sortWithinPartitions(turn, "toxic"))
    found = features.mapInPandas(learn, "number long, weight double").toPandas()
    if not len(found):
        return -20.0, np.zeros(0, np.int64), np.zeros(0)
    bias = found["number"] == -1
    return (float(found.loc[bias, "weight"].iloc[0]), found.loc[~bias, "number"].to_numpy(),
            found.loc[~bias, "weight"].to_numpy())


def score_toxicity(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of the whole ``text``; null counts as an empty text.

    Other columns pass unchanged, but for an own ``toxicity``.
    """
    hashing.small_batches(docs)
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, numbers, values = shared.value
        weights = np.zeros(WEIGHTS)
        weights[numbers] = values
        used = weights != 0
        for batch in batches:
            sums = []
            for _, data, offsets in hashing.chunks(batch["text"]):
                owners, features = word_features(data, offsets)
                known = used[features]
                rows, features = _distinct(owners[known], features[known])
                sums.append(np.bincount(rows, weights=weights[features], minlength=len(offsets) - 1))
            total = bias + (np.concatenate(sums) if sums else np.zeros(0))
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A score for every document, by a model that never sees the labels of every fourth one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
