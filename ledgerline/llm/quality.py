"""Text quality from random-indexing word vectors and a small network.

Every word bucket has a fixed sparse random index vector; its word vector is the sum
of its neighbours' index vectors over the whole corpus.  A document is pooled
into the mean of its word vectors, how alike neighbouring words are, and its
length.  A two-layer network turns that into a probability, calibrated with one
temperature on rows it was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.llm.text import MARKS, Words, flat_text, mix, slices

BUCKETS, DIMENSIONS, ENTRIES = 1 << 14, 32, 4
SAMPLE_ROWS = 20_000
#: Texts are read in runs of this many bytes.
TEXT_BYTES = 1 << 20
THRESHOLD = 0.3


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each bucket's index vector."""
    bits = mix(np.arange(1, BUCKETS * ENTRIES + 1)).reshape(BUCKETS, ENTRIES)
    return (bits % np.uint64(DIMENSIONS)).astype(np.int64), np.where(bits >> np.uint64(63), 1, -1)


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(*flat_text(column), fold=False, kinds=MARKS)
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64), words.bounds


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit word vectors of all buckets, learned from all texts.

    Each task adds up its part of the corpus and the parts are summed in two
    steps, every one a stream over tables of a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for batch in slices(batches, "text", TEXT_BYTES):
            bucket, bounds = _buckets(batch.column("text"))
            left = np.ones(len(bucket), bool)
            left[bounds[1:][bounds[1:] > 0] - 1] = False  # a document's last word has no right neighbour
            first = np.flatnonzero(left)
            for word, near in ((bucket[first], bucket[first + 1]), (bucket[first + 1], bucket[first])):
                for k in range(ENTRIES):
                    cells = word * DIMENSIONS + places[near, k]
                    total += np.bincount(cells, signs[near, k], len(total)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cells": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for batch in batches:
            for cells in batch.column("cells"):
                total += np.frombuffer(cells.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"cells": [total.tobytes()]})

    schema = "cells binary"
    parts = documents.select("text").mapInArrow(count, schema)
    few = max(1, int(parts.rdd.getNumPartitions() ** 0.5))
    total = parts.repartition(few).mapInArrow(add, schema).repartition(1).mapInArrow(add, schema).first()
    vectors = np.frombuffer(total["cells"], np.int64).reshape(BUCKETS, DIMENSIONS).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text; zeros for texts without words."""
    bucket, bounds = _buckets(column)
    words = np.diff(bounds)
    alike, features = np.zeros(max(0, len(bucket) - 1)), []

    def mean(values: np.ndarray, end: np.ndarray, count: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return (sums[np.maximum(end, bounds[:-1])] - sums[bounds[:-1]]) / np.maximum(count, 1)

    for column_vector in vectors.T:
        values = np.ascontiguousarray(column_vector)[bucket]
        alike += values[1:] * values[:-1]
        features.append(mean(values, bounds[1:], words))
    if len(bucket):
        features.append(mean(np.append(alike, 0), bounds[1:] - 1, words - 1))
    else:
        features.append(np.zeros(len(words)))
    features.append(np.log1p(words))
    return np.stack(features, axis=1)


@dataclass
class Network:
    """Two layers over standardised features, and the temperature of the output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.weights
        return np.maximum((features - self.centre) / self.scale @ inner + inner_bias, 0) @ outer + outer_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -500, 500)))


def fit_network(features: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate on the others.

    Without rows every score is one half."""
    random = np.random.default_rng(seed)
    width = features.shape[1]
    weights = [random.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(width), np.ones(width), weights)
    weights[2] = random.normal(0, hidden**-0.5, hidden)
    net = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, weights)
    order = random.permutation(len(labels))
    held, used = np.split(order, [len(order) // 5])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        random.shuffle(used)
        for start in range(0, len(used), 256):
            rows = used[start : start + 256]
            x = (features[rows] - net.centre) / net.scale
            inside = np.maximum(x @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inside @ weights[2] + weights[3], -50, 50))) - labels[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (inside > 0)
            step += 1
            for w, (mean, square), slope in zip(
                weights, moments, (x.T @ back + 1e-5 * weights[0], back.sum(0), inside.T @ error, error.sum()), strict=True
            ):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, signs = net.logits(features[held]), 2 * labels[held] - 1
        choices = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, -signs * logits / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability of good quality, to documents.

        Null and empty texts get the score of a text without words.  A column of
        that name is replaced; others and repeated rows stay as they are."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", TEXT_BYTES):
                scores = self.network.probabilities(pooled(batch.column("text"), self.vectors))
                yield batch.append_column("quality_score", pa.array(scores, pa.float64()))

        documents = documents.drop("quality_score")
        schema = StructType([*documents.schema, StructField("quality_score", DoubleType())])
        return documents.mapInArrow(score, schema)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn word vectors from all ``documents`` and the network from at most
    ``sample_rows`` of those with a ``quality`` of 0 or 1 in ``labels``, taken by hash of doc_id."""
    vectors = word_vectors(documents)
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            rows = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64())), batch.column("quality")],
                names=["doc_id", "features", "quality"],
            )

    joined = documents.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(sample.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))), "doc_id"
    )
    rows = joined.mapInArrow(features, "doc_id long, features array<double>, quality int").orderBy("doc_id", "quality").collect()
    matrix = np.array([r["features"] for r in rows]).reshape(len(rows), DIMENSIONS + 2)
    return QualityModel(vectors, fit_network(matrix, np.array([r["quality"] for r in rows], float)))


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a fifth of the labels, by checksum of doc_id, is never learned from."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = fit_quality(documents, labels.where(fold != 0)).score(documents)
    return scored.select(
        "doc_id",
        (fold == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
