"""Toxicity scores from a sparse linear model over hashed word n-grams.

A document's features are its distinct words, word pairs and pairs with one word
skipped, hashed to 32 bits.  FTRL-proximal trains a logistic regression over
them: each coordinate has its own learning rate, and the L1 term keeps the
weight of all but the telling n-grams at exactly zero.  What is left is small
enough to travel with every task, and a document of any length is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import table_path

#: Labelled documents to train on, at most.
MAX_EXAMPLES = 8_000
#: Training documents an n-gram must occur in to get a weight.
MIN_DOCUMENTS = 3
EPOCHS = 4
#: FTRL-proximal's learning rate, its smoothing, and the L1 and L2 strengths.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1
#: Bytes of a word that stand for its stem, so that unseen endings score too.
STEM = 4
#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def ngram_hashes(text: str) -> np.ndarray:
    """Hashes of all words, stems, word pairs and skipping pairs of a text, with repeats."""
    words = text.encode("utf-8", "replace").translate(LETTERS).split()
    word = np.fromiter(map(crc32, words), np.uint32, len(words))
    stem = np.fromiter([crc32(w[:STEM]) for w in words], np.uint32, len(words)) ^ np.uint32(0x165667B1)
    pairs = word[:-1] * np.uint32(0x9E3779B1) + word[1:] * np.uint32(0x85EBCA77) + np.uint32(1)
    skips = word[:-2] * np.uint32(0xC2B2AE3D) + word[2:] * np.uint32(0x27D4EB2F) + np.uint32(2)
    return np.concatenate([word, stem, pairs, skips])


def _positions(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where the found hashes stand among sorted ones, without those that are not there."""
    at = np.searchsorted(hashes, found)
    at[at == len(hashes)] = 0
    return at[hashes[at] == found]


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights, by sorted n-gram hash, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        """Probability that a text is toxic; that of a text without n-grams is the intercept's."""
        total = self.intercept
        if len(self.hashes):
            total += self.weights[np.unique(_positions(self.hashes, ngram_hashes(text)))].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(examples: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """FTRL-proximal over the distinct hashes of each example."""
    toxic = float(labels.sum())
    prior = float(np.log((toxic + 1) / (len(labels) - toxic + 19)))
    hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *examples]), return_counts=True)
    hashes = hashes[counts >= MIN_DOCUMENTS]
    if not len(hashes):
        return ToxicityModel(hashes, np.empty(0), prior)
    rows = [_positions(hashes, found) for found in examples]
    z, n = np.zeros(len(hashes)), np.zeros(len(hashes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = rows[i]
            weight = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(prior + weight.sum(), -30, 30))) - labels[i]
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * weight
            n[at] = grown
    final = weights(slice(None))
    return ToxicityModel(hashes[final != 0], final[final != 0], prior)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic``), at most ``max_examples`` of them.

    The sample is picked by a hash of the id, so it is spread over the table and
    the same every time; its bound is what lets one task train the model.  The
    n-grams are extracted where the documents are.  Without usable labels every
    text scores the same low value.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_examples)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngram_hashes(text.as_py() or "")).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())],
                                             ["doc_id", "toxic", "hashes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {(doc_id.as_py(), found.as_py()): toxic.as_py()
                for batch in batches for doc_id, toxic, found in zip(*batch.columns)}
        ordered = sorted(seen)
        examples = [np.frombuffer(found, np.uint32) for _, found in ordered]
        model = train(examples, np.array([float(seen[key] > 0) for key in ordered]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.hashes.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.intercept])],
            ["hashes", "weights", "intercept"])

    features = rows.select("doc_id", F.col("toxic").cast("int"), "text").select("doc_id", "text", "toxic").mapInArrow(
        extract, "doc_id long, toxic int, hashes binary")
    trained = features.repartition(1)
    model = trained.mapInArrow(learn, "hashes binary, weights binary, intercept double").first()
    if model is None:
        return train([], np.empty(0))
    return ToxicityModel(np.frombuffer(model.hashes, np.uint32), np.frombuffer(model.weights), model.intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row, from the text alone; a null text counts as empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a fifth of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    scored = score(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
