"""Toxicity scores from logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are the distinct words of a text, their first letters (which join the forms of one stem),
neighbouring word pairs and pairs with one word between them, hashed to 2**20 numbers. Each
coordinate has its own learning rate, and the L1 penalty leaves most weights at exactly zero, so the
model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import Block, mix, span_hashes, text_blocks, word_spans
from tablelens.llm.work_tables import short_batches
from tablelens.sources.tables import read_table

FEATURE_BITS = 20
STEM_BYTES = (4, 5)

NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word position, and the index of the text that each belongs to."""
    starts, ends, first = word_spans(block, NOT_ALPHANUMERIC)
    words = span_hashes(block.data, starts, ends)
    text = np.repeat(np.arange(len(block)), np.diff(first))
    kinds = [(words, text)]
    for size in STEM_BYTES:
        long = ends - starts > size
        kinds.append((mix(span_hashes(block.data, starts[long], starts[long] + size) + np.uint64(size)), text[long]))
    for gap in (1, 2):
        near = text[gap:] == text[:-gap]
        kinds.append((mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[near], text[gap:][near]))
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate([k >> shift for k, _ in kinds]).astype(np.int64), np.concatenate([t for _, t in kinds])


def _distinct_pairs(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text << FEATURE_BITS | feature)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


@dataclass
class Model:
    """Non-zero weights by feature number, and the intercept. At most 2**20 of them."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        out[self.features] = self.weights
        return out


def ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0, epochs: int = 3
) -> Model:
    """Fit binary-feature logistic regression; each row lists the features that a text has."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    bias = 1 << FEATURE_BITS

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == bias, 0.0, l1)
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            squares = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    used = np.flatnonzero(np.abs(z[:bias]) > l1)
    return Model(used, weights(used), float(weights(np.array([bias]))[0]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 12_000) -> Model:
    """Fit a model on at most ``max_rows`` labelled documents: docs (doc_id, text), labels (doc_id, label).

    Texts are turned into features where they are read; one task then fits the sample, whose size the
    bound fixes. The sample is the labels with the smallest id hashes, so reruns agree. Missing
    labels are ignored, and of conflicting ones 1 counts. Without any labelled row every weight is zero and every score 0.5.
    """
    short_batches(docs)
    sample = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.xxhash64("doc_id").alias("place"), "doc_id", F.col(label).cast("int").alias("label"))
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
        .groupBy("doc_id", "place")
        .agg(F.max("label").alias("label"))
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                feature, text = _features(block)
                text, feature = _distinct_pairs(text, feature)
                cuts = np.searchsorted(text, np.arange(len(block) + 1))
                part = batch.slice(block.first, len(block))
                packed = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("place"), part.column("label"), pa.array(packed, pa.binary())], names=["place", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("place", pa.int64()), ("label", pa.int32()), ("features", pa.binary())]))
        rows = [np.frombuffer(x.as_buffer(), np.int32) for x in table["features"]]
        order = np.argsort(table["place"].to_numpy(), kind="stable")
        model = ftrl([rows[i] for i in order], table["label"].to_numpy()[order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.intercept))], names=["feature", "weight"]
        )

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    fitted = (
        texts.select("place", "label", "text")
        .mapInArrow(featurise, "place long, label int, features binary")
        .repartition(1)
        .mapInArrow(fit, "feature long, weight double")
        .toPandas()
    )
    if fitted.empty:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    known = fitted["feature"] >= 0
    return Model(fitted["feature"][known].to_numpy(), fitted["weight"][known].to_numpy(), float(fitted["weight"][~known].iloc[0]))


def score(docs: DataFrame, model: Model, text_column: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; null and empty texts get the intercept's."""
    short_batches(docs)
    schema = docs.drop(name).schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            total = np.full(batch.num_rows, model.intercept)
            for block in text_blocks(batch.column(text_column)):
                feature, text = _features(block)
                known = weights[feature] != 0
                text, feature = _distinct_pairs(text[known], feature[known])
                total[block.first : block.first + len(block)] += np.bincount(text, weights[feature], len(block))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], names=[*batch.schema.names, name]
            )

    return docs.drop(name).mapInArrow(run, schema)


def held_out() -> F.Column:
    """A fifth of all ids, chosen by checksum, is kept from training; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(spark: SparkSession, folder: str) -> Model:
    """Train on the labelled documents of a folder that are not held out."""
    return train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the held-out fifth shows how well the model does on unseen texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, fit_on_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
