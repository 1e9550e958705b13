"""Toxicity of texts: a linear classifier over character n-grams, scaled by naive Bayes ratios.

A text is described by which n-grams of its characters occur, without regard to the
case of A-Z, each hashed to one of a fixed number of buckets.  Over labelled
texts, the logarithm of how much likelier a bucket is in toxic than in other
texts becomes its scale.  A logistic regression over the scaled features then
weighs them against each other.  The model is fitted on a bounded sample of
labelled documents, drawn by a hash of their id, and scores whole texts.

Null texts count as empty; a text without n-grams gets the score of the bias
alone.  Labels without a document, and null labels, are ignored.  If one of the
two classes has no example, every text gets the share of toxic labels as score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.labelled import held_out, labelled_sample
from tidewater.llm.textscan import FIRST_BYTE, TextSlice, text_slices
from tidewater.sources.tables import table_path

ORDERS = (4, 6)
BUCKET_BITS = 18
SAMPLE = 1500  # labelled documents of each class that the model is fitted on


def present_grams(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every n-gram bucket that occurs in a text, each pair once."""
    hashes, keys = texts.hasher(ignore_case=True), []
    characters = np.flatnonzero(FIRST_BYTE[texts.data])
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(texts.bounds))[characters]
    edges = np.append(characters, len(texts.data))
    for n in ORDERS:
        first = np.arange(max(len(characters) - n + 1, 0))
        first = first[text[first] == text[first + n - 1]]
        grams = hashes(edges[first], edges[first + n])
        keys.append(text[first] << np.uint64(BUCKET_BITS) | grams >> np.uint64(64 - BUCKET_BITS))
    pairs = np.sort(np.concatenate(keys))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return (pairs >> np.uint64(BUCKET_BITS)).astype(np.int64), (pairs & np.uint64(2**BUCKET_BITS - 1)).astype(np.int64)


@dataclass
class GramModel:
    bias: float
    weights: np.ndarray  # for each bucket, the product of scale and learned weight

    def scores(self, texts: TextSlice) -> np.ndarray:
        text, bucket = present_grams(texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text, self.weights[bucket], len(texts)), -30, 30)))


def fit(rows: list[np.ndarray], toxic: np.ndarray, steps: int = 200, rate: float = 0.02, decay: float = 1e-3) -> GramModel:
    """A model from the buckets present in each text and its label."""
    size = 2**BUCKET_BITS
    if not len(toxic) or toxic.all() or not toxic.any():
        share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
        return GramModel(float(np.log(share / (1 - share))), np.zeros(size))
    owner, bucket = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    in_toxic = np.bincount(bucket, toxic[owner], size)
    elsewhere = np.bincount(bucket, minlength=size) - in_toxic
    scale = np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((elsewhere + 1) / ((~toxic).sum() + 2))
    scale[(in_toxic + elsewhere < 5) | (np.abs(scale) < 0.4)] = 0  # too rare or too even to tell
    used = scale[bucket] != 0
    owner, bucket = owner[used], bucket[used]
    values = scale[bucket]
    weights, bias, moment, speed = np.zeros(size), 0.0, np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):  # gradient steps, scaled for each weight by its past gradients
        chance = 1 / (1 + np.exp(-np.clip(bias + np.bincount(owner, weights[bucket] * values, len(rows)), -30, 30)))
        error = (chance - toxic) / len(rows)
        slope = np.bincount(bucket, error[owner] * values, size) + decay * weights
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        bias -= error.sum()
    return GramModel(float(bias), weights * scale)


def fit_on_sample(documents: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0, sample: int = SAMPLE) -> GramModel:
    """A model of ``labels.toxic``, fitted on ``sample`` documents of each class outside the held-out fold."""

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                text, bucket = present_grams(texts)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(texts.first_row, len(texts)) for c in (0, 1)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(bucket, pa.int32()))],
                    ["doc_id", "label", "grams"])

    chosen = labelled_sample(documents, labels, "toxic", folds, held, sample)
    table = chosen.mapInArrow(grams, "doc_id bigint, label boolean, grams array<int>").toArrow().sort_by("doc_id")
    rows = [r.values.to_numpy() for r in table["grams"]]
    return fit(rows, table["label"].to_numpy().astype(bool))


def score_toxicity(documents: DataFrame, model: GramModel) -> DataFrame:
    """``doc_id`` and ``score`` of every text, from 0 to 1."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(model.scores(texts))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    scores = score_toxicity(documents, fit_on_sample(documents, labels))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (scores.score >= 0.5).cast("int").alias("predicted"))
