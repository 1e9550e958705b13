"""Document quality from a chain model that calls each line good or bad.

A linear-chain conditional random field labels the lines of a document that hold
a word.  It looks at measures of a line and of both its neighbours, and at how
often good and bad lines follow each other.  Forward and backward passes give
each line's chance to be good; weighted by the lines' lengths, these chances
average to the document's score.

Labels exist for documents only, so in learning every line has its document's
label.  The model is fitted on a bounded sample of labelled documents, long ones cut
into runs of lines that are learned from side by side, and scores whole texts.  Null texts count as empty, and a text without a word scores 0.
Without examples of both classes, any text with a word scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.labelled import held_out, labelled_sample
from tidewater.llm.textscan import SPACE, Lines, TextSlice, Words, byte_class, text_slices
from tidewater.sources.tables import table_path

SAMPLE = 1500  # labelled documents of each class that the model is fitted on
RUN = 200  # lines in a row that learning treats as one chain
MEASURES = 9
KINDS = {
    "upper": byte_class(bytes(range(65, 91))), "digits": byte_class(b"0123456789"), "separators": byte_class(b"|>\\"),
    "signs": byte_class(b"#*$%&<>{}[]^~=_@"), "marks": byte_class(b"!?"), "stops": byte_class(b".,;:"),
}


def line_measures(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures and length of every line with a word, and where each text's lines begin."""
    words, lines = Words(texts), Lines(texts)
    n_words = np.diff(np.append(np.searchsorted(words.starts, lines.starts), len(words)))
    line_of_word = np.repeat(np.arange(len(lines)), n_words)
    echo = (words.hashes[1:] == words.hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    echoes = np.bincount(line_of_word[1:][echo], minlength=len(lines))
    full = np.flatnonzero(n_words)
    length = texts.count(~SPACE, lines.starts, lines.ends)[full]
    shares = [texts.count(kind, lines.starts, lines.ends)[full] / length for kind in KINDS.values()]
    shares = np.tanh(8 * np.column_stack(shares))  # small shares tell most
    echo_share = np.tanh(4 * np.maximum(echoes[full] / n_words[full] - 0.1, 0))  # any text repeats a word at times
    measures = np.column_stack([shares, echo_share, np.log1p(n_words[full]) / 5, length / n_words[full] / 20])
    return measures, length, np.searchsorted(lines.text[full], np.arange(len(texts) + 1))


def with_neighbours(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's measures with those of the line before and after, 0 at a text's edges, and a constant."""
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    before[1:], after[:-1] = measures[:-1], measures[1:]
    begins, ends = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    before[begins], after[ends] = 0, 0
    return np.hstack([measures, before, after, np.ones((len(measures), 1))])


@dataclass
class LineChain:
    """``weights`` speak for a good line; ``follow[i, j]`` for a line of kind j (1: good) after one of kind i."""

    weights: np.ndarray
    follow: np.ndarray

    def chances(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and the summed chances of each kind following each other."""
        odds = np.clip(features @ self.weights, -30, 30)
        fit = np.column_stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))])
        step = np.exp(self.follow)
        ahead, behind = fit.copy(), np.ones_like(fit)
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")  # texts with most lines first, so that those still going are a prefix
        starts, ends = first[:-1][order], first[1:][order] - 1
        for k in range(1, int(counts.max(initial=0))):
            at = starts[:np.searchsorted(-counts[order], -k, "left")] + k
            ahead[at] = (ahead[at - 1] / ahead[at - 1].sum(1, keepdims=True)) @ step * fit[at]
            back = ends[:len(at)] - k
            behind[back] = (behind[back + 1] * fit[back + 1]) @ step.T
            behind[back] /= behind[back].sum(1, keepdims=True)
        both = ahead * behind
        inner = np.ones(len(features), bool)
        inner[starts[counts[order] > 0]] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] * step * (fit[at] * behind[at])[:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        return both[:, 1] / both.sum(1), pairs.sum(0)

    def scores(self, texts: TextSlice) -> np.ndarray:
        measures, length, first = line_measures(texts)
        if not len(measures):
            return np.zeros(len(texts))
        good = self.chances(with_neighbours(measures, first), first)[0]
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        return np.bincount(text, good * length, len(texts)) / np.maximum(np.bincount(text, length, len(texts)), 1)


def cut_into_runs(first: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of at most ``RUN`` lines begin, given where the texts do, and each run's label."""
    runs = -(-np.diff(first) // RUN)
    nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.append(np.repeat(first[:-1], runs) + nth * RUN, first[-1]), np.repeat(good, runs)


def fit(measures: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.1,
        decay: float = 1e-4) -> LineChain:
    """The chain that makes the texts' labels likeliest; ``good`` has one for each text."""
    chain = LineChain(np.zeros(3 * MEASURES + 1), np.zeros((2, 2)))
    if not len(measures) or good.all() or not good.any():
        return chain
    features = with_neighbours(measures, first)
    first, good = cut_into_runs(first, good)
    counts = np.diff(first)
    label = np.repeat(good, counts)
    inner = np.maximum(counts - 1, 0)
    followed = np.diag([inner[~good].sum(), inner[good].sum()]).astype(float)
    values = np.concatenate([chain.weights, chain.follow.ravel()])
    moment, speed = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):  # gradient steps, scaled for each value by its past gradients
        chance, pairs = chain.chances(features, first)
        slope = np.concatenate([features.T @ (chance - label), (pairs - followed).ravel()]) / len(features) + decay * values
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        values = values - rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        chain = LineChain(values[:-4], values[-4:].reshape(2, 2))
    return chain


def fit_on_sample(documents: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2, sample: int = SAMPLE) -> LineChain:
    """A chain for ``labels.quality``, fitted on ``sample`` documents of each class outside the held-out fold."""

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                measures, _, first = line_measures(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(texts.first_row, len(texts)) for c in (0, 1)),
                     pa.ListArray.from_arrays(pa.array(first * MEASURES, pa.int32()), pa.array(measures.ravel()))],
                    ["doc_id", "label", "measures"])

    chosen = labelled_sample(documents, labels, "quality", folds, held, sample)
    table = chosen.mapInArrow(measured, "doc_id bigint, label boolean, measures array<double>").toArrow().sort_by("doc_id")
    rows = [r.values.to_numpy().reshape(-1, MEASURES) for r in table["measures"]]
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(int)
    return fit(np.concatenate(rows) if rows else np.zeros((0, MEASURES)), first, table["label"].to_numpy().astype(bool))


def score_quality(documents: DataFrame, chain: LineChain) -> DataFrame:
    """``doc_id`` and ``score`` of every text, from 0 to 1."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(chain.scores(texts))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    scores = score_quality(documents, fit_on_sample(documents, labels))
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score", (scores.score >= 0.7).cast("int").alias("predicted"))
