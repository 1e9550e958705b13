"""Near-duplicate vectors: a forest of random-projection trees, with comparison inside leaves.

A tree splits the vectors again and again by a random direction.  Vectors near
the middle of a split go to both sides, so that close ones seldom part, and
several trees make up for those that do.  How near follows from the distance
that linked vectors can have.  Where that band would hold much of a node, as
in a large group of near copies, the node is not split.  The splits are fitted on a bounded
sample; all vectors are then led to their leaves.  Within each leaf all pairs are
compared by cosine in double precision.  A pair that meets in several leaves is
counted in the first one only, and each leaf returns counts and components, not
pairs.  A leaf that outgrows one task is cut into blocks, and every two blocks
are compared.

Equal vectors are merged first and link with each other.  Vectors with different
numbers of components never link, so each length has a forest of its own.  A vector
that is null, zero or holds null or non-finite components links with nothing.  Rows that share a ``vec_id`` count as one vector with several
directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import link_components
from tidewater.session import cut_lineage
from tidewater.sources.tables import table_path

TREES = 8
MOST_SHARED = 1 / 3  # share of a node's vectors that may go both ways; with more, it stays whole
LEAF = 500  # vectors in a leaf, about
SAMPLE = 20_000  # vectors that the splits are fitted on
LEAST_PER_LEAF = 16  # of the sample; bounds the depth
BLOCK = 2048  # vectors of a leaf compared at a time


@dataclass
class Forest:
    """For each tree and level: the directions and the two bounds of every split."""

    trees: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, min_cosine: float, seed: int = 17) -> Forest:
        # Half the largest distance of linked vectors, which is also the standard deviation of half their
        # distance along a direction.
        band = np.sqrt(max(2 - 2 * min_cosine, 0)) / 2
        rng = np.random.default_rng(seed)
        trees = []
        for _ in range(TREES if depth else 1):  # without splits, all trees are the same
            levels, node, rows = [], np.zeros(len(sample), int), np.arange(len(sample))
            for level in range(depth):
                directions = rng.normal(size=(2**level, sample.shape[1]))
                place = np.einsum("ij,ij->i", sample[rows], directions[node])
                bounds = np.full((2**level, 2), np.inf)  # a node that stays whole goes left
                for n in np.unique(node):
                    own = place[node == n]
                    middle = np.median(own)
                    if np.mean(np.abs(own - middle) <= band) <= MOST_SHARED:
                        bounds[n] = middle - band, middle + band
                levels.append((directions, bounds[:, 0], bounds[:, 1]))
                node = 2 * node + (place >= bounds[node].mean(1))
            trees.append(levels)
        return cls(trees)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf of every place that the vectors reach, by row and then by leaf."""
        rows, leaves = [], []
        for number, levels in enumerate(self.trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), int)
            for directions, low, high in levels:
                place = np.einsum("ij,ij->i", vectors[row], directions[node])
                left, right = place < high[node], place >= low[node]
                left |= ~right
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (number << 40))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def fit_forests(sample: list[np.ndarray], total: int, min_cosine: float) -> dict[int, Forest]:
    """A forest for each length of vector in a sample of ``total`` vectors."""
    forests = {}
    for width in {len(v) for v in sample}:
        own = np.array([v for v in sample if len(v) == width])
        wanted = ceil(log2(total * len(own) / len(sample) / LEAF))
        forests[width] = Forest.fit(own, max(0, min(wanted, int(log2(len(own) / LEAST_PER_LEAF)))), min_cosine)
    return forests


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``unit``, the direction in double precision, of every usable vector."""
    values = F.col("embedding")
    largest = F.array_max(F.transform(values, lambda x: F.abs(x.cast("double"))))
    usable = (values.isNotNull() & F.col("vec_id").isNotNull() & (largest > 0)
              & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").alias("id"), values.alias("v"))

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v in batch.column(1):
                v = np.asarray(v.values, float)
                v = v / np.abs(v).max()
                found.append(v / np.sqrt(v @ v))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["id", "unit"])

    return kept.mapInArrow(units, "id bigint, unit array<double>")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _first_meetings(leaf: int, leaves: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs ``left``, ``right`` have no leaf before ``leaf`` in common."""
    owner, place = np.asarray(pc.list_parent_indices(leaves)), np.asarray(leaves.flatten())
    owner, place = owner[place < leaf], place[place < leaf]
    _, which, held = np.unique(place, return_inverse=True, return_counts=True)
    rank = np.empty(len(held), int)
    rank[np.argsort(-held)] = np.arange(len(held))  # the fullest leaves first, as they settle most pairs
    which = rank[which]
    new = np.arange(len(left))
    for first in range(0, np.count_nonzero(held > 1), 64):
        here = (which >= first) & (which < first + 64)
        marks = np.zeros(len(leaves), np.uint64)
        np.bitwise_or.at(marks, owner[here], np.uint64(1) << (which[here] - first).astype(np.uint64))
        new = new[marks[left[new]] & marks[right[new]] == 0]
    return new


def _compare(leaf: int, a: pa.Table, b: pa.Table, same: bool, least: float) -> pa.Table:
    """Links between two blocks of a leaf: for each vector, those not met in an earlier leaf, and its component."""
    ids = np.concatenate([np.asarray(a["id"]), [] if same else np.asarray(b["id"])]).astype(np.int64)
    sizes = np.concatenate([np.asarray(a["copies"]), [] if same else np.asarray(b["copies"])]).astype(np.int64)
    near = _matrix(a["unit"]) @ _matrix(b["unit"]).T >= least
    left, right = np.nonzero(np.triu(near, 1) if same else near)
    right = right if same else right + len(a)
    leaves = pa.concat_tables([a] if same else [a, b])["leaves"].combine_chunks()
    new = _first_meetings(leaf, leaves, left, right)
    links = np.bincount(left[new], sizes[right[new]], len(ids)) + np.bincount(right[new], sizes[left[new]], len(ids))
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, left, before[right])
        np.minimum.at(label, right, before[left])
        if (label == before).all():
            break
    linked = np.union1d(left, right)
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "hub": label[linked]})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the vector with that id.
    """
    units = cut_lineage(_unit_vectors(vectors.select("vec_id", "embedding")))
    classes = units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("unit").toArrow()["unit"]
    forests = fit_forests([u.values.to_numpy() for u in sample], classes.count(), min_cosine)
    unsplit = Forest([[]])  # for lengths too rare to be in the sample

    def led(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column(1))
            for width in pc.unique(widths).to_pylist():
                own = batch.filter(pc.equal(widths, width))
                row, leaf = forests.get(width, unsplit).leaves(_matrix(pa.chunked_array([own.column(1)])))
                bounds = np.searchsorted(row, np.arange(len(own) + 1))
                leaves = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([*own.columns, leaves], ["id", "unit", "copies", "leaves"])

    placed = cut_lineage(classes.select("id", "unit", "copies")
                         .mapInArrow(led, "id bigint, unit array<double>, copies bigint, leaves array<bigint>"))
    members = placed.select("*", F.size("unit").alias("width"), F.explode("leaves").alias("leaf"))
    blocks = members.groupBy("width", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, ["width", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    members = (members.withColumn("other", other)
               .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")))

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        _, leaf, a, b = (k.as_py() for k in key)
        block = np.asarray(table["block"])
        return _compare(leaf, table.filter(pa.array(block == a)), table.filter(pa.array(block == b)), a == b, min_cosine)

    found = cut_lineage(members.select("width", "leaf", "a", "b", "block", "id", "unit", "copies", "leaves")
                        .groupBy("width", "leaf", "a", "b").applyInArrow(compared, "id bigint, links bigint, hub bigint"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = units.join(classes.withColumnRenamed("id", "class"), "unit")
    groups = link_components(found.select(F.col("id").alias("a"), F.col("hub").alias("b"))
                             .union(of_class.select("id", "class")))
    own = (of_class.join(links.withColumnRenamed("id", "class"), "class", "left").groupBy("id")
           .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (vectors.select("vec_id").join(own, F.col("vec_id") == own.id, "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .withColumn("component_id", F.coalesce("component", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
