"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same clusters.

Components become integers, and all comparisons and means are exact.  The nearest
centroid is found without any distance: for every two centroids the plane halfway
between them is laid down beforehand, as an integer normal and a threshold.  A vector
then runs a knock-out over the centroids, and each match is one sign: the side of
the plane that the vector is on.  On the plane itself the smaller number wins.  Only the
distance to the last one standing is computed.

Each round is one pass over the vectors.  Tasks hand on one row of sums per centroid,
so the only things that reach the driver are as many vectors as there are centroids.

Vectors of another length, and those with a null, non-finite or huge component
(``LARGEST`` or more after scaling, where squares would outgrow 64 bits), belong to no
cluster and have no row.  Rows that repeat a ``vec_id`` count as vectors of their own. A
table with fewer vectors than centroids gets as many centroids as it has vectors, and
an empty one gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import cut_lineage
from tidewater.sources.tables import table_path

SCALE = 1024
LARGEST = 2**27


class Bisectors:
    """The planes between every two of the given centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids**2).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid."""
        best = np.zeros(len(vectors), int)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def _whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and the components as integers, ``v``, of every usable vector."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = (F.size("embedding") == width) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("v"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors, or as it was if it has none."""
    count, width = centroids.shape
    planes = Bisectors(centroids)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, int), np.zeros((count, width), int)
        for batch in batches:
            own = _matrix(batch.column(0), width)
            best = planes.nearest(own)
            sizes += np.bincount(best, minlength=count)
            for number in np.unique(best):
                sums[number] += own[best == number].sum(0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count), "size": sizes, "sums": list(sums)})

    parts = vectors.select("v").mapInArrow(summed, "cluster bigint, size bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"),
                                          F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    moved = centroids.copy()
    for row in totals.where("size > 0").collect():
        moved[row["cluster"]] = np.array(row["sums"]) // row["size"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64,
                    seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of each vector.

    The first centroids are the vectors whose ids have the smallest hashes with ``seed``.
    ``inertia`` is the sum of all distances and ``cluster_inertia`` that of the vector's
    cluster; each is NULL if it outgrows a bigint.
    """
    whole = cut_lineage(_whole_vectors(vectors, width))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).select("v").collect()
    centroids = np.array([row["v"] for row in first], int).reshape(-1, width)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(whole, centroids)
        if (before == centroids).all():  # further rounds would change nothing
            break
    planes = Bisectors(centroids)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), width)
            best = planes.nearest(own)
            distance = ((own - centroids[best])**2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    members = cut_lineage(whole.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance bigint"))
    inertia = {row[0]: row[1] for row in members.groupBy("cluster").agg(F.try_sum("distance")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    described = vectors.sparkSession.createDataFrame(
        [(n, own, total if total is None or total < 2**63 else None, centroids[n].tolist())
         for n, own in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return (members.join(F.broadcast(described), "cluster")  # one row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with a digest of each one's centroid."""
    found = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
