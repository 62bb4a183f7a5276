"""Clustering of integer points around centroids, with most distances ruled out by a few cached ones.

The distances from a point to a handful of pivots place it, with the pivots, at the apex of a
simplex in as many dimensions as there are pivots. Two apexes are never further apart than the points
themselves, and with one of them mirrored at the pivots' plane never closer. So a centroid
whose lower bound lies above another's upper bound can't be the nearest. Only the remaining centroids are compared
with the point itself, in whole numbers. The pivots stay, so a point's apex is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.texts import materialize
from crashlens.llm.vectors import embeddings, grid_points, matrix, summed

LARGEST = 2**26


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.square(points - centre).sum(axis=1)


@dataclass
class Simplex:
    """Pivots, and their places in a space with one dimension less than there are pivots."""

    pivots: np.ndarray
    places: np.ndarray

    @staticmethod
    def over(candidates: np.ndarray) -> Simplex:
        """A simplex over those candidates that aren't in the plane of the ones before them."""
        simplex = Simplex(candidates[:1], np.zeros((1, 0)))
        for candidate in candidates[1:]:
            apex = simplex.apexes(candidate[None])[0]
            if apex[-1] ** 2 > 1e-6 * max(1.0, apex @ apex):
                places = np.hstack([simplex.places, np.zeros((len(simplex.places), 1))])
                simplex = Simplex(np.vstack([simplex.pivots, candidate]), np.vstack([places, apex]))
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of each point by its distances to the pivots; the last is its height over their plane."""
        squares = np.stack([squared_distances(points, p) for p in self.pivots], axis=1).astype(np.float64)
        found = np.zeros((len(points), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            place = self.places[i]
            right = (squares[:, 0] - squares[:, i] + place @ place) / 2
            found[:, i - 1] = (right - found[:, : i - 1] @ place[: i - 1]) / place[i - 1]
        found[:, -1] = np.sqrt(np.maximum(squares[:, 0] - np.square(found[:, :-1]).sum(axis=1), 0))
        return found


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point, the smaller number in a tie, its squared distance, and how many were compared."""
    of = simplex.apexes(centroids)
    flat = np.square(apexes[:, None, :-1] - of[None, :, :-1]).sum(axis=2)
    lower = flat + np.square(apexes[:, None, -1] - of[None, :, -1])
    upper = flat + np.square(apexes[:, None, -1] + of[None, :, -1])
    rounding = 1e-6 * (1 + np.square(apexes).sum(axis=1) + np.square(of).sum(axis=1).max())
    open_ones = lower <= (upper.min(axis=1) + rounding)[:, None]
    cluster, distance = np.zeros(len(points), dtype=np.int32), np.full(len(points), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_ones[:, number])
        found = squared_distances(points[rows], centroid)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, found[closer]
    return cluster, distance, int(open_ones.sum())


def _with_apexes(points: DataFrame, simplex: Simplex) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch, "point")
                if np.abs(rows).max() > LARGEST:
                    raise OverflowError(f"components beyond {LARGEST} can't be compared in 64 bits")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(simplex.apexes(rows)), pa.list_(pa.float64()))], [*batch.schema.names, "apex"])

    return points.mapInArrow(place, T.StructType([*points.schema, T.StructField("apex", T.ArrayType(T.DoubleType()))]))


def cluster_points(points: DataFrame, n_clusters: int, rounds: int, seed: str) -> tuple[DataFrame, np.ndarray]:
    """Each of ``points`` (vec_id, point) with its ``cluster`` and squared ``distance``, and the final centroids.

    The first centroids are the points whose ids have the smallest SHA-256 after ``seed`` and a colon;
    with fewer points, there are fewer. In each round, every centroid moves to the floor of its points' mean,
    and one without points stays. Equal points are points of their own.
    """
    points = points.select("vec_id", "point")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(hashed, "vec_id").limit(n_clusters).collect()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    centroids = np.array([row["point"] for row in first], dtype=np.int64)
    simplex = Simplex.over(centroids)
    placed = materialize(_with_apexes(points, simplex))

    for _ in range(rounds):

        def totals(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            rows = matrix(batch, "point")
            cluster, _, _ = nearest(rows, matrix(batch, "apex"), centroids, simplex)
            sums = np.zeros((len(centroids), rows.shape[1] + 1), dtype=np.int64)
            np.add.at(sums, cluster, np.column_stack([np.ones(len(rows), np.int64), rows]))
            return sums

        sums = summed(placed, totals, (len(centroids), centroids.shape[1] + 1), "long")
        filled = sums[:, 0] > 0
        centroids = np.where(filled[:, None], sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance, _ = nearest(matrix(batch, "point"), matrix(batch, "apex"), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return placed.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark, data_dir: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 8 centroids in 10 rounds."""
    assigned, centroids = cluster_points(grid_points(embeddings(spark, data_dir), 1024, dimensions=64), 8, 10, "3")
    assigned = materialize(assigned)
    texts = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(texts, "cluster int, centroid string").select("cluster", F.sha2("centroid", 256).alias("centroid_sha256"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    of_cluster = inertia.join(named, "cluster").join(F.broadcast(total))
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
