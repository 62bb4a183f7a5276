"""Clustering and whitening of small vector tables with odd rows, against plain numpy on all rows at once."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from crashlens.llm import centroids, vectors, whitening

COLUMNS = "vec_id long, embedding array<float>, label int, point string, cluster string"


def _table(spark, n: int = 300, size: int = 64):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(n, size)) * rng.uniform(0.02, 0.2, size) + rng.integers(0, 3, n)[:, None] * 0.1).astype(np.float32).tolist()
    odd = [None, [], [0.5] * (size - 1), [0.5] * (size - 1) + [None], [0.5] * (size - 1) + [math.nan], [math.inf] * size]
    same = [rows[0], rows[0], [0.0] * size]
    return spark.createDataFrame([(i, v, None, "clash", None) for i, v in enumerate([*rows, *odd, *same])], COLUMNS), [*range(n), *range(n + 6, n + 9)]


def _points(table, scale: int, ids: list[int]) -> np.ndarray:
    values = {r.vec_id: r.embedding for r in table.collect()}
    return np.array([[math.floor(scale * x) for x in values[i]] for i in ids], dtype=np.int64)


def test_clusters_match_plain_rounds(spark, tmp_path):
    table, ids = _table(spark)
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    points = _points(table, 1024, ids)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centres = points[order[:8]]
    for _ in range(10):
        cluster = np.square(points[:, None] - centres[None]).sum(axis=2).argmin(axis=1)
        centres = np.array([points[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centres[c] for c in range(8)])
    distances = np.square(points[:, None] - centres[None]).sum(axis=2)
    cluster, distance = distances.argmin(axis=1), distances.min(axis=1)
    found = {r.vec_id: r for r in centroids.embedding_clusters(spark, str(tmp_path)).collect()}
    assert sorted(found) == ids
    for i, c, d in zip(ids, cluster.tolist(), distance.tolist(), strict=True):
        digest = hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()
        assert tuple(found[i]) == (i, c, d, distance[cluster == c].sum(), distance.sum(), digest)


def test_bounds_rule_out_most_centroids():
    rng = np.random.default_rng(5)
    centres = rng.integers(-4000, 4000, (40, 16))
    points = centres[rng.integers(0, 40, 2000)] + rng.integers(-300, 300, (2000, 16))
    simplex = centroids.Simplex.over(centres[:12])
    cluster, distance, compared = centroids.nearest(points, simplex.apexes(points), centres, simplex)
    distances = np.square(points[:, None] - centres[None]).sum(axis=2)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    assert compared < distances.size / 4


def test_pivots_in_one_plane_are_left_out():
    line = np.array([[0, 0, 0], [2, 0, 0], [5, 0, 0], [0, 3, 0], [0, 0, 0]])
    assert len(centroids.Simplex.over(line).pivots) == 3


@pytest.mark.parametrize("n", [1, 3])
def test_fewer_points_than_clusters(spark, n):
    points = spark.createDataFrame([(i, [i, 1]) for i in range(n)], "vec_id long, point array<long>")
    assigned, centres = centroids.cluster_points(points, 8, 2, "x")
    assert len(centres) == n and {r.distance for r in assigned.collect()} == {0}


def test_whitened_values_match_the_covariance(spark, tmp_path):
    table, ids = _table(spark)
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = _points(table, 64, ids) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    rows = x - sums / n
    values, directions = np.linalg.eigh(rows.T @ rows / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 32 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    deviation = np.square(n * x - sums).sum(axis=1)
    for component, part in found.groupby("component"):
        part = part.set_index("vec_id").loc[ids]
        expected = rows @ directions[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ part["whitened"])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-7)
        assert (part["deviation"] == deviation).all() and np.allclose(part["explained"], values[component - 1] / values.sum())


def test_directions_without_differences_have_no_component(spark):
    rng = np.random.default_rng(2)
    one, two = rng.integers(0, 50, (2, 100)).tolist()
    points = spark.createDataFrame([(i, [a, b, a + b, 7]) for i, (a, b) in enumerate(zip(one, two, strict=True))], "vec_id long, point array<long>")
    model = whitening.fit_whitening(points)
    assert len(model.variances) == 2 and whitening.identity_error(points, model, 4) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_any_difference(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).isEmpty()
    assert centroids.embedding_clusters(spark, str(tmp_path)).isEmpty()
    assert vectors.grid_points(vectors.embeddings(spark, str(tmp_path)), 1).count() == sum(v is not None for _, v in rows)
