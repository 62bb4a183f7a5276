"""Whitening of embeddings by a QR decomposition that needs only sums over the rows.

The centred rows A are never brought together. A pass over them adds up their Gram matrix,
whose Cholesky factor R makes the columns of A nearly orthonormal by a triangular solve. The first
Gram matrix may be too ill-conditioned to be factored, so a small shift is added to its
diagonal, and two further passes over the solved rows remove what that leaves. The factors' product
is the R of A = QR. It has the singular values and right singular vectors of A, and these are
the standard deviations and components, without the loss of precision of squaring A once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.texts import materialize
from crashlens.llm.vectors import embeddings, grid_points, matrix, summed

PASSES = 3
CONSTANT = 1e-8


@dataclass
class Whitening:
    """Sums of the fitted points, and the components with their variances, the largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, points: np.ndarray) -> np.ndarray:
        return centred(points, self.n, self.sums) @ (self.components / np.sqrt(self.variances)[:, None]).T


def centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Points less their mean; its whole part is taken off in whole numbers, so that nothing is rounded away."""
    whole = sums // n
    return (points - whole) - (sums - whole * n) / n


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution."""
    for factor in factors:
        found = np.empty_like(rows)
        for i in range(len(factor)):
            found[:, i] = (rows[:, i] - found[:, :i] @ factor[:i, i]) / factor[i, i]
        rows = found
    return rows


def fit_whitening(points: DataFrame) -> Whitening:
    """Fit on all of ``points`` (vec_id, point), whose points have the same number of components.

    Directions in which the points don't differ have no component. What comes to
    the driver are sums: as many numbers as a point has components, squared.
    """
    first = points.select("point").first()
    size = len(first["point"]) if first else 0
    if not size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(matrix(batch, "point").sum(axis=0), batch.num_rows)

    *sums, n = summed(points, counted, (size + 1,), "long")
    n, sums = int(n), np.array(sums)
    factors: list[np.ndarray] = []
    for number in range(PASSES):

        def gram(batch: pa.RecordBatch, factors: tuple[np.ndarray, ...] = tuple(factors)) -> np.ndarray:
            rows = solved(centred(matrix(batch, "point"), n, sums), list(factors))
            return rows.T @ rows

        total = summed(points, gram, (size, size), "double")
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps * np.trace(total)
        if not shift:
            return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
        factors.append(_factor(total, shift, shifted=number == 0))
    composed = np.linalg.multi_dot(factors[::-1])
    _, spreads, components = np.linalg.svd(composed)
    kept = spreads > CONSTANT * spreads[0]
    return Whitening(n, sums, components[kept], spreads[kept] ** 2 / n, float(np.square(spreads).sum() / n))


def _factor(gram: np.ndarray, shift: float, shifted: bool) -> np.ndarray:
    """The upper triangular Cholesky factor; a matrix that has none without a shift gets one."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def identity_error(points: DataFrame, model: Whitening, n_components: int) -> float:
    """How far the covariance of the whitened points is from the identity, at most in any entry."""
    size = min(n_components, len(model.variances))

    def gram(batch: pa.RecordBatch) -> np.ndarray:
        rows = model.apply(matrix(batch, "point"))[:, :size]
        return rows.T @ rows

    return float(np.abs(summed(points, gram, (size, size), "double") / model.n - np.eye(size)).max()) if size else 0.0


def whiten(points: DataFrame, model: Whitening, n_components: int) -> DataFrame:
    """(vec_id, deviation, whitened) with an array of up to ``n_components`` whitened values for each point.

    ``deviation`` is the squared distance from the mean, times the square of the number of points: a
    whole number, and null if it takes more than 64 bits.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch, "point")
                fits = np.square(centred(rows, model.n, model.sums)).sum(axis=1) * float(model.n) ** 2 < 2.0**62
                with np.errstate(over="ignore"):
                    deviation = np.square(rows * model.n - model.sums).sum(axis=1)
                values = pa.array(list(model.apply(rows)[:, :n_components]), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation, mask=~fits), values], ["vec_id", "deviation", "whitened"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(apply, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """Whiten all embeddings and return the first 32 components, a row for each."""
    points = materialize(grid_points(embeddings(spark, data_dir), 64, 1_000_000))
    model = fit_whitening(points)
    error = identity_error(points, model, 32)
    shares = ", ".join(repr(float(v / model.total_variance)) + "D" for v in model.variances[:32]) or "0D"
    return whiten(points, model, 32).selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)").selectExpr(
        "vec_id", "place + 1 AS component", f"{model.n}L AS n", "deviation", "whitened", f"array({shares})[place] AS explained", f"{error!r}D AS identity_error"
    )
