"""Embedding vectors as integer points, and sums over all of them that stay small."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def embeddings(spark, data_dir: str) -> DataFrame:
    """The ``embeddings`` table below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def grid_points(vectors: DataFrame, scale: int, shift: int = 0, dimensions: int | None = None, column: str = "embedding") -> DataFrame:
    """(vec_id, point): every component as ``floor(scale * component) + shift``.

    Left out are null vectors, those with a null or non-finite component, and those without exactly
    ``dimensions`` components; by default, as many as the most frequent vectors have.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(column).isNotNull() & finite)
    if dimensions is None:
        sizes = kept.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n"))
        most = sizes.agg(F.max(F.struct("n", "size")).alias("most")).first()["most"]
        dimensions = most["size"] if most else 0
    point = F.transform(column, lambda x: F.floor(float(scale) * x.cast("double")) + F.lit(shift))
    return kept.where(F.size(column) == dimensions).select("vec_id", point.alias("point"))


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """An array column, whose arrays are all of one length, as a matrix with one row for each."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: Sequence[int], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``, a ``long`` or ``double`` array of the given shape.

    Tasks add up their batches first, so each sends no more than one array.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    result = np.zeros(int(np.prod(shape)), dtype=np.int64 if kind == "long" else np.float64)
    for cell, value in cells:
        result[cell] = value
    return result.reshape(shape)
