"""Whole texts inside Spark tasks: bounded blocks of rows, and the words in them as 64-bit hashes.

A word is a run of characters other than ASCII white space. Everything works on UTF-8
bytes, where white space and the letters A-Z are single bytes, so no text is decoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import shared_root

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 512


def documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def labels(spark, data_dir: str) -> DataFrame:
    """The ``labels`` table below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so losing an executor costs nothing."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def labelled_sample(docs: DataFrame, marks: DataFrame, label: str, per_class: int, text: str = "text") -> DataFrame:
    """At most ``per_class`` texts of label 0 and of label 1, the same ones on every run: (text, label).

    ``marks`` holds ``doc_id`` and ``label``. Ids are chosen by their hash; where ids repeat
    in ``docs``, the result is still held to twice ``per_class`` rows.
    """
    known = marks.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.join(ids, "doc_id").select("text", "label").limit(2 * per_class)


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split a batch so that each part holds about ``max_bytes`` of text, or one longer text.

    Yields each part with its texts as UTF-8; a null text is empty.
    """
    values = batch.column(batch.schema.get_field_index(column))
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        part = values.slice(start, stop - start)
        yield batch.slice(start, stop - start), [t or b"" for t in part.cast(pa.large_binary()).to_pylist()]
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array with blanks around each, and where each text begins, with the end last."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), dtype=np.uint8)
    begins = 1 + np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    return data, begins


def word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``joined`` texts, and the index of each text's first word, with the end last."""
    blank = WHITE_SPACE[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, sizes = edges[0::2], edges[1::2] - edges[0::2]
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    hashes = mix(eights[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    live = np.flatnonzero(sizes > 8)
    done = 8
    while len(live) and done < _LONG_WORD:
        hashes[live] = mix(hashes[live] * _STEP + (eights[starts[live] + done] & _LOW_BYTES[np.minimum(sizes[live] - done, 8)]))
        done += 8
        live = live[sizes[live] > done]
    for i in live:
        rest = data[starts[i] + done : starts[i] + sizes[i]].tobytes()
        hashes[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(rest, digest_size=8).digest(), "little"))
    return mix(hashes + sizes.astype(np.uint64) * _STEP), np.searchsorted(starts, begins)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` successive words; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count].copy()
    for i in range(1, width):
        total = total * _STEP + words[i : i + count]
    return mix(total)
