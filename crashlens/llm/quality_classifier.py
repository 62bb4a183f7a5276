"""Quality of whole documents, as a small convolutional network over their bytes sees it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.byte_network import ByteNetwork
from crashlens.llm.texts import blocks, documents, labelled_sample, labels


def fit_quality(docs: DataFrame, marks: DataFrame, per_class: int = 2000) -> ByteNetwork:
    """Learn what ``marks.quality`` says, from at most ``per_class`` documents of either quality.

    A good document wrongly rejected is worth more than a bad one kept, so the good class
    has 70 percent of the weight. If a class has no document, every text scores 0.5.
    """
    rows = sorted(labelled_sample(docs, marks, "quality", per_class).collect())
    network = ByteNetwork()
    if len({r["label"] for r in rows}) < 2:
        network.weights["out"][:] = 0
        return network
    return network.fit([r["text"].encode() for r in rows], np.array([r["label"] for r in rows]), weigh=0.7)


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; the score is near 1 for good texts, and a null text counts as empty."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(network.probabilities(texts))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def keep_good(docs: DataFrame, network: ByteNetwork, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                yield part.filter(pa.array(network.probabilities(texts) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold kept apart from learning: the CRC-32 of its id's digits decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Score every document with a network that saw no label of the held-out third."""
    docs = documents(spark, data_dir)
    network = fit_quality(docs, labels(spark, data_dir).where(~held_out(3, 1)))
    return score_documents(docs, network).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
