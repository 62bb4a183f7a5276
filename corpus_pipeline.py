"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept. The first four return documents with
unchanged columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import near_copies, packing, quality_classifier, quality_rules, secrets
from crashlens.llm.texts import documents, labels
from crashlens.session import shared_root


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the byte network takes for junk."""
    return quality_classifier.keep_good(docs, quality_classifier.fit_quality(docs, labels(spark, data_dir)))


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that break the plain limits or have unusual rule statistics."""
    return quality_rules.keep_passing(docs, quality_rules.fit_rules(docs, labels(spark, data_dir)))


def _placed(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet files, with the place of each row there: the same in every scan, and no other row's."""
    return docs.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_place"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies: the smallest id, and of rows that share it the first.

    Rows without an id or without words aren't compared and stay. ``docs`` must be read from Parquet files.
    """
    placed = _placed(docs)
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_place.file", "_place.row"))
    groups = near_copies.near_copy_groups(placed.select(named.alias("doc_id"), "text"))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.struct("doc_id.file", "doc_id.row").alias("_place"))
    return placed.join(copies, "_place", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; a character count in ``n_chars`` follows."""
    cleaned = secrets.redact(docs, secrets.fit_detector(secrets.findings(docs)))
    if "n_chars" not in docs.columns:
        return cleaned
    length = F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return cleaned.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and say for each piece of one its ids, in which sequence it stands, and where there.

    A null text is empty and has one id, the closing one. The ids join the pieces once
    these are placed, so they don't travel through the packing. ``docs`` must be read from Parquet files.
    """
    placed = _placed(docs).select(F.struct("doc_id", "_place.file", "_place.row").alias("doc_id"), "text")
    packed = packing.pack(packing.cut_documents(placed, packing.tokenizer_path()))
    key = ["file", "row", "piece"]
    ids = packing.cut_documents(placed, packing.tokenizer_path(), with_ids=True).select("doc_id.file", "doc_id.row", "piece", "ids")
    pieces = packed.select("doc_id.*", *[c for c in packed.columns if c != "doc_id"])
    return pieces.join(ids, key).drop("file", "row")


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near-copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``; what each returns is kept in the shared folder."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
