"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

An inserted document counts +1 and a deleted one -1, each with its tokens; a revised one is
deleted as it was and inserted as it is. Totals are sums of such changes, so no document is
ever counted again because of another. Each batch of changes is added up and committed as
one folder named after it. A batch that is committed already is left alone, so a job that
was stopped can simply be run again.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.texts import blocks, documents
from crashlens.llm.word_ids import WordIds
from crashlens.session import shared_root

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def counted(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(source, lang, tokenizer, n_tokens) for every row; a null text has no tokens.

    The tokenizer's version is its file's name without the ending.
    """
    version = os.path.basename(tokenizer_file).rsplit(".", 1)[0]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in KEYS] + [T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(tokenizer_file)
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                n_tokens = pa.array([len(ids) // 4 for ids in words.encode(texts)], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([version] * len(texts)), n_tokens], schema.names)

    return docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text").mapInArrow(count, schema)


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed totals of ``counted`` documents. Revised ones are in both: deleted as before, inserted as now."""
    signed = [d.withColumn("sign", F.lit(s)) for d, s in ((inserted, 1), (deleted, -1)) if d is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*KEYS).agg(F.sum("sign").alias("n_documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))


class TokenTotals:
    """Totals stored below ``path``, one folder for each batch. One job commits at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._at = lambda name: hadoop.Path(f"{self.path}/{name}")
        self._files = hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add a batch of ``changes``; returns False, and does nothing, if it is there already.

        The folder gets its final name once it is complete, so readers see all of it or nothing.
        """
        if not re.fullmatch(r"[A-Za-z0-9-]+", batch):
            raise ValueError("a batch is named by letters, digits and hyphens")
        if self._files.exists(self._at(f"batch={batch}")):
            return False
        written = f"_unfinished-{uuid.uuid4().hex}"
        signed.write.parquet(f"{self.path}/{written}")
        if not self._files.rename(self._at(written), self._at(f"batch={batch}")):
            raise RuntimeError(f"batch {batch} could not be committed")
        return True

    def read(self) -> DataFrame:
        """Totals over all batches; groups whose documents are all deleted are left out."""
        if not self._files.exists(self._at(".")) or not self._files.globStatus(self._at("batch=*")):
            return self.spark.createDataFrame([], TOTALS)
        stored = self.spark.read.schema(TOTALS).parquet(f"{self.path}/batch=*")
        totals = stored.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("n_documents", "n_tokens")])
        return totals.where("n_documents != 0 OR n_tokens != 0")


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Commit all documents as one batch of inserts to new totals, and return these."""
    totals = TokenTotals(spark, f"{shared_root(spark)}/token-totals-{uuid.uuid4().hex}")
    totals.commit("documents", changes(counted(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))
    return totals.read()
