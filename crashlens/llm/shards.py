"""Training shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank divided by
the size of its source says how far into the source it comes; ordering all rows by that
fraction spreads every source evenly, so equal cuts of the order match the mixture. Each
source starts at an offset of its own below one rank, so that many small sources don't
gather at the same fraction.

No source and no stretch of the order is ever sorted in one task: ranks are counted in
buckets, and a bucket's first rank is the number of rows in the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.texts import documents, materialize

ROWS_PER_BUCKET = 50_000


def _numbered(rows: DataFrame, group: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Add ``place``, the 0-based place of each row in its group by bucket and then ``order``, and ``size``, the group's."""
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    offsets = counts.select(
        *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy(*group)).alias("size")
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("within", within).join(offsets, keys).withColumn("place", F.col("within") + F.col("before"))


def interleave(docs: DataFrame, key: str, source: str, n_shards: int, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` there.

    Shard sizes differ by one row at most, and slots count from 0 without gaps. The shuffle
    depends on ``key`` and ``seed`` alone. Null keys and a null source are values like any
    other; rows that are alike in every column are interchangeable. Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if c.lower() not in ("shard", "slot") and "map<" not in kind]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.xxhash64(F.col(source)).alias("source"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"),
        F.xxhash64(*hashable).alias("tie"),
    )
    total = rows.count()
    n_buckets = max(1024, -(-total // ROWS_PER_BUCKET))
    rows = rows.withColumn("bucket", F.pmod(F.shiftright("shuffled", 20), F.lit(n_buckets)))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / (1 << 20)
    ranked = materialize(
        _numbered(rows, ["source"], "bucket", ["shuffled", "tie"]).select(
            "row", "source", F.col("place").alias("rank"), ((F.col("place") + offset) / F.col("size")).alias("fraction")
        )
    )
    ranked = ranked.withColumn("bucket", F.floor(F.col("fraction") * n_buckets))
    placed = _numbered(ranked, [], "bucket", ["fraction", "source", "rank"])
    return cut_evenly(placed, total, n_shards).select("row.*", "shard", "slot")


def cut_evenly(placed: DataFrame, total: int, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows whose ``place`` counts from 0 to ``total`` less one."""
    shard = F.expr(f"CAST(place * {n_shards} div {max(total, 1)} AS INT)")
    first = F.expr(f"(CAST(shard AS BIGINT) * {total} + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("place") - first)


def write_shards(sharded: DataFrame, path: str, tasks_per_shard: int = 1) -> None:
    """Write one folder for each shard, its rows ordered by slot within ``tasks_per_shard`` files."""
    stretch = F.pmod(F.col("slot"), F.lit(tasks_per_shard))
    sharded.repartition("shard", stretch).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of equal row counts and equal source mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave(docs, "doc_id", "source", 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
