"""Exact copies among texts, found by merging sorted runs of digests in rounds.

Every partition starts with one run: the digests of its texts in order, each once, with the row that
stays and the number of rows. In each round, groups of sixteen runs exchange what they hold by one
digit of the digest, and each merges the sorted pieces that it receives. After as many rounds as the number of
runs has digits, equal digests are all in the same run. Copies are merged wherever they meet, so a text
on a third of all rows arrives anywhere as no more than one entry of each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.texts import documents, materialize

FAN = 16
LARGE_GROUPS = 1000


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbours with the same run, digest and length: the last one stays, and the sizes are added."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not rows.num_rows:
            continue
        changed = [pc.not_equal(rows.column(c)[1:], rows.column(c)[:-1]).to_numpy(zero_copy_only=False) for c in ("run", "digest", "length")]
        last = np.flatnonzero(np.append(np.logical_or.reduce(changed), True))
        sizes = np.add.reduceat(rows.column("size").to_numpy(), np.append(0, last[:-1] + 1))
        place = rows.schema.get_field_index("size")
        merged = rows.take(pa.array(last)).set_column(place, rows.schema.field(place), pa.array(sizes))
        held = merged.slice(len(last) - 1)
        yield merged.slice(0, len(last) - 1)
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, n_runs: int) -> DataFrame:
    """(digest, length, row, size) for each distinct text, from ``entries`` that also have a ``run`` below ``n_runs``.

    The greatest ``row`` stays.
    """
    order = ["run", "digest", "length", "row"]
    merged, width = entries.sortWithinPartitions(*order).mapInArrow(merge_sorted, entries.schema), 1
    while width < n_runs:
        digit = F.conv(F.substring(F.hex("digest"), len(f"{width:x}"), 1), FAN, 10).cast("long")
        own = F.floor(F.col("run") / width) % FAN
        exchanged = merged.withColumn("run", F.col("run") + (digit - own) * width)
        merged = exchanged.repartition("run").sortWithinPartitions(*order).mapInArrow(merge_sorted, entries.schema)
        width *= FAN
    return merged.drop("run")


def large_groups(groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` largest of ``groups``. Digests decide between equal sizes, so that it is the same ones in every run."""
    return groups.orderBy(F.desc("size"), "digest", "length").limit(most)


def copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if their bytes are; a null text is empty. The row with the greatest ``doc_id`` stays, null
    being the least. Of rows that share that id and the text, one stays.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("number")).alias("row"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("length"),
        )
    )
    n_runs = max(1, rows.rdd.getNumPartitions())
    entries = rows.select(F.spark_partition_id().cast("long").alias("run"), "digest", "length", "row", F.lit(1).cast("long").alias("size"))
    groups = materialize(merge_runs(entries, n_runs).withColumnRenamed("row", "keep"))

    # Large groups are few, so they are sent to their rows; the rows of the others meet their group by digest.
    # They are looked up twice, and a group that isn't the same both times would lose its rows or repeat them.
    large = large_groups(groups, LARGE_GROUPS)
    key = ["digest", "length"]
    sent = rows.join(F.broadcast(large), key, "left")
    others = sent.where("keep IS NULL").select("digest", "length", "row").join(groups, key)
    return sent.where("keep IS NOT NULL").unionByName(others).select(
        "row.doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row.number") == F.col("keep.number")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text. Ids must be unique; rows without one stay."""
    return docs.join(copy_groups(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_copies(spark, data_dir: str) -> DataFrame:
    """Group all documents with the same text."""
    return copy_groups(documents(spark, data_dir))
