"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. The pieces are packed in
rounds: each task packs its share best-fit, the fullest bin that still has room taking the
next piece. Nearly full bins are done; the others come back as items of the next round,
dealt anew to fewer tasks, where their gaps meet. A task holds a bounded number of items, so
the rounds end either in a single task or when they no longer save bins.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.texts import blocks, documents, materialize
from crashlens.llm.word_ids import WordIds

SEQUENCE_LENGTH = 4096
END_ID = 1


def tokenizer_path() -> str:
    """The default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_documents(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the pieces of each document's token ids, ``end_id`` closing it.

    A null text is empty and so has one id. With ``with_ids``, a column ``ids`` holds the ids of the piece.
    """
    kinds = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, k) for n, k in kinds.items())])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    step = 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds.of(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            for part, texts in blocks(batch, "text", max_bytes=1 << 20):
                encoded = [ids + end for ids in words.encode(texts)]
                places = [(i, at) for i, ids in enumerate(encoded) for at in range(0, len(ids), step)]
                pieces = [encoded[i][at : at + step] for i, at in places]
                columns = [
                    part.column(0).take(pa.array([i for i, _ in places], pa.int64())),
                    pa.array([at // step for _, at in places], pa.int32()),
                    pa.array([at // 4 for _, at in places], pa.int64()),
                    pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(p, dtype="<i4") for p in pieces], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: the largest items first, each into the fullest bin that has room for it."""
    bins, opened = np.empty(len(sizes), dtype=np.int64), 0
    rooms: list[int] = []
    with_room: dict[int, list[int]] = {}
    for i in np.argsort(-sizes, kind="stable"):
        size, at = int(sizes[i]), bisect_left(rooms, int(sizes[i]))
        if at < len(rooms):
            room = rooms[at]
            bins[i] = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            room, bins[i], opened = capacity, opened, opened + 1
        if room > size:
            if room - size not in with_room:
                insort(rooms, room - size)
            with_room.setdefault(room - size, []).append(int(bins[i]))
    return bins


def merge_items(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack items (``size``, their ``members`` and those members' ``offsets``) into bins of the same columns."""
    items = items.combine_chunks()
    sizes = items["size"].to_numpy()
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(sizes[order])
    totals = np.bincount(bins, weights=sizes).astype(np.int64)
    starts = ends - sizes[order] - (np.cumsum(totals) - totals)[bins[order]]
    counts = pc.list_value_length(items["members"]).to_numpy()[order]
    lists = np.concatenate(([0], np.cumsum(np.bincount(bins[order], weights=counts)))).astype(np.int32)
    members, offsets = (pc.list_flatten(items[c].take(pa.array(order))).combine_chunks() for c in ("members", "offsets"))
    moved = pa.array(offsets.to_numpy(zero_copy_only=False) + np.repeat(starts, counts))
    return pa.RecordBatch.from_arrays(
        [pa.array(totals), pa.ListArray.from_arrays(lists, members), pa.ListArray.from_arrays(lists, moved)], ["size", "members", "offsets"]
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, items_per_task: int = 50_000, nearly_full: float = 0.998) -> DataFrame:
    """Every row of ``pieces`` with its ``sequence_id`` and its ``offset`` there; ``length`` is its size.

    Offsets leave no gaps, and no sequence is longer than ``capacity``. Columns of ``pieces``
    named ``sequence_id`` or ``offset`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    items = materialize(
        pieces.select(
            F.col("length").cast("long").alias("size"),
            F.array(F.struct(*kept)).alias("members"),
            F.array(F.lit(0).cast("long")).alias("offsets"),
        )
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(b.num_rows for b in held):
            yield merge_items(pa.Table.from_batches(held), capacity)

    done, waiting, turn = [], items.count(), 0
    while waiting:
        tasks = -(-waiting // items_per_task)
        dealt = items.repartition(tasks, F.xxhash64(F.lit(turn), "size", F.hash("members")))
        bins = materialize(dealt.mapInArrow(merge, items.schema))
        open_bins = bins.where(F.col("size") < nearly_full * capacity)
        left = open_bins.count()
        if tasks == 1 or left > 0.95 * waiting:
            done.append(bins)
            break
        done.append(bins.where(F.col("size") >= nearly_full * capacity))
        items, waiting, turn = open_bins, left, turn + 1
    packed = reduce(DataFrame.unionByName, done or [items]).withColumn("sequence_id", F.monotonically_increasing_id())
    zipped = packed.select("sequence_id", F.explode(F.arrays_zip("members", "offsets")).alias("at"))
    return zipped.select("at.members.*", "sequence_id", F.col("at.offsets").alias("offset"))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack(cut_documents(documents(spark, data_dir), tokenizer_path()))
