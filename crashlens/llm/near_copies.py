"""Near-copies among documents: an exact Jaccard join on five-word shingles.

Two texts are linked when their sets of shingles have a similarity of 0.8 or more. Such sets
differ in few shingles for their size, which parity sketches make searchable:

* The shingle space is cut into parts, and the shingles of a set that fall into one part are
  XOR-ed together. A shingle changes one part only, so linked sets agree in most parts, and
  among the strongest parts of each, as many as they may differ in and one more, they
  share one (the pigeonhole principle). Those parts are the join keys.
* A sketch of 1024 parity bits has one bit flipped for each shingle. The bits in which two
  sketches differ never outnumber the shingles in which the sets differ, so most pairs that
  share a key are dismissed without looking at their texts.

Sets are compared within size bands, a set that may have a larger partner in the next band
being entered there too. From sets over 256 shingles on, keys and sketches see a hashed
share of the shingle space, with allowance for four standard deviations of what falls into it.

Each key first offers only pairs with the set that shares most, mostly the original of its copies, so a
thousand near-copies give a thousand pairs. Keys whose sets are still in different groups after
that are searched in full, each pair by the smallest key that it shares. Where such a key has very many
sets, it is passed over. Sets have a few spare keys, so that linked ones share that many more, and only
sets with more crowded keys than spare ones can be linked by crowded keys alone. For these, mostly copies with
changes of about a fifth, single shingles find the pairs: two linked sets share one among the few
that are rarest in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.texts import LOWER_CASE, blocks, documents, joined, materialize, mix, window_hashes, word_hashes
from crashlens.operators.components import connected_components

SHINGLE_WORDS = 5
BAND_SHINGLES = 128
SKETCH_WORDS = 16
DEVIATIONS = 4
COMMON_SETS = 128
SPARE_KEYS = 12
SENT_IDS = 500_000
# Hashes take several times the memory of their texts, and joins need most of an executor's.
BLOCK_BYTES = 1 << 19
_U = np.uint64


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    data, begins = joined(texts)
    words, first = word_hashes(LOWER_CASE[data], begins)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        width = min(SHINGLE_WORDS, b - a)
        sets.append(np.unique(window_hashes(words[a:b], width) + _U(width)) if width else np.empty(0, _U))
    return sets


def may_differ(size: int) -> int:
    """In how many shingles a set of this size can differ from any set linked to it."""
    return size // 4


def bands(size: int) -> tuple[int, int]:
    """The band of a set, a power of two in size, and that of the largest set linked to it."""
    return size.bit_length(), (size * 5 // 4).bit_length()


def band_keys(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The join keys of one set, and its spare ones: two linked sets have one more than that in common."""
    found = [_keys_in_band(shingles, band) for band in sorted({*bands(len(shingles))})]
    return np.concatenate([keys for keys, _ in found]), min(spare for _, spare in found)


def halvings(band: int) -> int:
    """How often a band halves the shingle space that it looks at."""
    return max(0, band - BAND_SHINGLES.bit_length())


def _keys_in_band(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    share = 2 ** halvings(band)
    seen, differ = shingles, may_differ(len(shingles))
    if share > 1:
        seen = shingles[shingles & _U(share - 1) == 0]
        differ = int(differ / share + DEVIATIONS * (differ / share) ** 0.5) + 1
    n_parts = min(2 ** (band - 1), 2 * BAND_SHINGLES)
    part = ((seen >> _U(32)) * _U(n_parts)) >> _U(32)
    first = np.flatnonzero(np.append(len(seen) > 0, part[1:] != part[:-1]))
    salt = mix(np.array([band], _U))
    parity = np.bitwise_xor.reduceat(mix(seen + salt), first) if len(first) else np.empty(0, _U)
    keys, strength = mix(parity + part[first]), np.diff(np.append(first, len(seen)))
    strongest = keys[np.lexsort((keys, -strength))[: differ + 1 + SPARE_KEYS]]
    if len(first) > differ:
        return strongest, len(strongest) - differ - 1
    # Too few parts for the pigeonhole principle: here single shingles are keys as well.
    return np.concatenate((strongest, np.sort(mix(seen ^ ~salt))[: differ + 1])), 0


def sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Parity bits of what the band sees of a set; each shingle flips one of them."""
    seen = shingles[shingles & _U(2 ** halvings(band) - 1) == 0]
    places = ((seen >> _U(20)) & _U(64 * SKETCH_WORDS - 1)).astype(np.int64)
    bits = np.bincount(places, minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view("<i8")


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, set_id, size, spare, keys, sketch, upper_sketch) for every row.

    ``set_id`` is the same for equal sets, and null for an empty set or a null ``doc_id``.
    ``upper_sketch`` is for the next size band, and null if no linked set is that large.
    """
    longs = T.ArrayType(T.LongType())
    fields = {"set_id": T.LongType(), "size": T.LongType(), "spare": T.IntegerType(), "keys": longs, "sketch": longs, "upper_sketch": longs}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, k) for n, k in fields.items())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text", BLOCK_BYTES):
                sets = shingle_sets(texts)
                named = [bool(len(s)) and ok for s, ok in zip(sets, part.column(0).is_valid().to_pylist(), strict=True)]
                keys = [band_keys(s) if n else (np.empty(0, _U), 0) for s, n in zip(sets, named, strict=True)]
                columns = [
                    pa.array([set_id(s) if n else None for s, n in zip(sets, named, strict=True)], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([spare for _, spare in keys], pa.int32()),
                    pa.array([k.view(np.int64) for k, _ in keys], pa.list_(pa.int64())),
                    pa.array([sketch(s, bands(len(s))[0]) for s in sets], pa.list_(pa.int64())),
                    pa.array([sketch(s, bands(len(s))[1]) if len({*bands(len(s))}) > 1 else None for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum() + _U(len(shingles))], _U)).view(np.int64)[0])


def shingles_of(docs: DataFrame) -> DataFrame:
    """(set_id, shingles) for every row."""

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch, "text", BLOCK_BYTES):
                sets = shingle_sets(texts)
                ids = pa.array([set_id(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"])

    return docs.select("text").mapInArrow(list_shingles, "set_id long, shingles array<long>")


def _may_be_linked(a: str, b: str) -> Column:
    """Whether sizes and sketches leave it open that two sets, given as structs, are linked."""
    small, large = F.least(F.col(f"{a}.size"), F.col(f"{b}.size")), F.greatest(F.col(f"{a}.size"), F.col(f"{b}.size"))
    band = {x: F.length(F.bin(F.col(f"{x}.size"))) for x in (a, b)}
    own = {x: F.when(band[x] < F.greatest(*band.values()), F.col(f"{x}.upper_sketch")).otherwise(F.col(f"{x}.sketch")) for x in (a, b)}
    differing = reduce(add, [F.bit_count(own[a][i].bitwiseXOR(own[b][i])) for i in range(SKETCH_WORDS)])
    halved = F.greatest(F.greatest(*band.values()) - BAND_SHINGLES.bit_length(), F.lit(0))
    expected = (small + large) / 9 / F.pow(F.lit(2.0), halved)
    return (5 * small >= 4 * large) & (differing <= expected + F.when(halved > 0, DEVIATIONS * F.sqrt(expected) + 1).otherwise(0))


def _texts_of(set_ids: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """One document for each of the sets: (doc_id, text). Few ids are sent to the texts; for more, the texts are shuffled."""
    wanted = materialize(set_ids.distinct().join(sets, "set_id").select("doc_id"))
    few = wanted.count() <= SENT_IDS
    return docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")


def linked_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose sets have a similarity of 0.8 or more."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), sets, docs)
    shingles = materialize(shingles_of(texts).dropDuplicates(["set_id"]))
    sided = pairs
    for side in ("a", "b"):
        sided = sided.join(shingles.select(F.col("set_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return sided.where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    """(set_id, component) for the sets in ``links``."""
    edges = links.select(F.explode(F.array("a", "b")).alias("set_id"), F.col("b").alias("via"))
    return connected_components(edges, "set_id", "via").select("set_id", "component")


def _shared_keys(keys: DataFrame) -> DataFrame:
    """(key, alike, set_id, pivot) for the keys that several sets have.

    Of keys that the same sets share, one is kept; ``alike`` is their number.
    ``pivot`` is the set of the key that shares its keys with most others.
    """
    by_key = keys.repartition("key")
    members = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("first"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("second"))
    repeated = by_key.groupBy("key").agg(members.alias("members")).where("members.n > 1")
    rows = materialize(by_key.join(repeated, "key"))
    kept = rows.groupBy("members").agg(F.min("key").alias("key"), (F.count("*") / F.first("members.n")).cast("long").alias("alike"))
    weights = rows.groupBy("set_id").agg(F.sum("members.n").alias("weight"))
    weighted = materialize(rows.select("key", "set_id").join(kept.drop("members"), "key").join(weights, "set_id"))
    pivots = weighted.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("most"))
    return weighted.select("key", "alike", "set_id").join(pivots.select("key", F.col("most.set_id").alias("pivot")), "key")


def _pairs_between_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a key, are in different groups so far, and may be linked."""
    grouped = shared.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    open_keys = grouped.join(mixed.where("low < high AND n > 2").select("key", "n"), "key")
    open_keys = materialize(open_keys.select("key", "n", "alike", "set_id", "component"))
    common = F.col("n") > COMMON_SETS
    crowded = open_keys.where(common).groupBy("set_id", "component").agg(F.sum("alike").alias("crowded"))
    left = crowded.join(sets, "set_id").where("crowded > of.spare").select("set_id", "component")
    return _pairs_of_keys(open_keys.where(~common), sets).unionByName(_pairs_of_rare_shingles(left, sets, docs)).distinct()


def _pairs_of_keys(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets in different groups by the smallest key that they share."""
    known = members.groupBy("set_id").agg(F.collect_list("key").alias("keys")).join(sets.drop("doc_id"), "set_id")
    rows = members.join(known, "set_id")
    one, other = (rows.select("key", F.struct("set_id", "component", "keys").alias(s), F.col("of").alias(f"of_{s}")) for s in ("a", "b"))
    apart = (F.col("a.component") < F.col("b.component")) & _may_be_linked("of_a", "of_b")
    smallest = one["key"] == F.array_min(F.array_intersect("a.keys", "b.keys"))
    pairs = one.join(other, (one["key"] == other["key"]) & apart & smallest)
    return pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))


def _pairs_of_rare_shingles(members: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that share one of the shingles that are rarest in each.

    Sets of sizes m and n are linked if they have 4/9 (m + n) shingles or more in common. With
    the shingles of each in one order, fewer than the rest of each stand before the first common one.
    """
    chosen = materialize(members)
    found = shingles_of(_texts_of(chosen.select("set_id"), sets, docs)).dropDuplicates(["set_id"]).join(chosen, "set_id")
    rows = found.select("set_id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("n", "shingle"))
    ranked = rows.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).withColumn("place", place).where("n > 1 AND place <= size div 5 + 1")
    ranked = materialize(ranked.select("shingle", F.struct("set_id", "component", "size", "place").alias("of")))
    small, large = ranked.withColumnRenamed("of", "a").where("a.place <= a.size div 9 + 1"), ranked.withColumnRenamed("of", "b")
    sizes = "(a.size < b.size OR a.size = b.size AND a.set_id < b.set_id) AND 5 * a.size >= 4 * b.size"
    places = " AND ".join(f"9 * ({x}.size - {x}.place + 1) >= 4 * (a.size + b.size)" for x in "ab")
    return small.join(large, "shingle").where(f"a.component != b.component AND {sizes} AND {places}").selectExpr("a.set_id AS a", "b.set_id AS b")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links. A document
    without words has no link. A row without ``doc_id`` has neither link nor component.
    """
    described = materialize(describe_sets(docs))
    named = described.where("set_id IS NOT NULL")
    details = F.struct("size", "spare", "sketch", "upper_sketch")
    sets = materialize(named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first(details).alias("of")))
    keys = named.select("set_id", "keys").dropDuplicates(["set_id"]).select("set_id", F.explode(F.array_distinct("keys")).alias("key"))
    shared = materialize(_shared_keys(keys))

    def of(side: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(side), F.col("of").alias(f"of_{side}"))

    stars = shared.where("set_id != pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()
    close = stars.join(of("a"), "a").join(of("b"), "b").where(_may_be_linked("of_a", "of_b")).select("a", "b")
    links = materialize(linked_pairs(materialize(close), sets, docs))
    groups = _groups(links)

    rest = materialize(_pairs_between_groups(shared, groups, sets, docs))
    if not rest.isEmpty():
        more = materialize(linked_pairs(rest, sets, docs))
        if not more.isEmpty():
            groups = _groups(links.unionByName(more))

    placed = sets.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = placed.join(smallest, "component").select("set_id", "component_id")
    alone = F.coalesce("component_id", "doc_id")
    return described.join(component, "set_id", "left").select("doc_id", F.col("size").alias("n_shingles"), alone.alias("component_id"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Group all documents that are near-copies of each other, directly or through others."""
    return near_copy_groups(documents(spark, data_dir))
