"""Document fingerprints that add up: a sum of wide vectors, one hashed from each paragraph.

Paragraphs are the pieces between line feeds. Because the vectors are added modulo powers
of two, the order of the paragraphs doesn't matter, and a fingerprint is kept up to date by
adding the vector of a new paragraph or subtracting that of a deleted one.

A vector has two parts. Its ``exact`` lanes are uniformly random, so equal sums mean equal
paragraphs. Its ``likeness`` lanes are +1 or -1, so the angle between two sums estimates
which share of their paragraphs two texts have in common.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.texts import documents

EXACT_LANES = 8
EXACT_BITS = 32
LIKENESS_LANES = 64
LIKENESS_BITS = 16
N_QUANTILES = 128
MAX_PARTS = 8192


def _lanes(paragraph: Column) -> Column:
    """The vector of one paragraph: the exact lanes, then the likeness lanes."""
    low = F.lit((1 << EXACT_BITS) - 1)
    exact = F.array(*[F.xxhash64(F.lit(i), paragraph).bitwiseAND(low) for i in range(EXACT_LANES)])
    signs = F.xxhash64(F.lit(EXACT_LANES), paragraph)
    places = F.sequence(F.lit(0), F.lit(LIKENESS_LANES - 1))
    return F.concat(exact, F.transform(places, lambda i: F.getbit(signs, i).cast("long") * 2 - 1))


def _wrapped(lanes: Column) -> Column:
    """Each lane modulo its power of two; likeness lanes around zero."""
    half = 1 << (LIKENESS_BITS - 1)
    return F.transform(
        lanes,
        lambda x, i: F.when(i < EXACT_LANES, F.pmod(x, F.lit(1 << EXACT_BITS))).otherwise(F.pmod(x + half, F.lit(2 * half)) - half),
    )


def fingerprint(text: Column) -> Column:
    """The lanes of a text's fingerprint, as an array of longs; null counts as the empty text."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    zero = F.array_repeat(F.lit(0).cast("long"), EXACT_LANES + LIKENESS_LANES)
    return _wrapped(F.aggregate(paragraphs, zero, lambda total, p: F.zip_with(total, _lanes(p), lambda a, b: a + b)))


def combined(one: Column, other: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return _wrapped(F.zip_with(one, other, lambda a, b: a + b))


def without(whole: Column, part: Column) -> Column:
    """Fingerprint that is left of ``whole`` when the paragraphs of ``part`` are deleted."""
    return _wrapped(F.zip_with(whole, part, lambda a, b: a - b))


def hexadecimal(lanes: Column) -> Column:
    """A fingerprint as text of fixed width."""
    digits = F.transform(lanes, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << 32) - 1))), 8, "0"))
    cut = F.transform(digits, lambda d, i: F.when(i < EXACT_LANES, d).otherwise(F.substring(d, 9 - LIKENESS_BITS // 4, 8)))
    return F.lower(F.array_join(cut, ""))


def likeness(one: Column, other: Column) -> Column:
    """Between 0 and 1: 1 for equal fingerprints, else the cosine of the likeness lanes, cut off at 0."""

    def dot(a: Column, b: Column) -> Column:
        pairs = F.zip_with(*[F.slice(x, EXACT_LANES + 1, LIKENESS_LANES) for x in (a, b)], lambda x, y: x * y)
        return F.aggregate(pairs, F.lit(0).cast("long"), lambda total, x: total + x)

    lengths = F.sqrt(dot(one, one).cast("double")) * F.sqrt(dot(other, other).cast("double"))
    cosine = F.when(lengths > 0, dot(one, other) / lengths).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = 10_000) -> DataFrame:
    """(key, text, next_text): each row with the text of the row after it by ascending ``key``, an integer.

    The last row is followed by the first; null keys come first, and rows with the same key are
    ordered by their text. The keys are cut into ranges, and each range also gets a copy of the
    first row of the next one, so that no task sees more than its ranges.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    steps = [i / N_QUANTILES for i in range(1, N_QUANTILES)]
    total, low, high, cuts = rows.agg(F.count("*"), F.min("key"), F.max("key"), F.percentile_approx("key", steps)).first()
    parts = min(MAX_PARTS, max(4, -(-total // (N_QUANTILES * rows_per_range))))
    rows = rows.withColumn("range", _range_of(F.col("key"), sorted({low or 0, *(cuts or []), (high or 0) + 1}), parts))

    first = rows.groupBy("range").agg(F.min("key").alias("first"))
    around = Window.orderBy("range")
    anyone = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = first.select(F.lag("range", 1).over(around).alias("before"), F.max("range").over(anyone).alias("last"), "range")
    heads = heads.select("range", F.coalesce("before", "last").alias("into")).join(first, "range")
    # One small row for each range, so a million rows at most.
    heads = F.broadcast(heads)
    guests = rows.join(heads, (rows["range"] == heads["range"]) & rows["key"].eqNullSafe(heads["first"]))
    guests = guests.select("key", "text", F.col("into").alias("range"), F.lit(True).alias("guest"))
    following = Window.partitionBy("range").orderBy("guest", "key", "text")
    return (
        rows.withColumn("guest", F.lit(False))
        .unionByName(guests)
        .withColumn("next_text", F.lead("text").over(following))
        .where(~F.col("guest"))
        .select(F.col("key").alias(key), "text", "next_text")
    )


def _range_of(key: Column, cuts: list[int], parts: int) -> Column:
    """Number of the range that a key lies in: between which cuts, and in which of ``parts`` equal pieces there."""
    edges = F.lit(cuts).cast("array<long>")
    place = F.greatest(F.size(F.filter(edges, lambda cut: cut <= key)), F.lit(1))
    low, high = F.element_at(edges, place), F.element_at(edges, F.least(place + 1, F.lit(len(cuts))))
    piece = F.floor((key - low).cast("double") / F.greatest(high - low, F.lit(1)) * parts)
    return F.coalesce(place * parts + F.least(piece, F.lit(parts - 1)), F.lit(-1)).cast("long")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited text whose second half comes from the next document.

    Also says how like the fingerprint is to that of the edited text and of the next document.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half))
    rows = with_next_text(documents(spark, data_dir)).withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.withColumn("edited", edited).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"),
        fingerprint(F.col("edited")).alias("changed"),
        fingerprint(F.col("next_text")).alias("next"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hexadecimal(F.col("own")).alias("fingerprint"),
        hexadecimal(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
