"""Searches by likeness: reports whose narratives match some words, and VINs that differ in one character."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators import top_k_with_ties
from crashlens.plans.timeline import current_reports

WORD_FOLDERS = 64
VIN_LENGTH = 17
VIN_PARTS = ((1, 5), (6, 4), (10, 4), (14, 4))
NO_MAKE = ("NA", "UNKNOWN")
POSTING = "word string, CRASH_ID long, count long, length int"


def _words(text: str | Column) -> Column:
    """The runs of letters in a text, in upper case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)")), F.upper)


def _with_counts(narratives: DataFrame) -> DataFrame:
    """(CRASH_ID, length, word, count) from narratives given as ``words``: each word of one once.

    Equal words stand together once they are sorted, so they are counted where each run of them ends.
    No narrative waits for another one, and a task holds a single one at a time.
    """
    word = lambda place: F.get("words", place - 1)
    size = F.size("words")
    ordered = narratives.select("CRASH_ID", F.array_sort("words").alias("words"))
    ends = F.filter(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: word(i).isNotNull() & ~word(i).eqNullSafe(word(i + 1)))
    counted = F.transform("ends", lambda end, k: F.struct(word(end).alias("word"), (end - F.coalesce(F.get("ends", k - 1), F.lit(0))).cast("long").alias("count")))
    return ordered.withColumn("ends", ends).select("CRASH_ID", size.alias("length"), F.inline(counted))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def write_narrative_index(reports: DataFrame, path: str) -> None:
    """Write which crashes' narratives hold which words: (word, CRASH_ID, count, length), and totals beside it.

    Words are dealt to folders by their hash and sorted there, so a search opens few files and few blocks of
    them. Folders that grow large are shared by several tasks, as some words are in nearly every narrative.
    """
    told = current_reports(reports, ["NARRATIVE"]).where(F.col("NARRATIVE").isNotNull()).select("CRASH_ID", _words("NARRATIVE").alias("words"))
    dealt = _with_counts(told).withColumn("folder", _folder(F.col("word"))).hint("rebalance", "folder")
    dealt.sortWithinPartitions("folder", "word").write.mode("overwrite").partitionBy("folder").parquet(f"{path}/words")
    totals = told.agg(F.count("*").alias("narratives"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words"))
    totals.write.mode("overwrite").parquet(f"{path}/totals")


def search_narratives(spark: SparkSession, path: str, search: str, k: int) -> DataFrame:
    """The ``k`` crashes whose narratives match the words of ``search`` best by BM25, and those that tie with the last.

    Only the lists of these words are read from the index at ``path``.
    """
    found = spark.range(1).select(F.explode(F.array_distinct(_words(F.lit(search)))).alias("word")).select("word", _folder(F.col("word")).alias("folder")).collect()
    postings = spark.read.schema(f"{POSTING}, folder int").parquet(f"{path}/words")
    wanted = F.col("folder").isin([r["folder"] for r in found]) & F.col("word").isin([r["word"] for r in found])
    lists = postings.where(wanted).drop("folder")
    narratives, words = spark.read.schema("narratives long, words long").parquet(f"{path}/totals").first()
    in_narratives = lists.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (narratives - F.col("n") + 0.5) / (F.col("n") + 0.5))
    relative = F.col("length") / (words / narratives if words else math.inf)
    score = rarity * 2.2 * F.col("count") / (F.col("count") + 1.2 * (0.25 + 0.75 * relative))
    scores = lists.join(F.broadcast(in_narratives), "word").groupBy("CRASH_ID").agg(F.round(F.sum(score), 6).alias("score"))
    return top_k_with_ties(scores, "score", k, name="match_rank").select("CRASH_ID", "match_rank", "score")


NARRATIVE_SEARCH_SQL = r"""
WITH told AS (
  SELECT CRASH_ID, list_transform(regexp_extract_all(NARRATIVE, '\p{L}+'), lambda w: upper(w)) AS words FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports)
  WHERE rn = 1 AND NARRATIVE IS NOT NULL),
hits AS (
  SELECT CRASH_ID, word, len(words) AS length, len(list_filter(words, lambda w: w = word)) AS f
  FROM told, unnest(['ODOR', 'OF', 'ALCOHOLIC', 'BEVERAGE']) AS s(word) WHERE list_contains(words, word)),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS n FROM hits),
scores AS (
  SELECT CRASH_ID, round(SUM(ln(1 + (t.n - c.n + 0.5) / (c.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM counted c, (SELECT COUNT(*) AS n, AVG(len(words)) AS mean FROM told) t GROUP BY CRASH_ID)
SELECT CRASH_ID, CAST(RANK() OVER (ORDER BY score DESC) AS INTEGER) AS match_rank, score FROM scores QUALIFY match_rank <= 20
"""


def misread_vins(units: DataFrame) -> DataFrame:
    """Pairs of VINs that differ in one character, with how often each is recorded and whether a make is on both.

    Every VIN is entered once for each of four parts with that part left out. VINs that meet there differ only in
    that part, and those that still meet with one more place of it left out differ in nothing else. So no more of
    them meet than there are characters, whatever placeholders the table holds.
    """
    rows = units.where(F.char_length("VIN") == VIN_LENGTH).select("VIN", "CRASH_ID", "VEH_MAKE_ID")
    make = F.when(~F.col("VEH_MAKE_ID").isin(*NO_MAKE), F.col("VEH_MAKE_ID"))
    per_crash = rows.groupBy("VIN", "CRASH_ID").agg(F.collect_set(make).alias("makes"))
    vins = per_crash.groupBy("VIN").agg(F.count("CRASH_ID").alias("crashes"), F.array_distinct(F.flatten(F.collect_set("makes"))).alias("makes"))
    parts = [
        F.struct(F.lit(start).alias("start"), F.expr(f"concat(left(VIN, {start - 1}), substring(VIN, {start + size}))").alias("rest"), F.substring("VIN", start, size).alias("part"))
        for start, size in VIN_PARTS
    ]
    entries = vins.select(F.inline(F.array(*parts)))
    alike = entries.withColumn("n", F.count("*").over(Window.partitionBy("start", "rest"))).where("n > 1")
    places = alike.select("start", "rest", "part", F.explode(F.sequence(F.lit(1), F.char_length("part"))).alias("place")).select(
        "start",
        "rest",
        "place",
        F.expr("concat(left(part, place - 1), substring(part, place + 1))").alias("others"),
        F.expr("substring(part, place, 1)").alias("character"),
    )
    met = places.groupBy("start", "rest", "place", "others").agg(F.sort_array(F.collect_list("character")).alias("characters")).where(F.size("characters") > 1)
    first = met.select("*", F.explode("characters").alias("one"))
    pairs = first.select("*", F.explode("characters").alias("other")).where("one < other")

    def vin(character: str) -> Column:
        part = f"left(others, place - 1), {character}, substring(others, place)"
        return F.expr(f"concat(left(rest, start - 1), {part}, substring(rest, start))")

    named = pairs.select(vin("one").alias("vin_1"), vin("other").alias("vin_2"), (F.col("start") + F.col("place") - 1).alias("position"))
    one, other = (vins.select(F.col("VIN").alias(f"vin_{i}"), F.col("crashes").alias(f"crashes_{i}"), F.col("makes").alias(f"makes_{i}")) for i in (1, 2))
    same_make = F.arrays_overlap("makes_1", "makes_2").alias("same_make")
    return named.join(one, "vin_1").join(other, "vin_2").select("vin_1", "vin_2", "position", "crashes_1", "crashes_2", same_make)


MISREAD_VINS_SQL = """
WITH vins AS (
  SELECT VIN, COUNT(DISTINCT CRASH_ID) AS crashes,
         COALESCE(list(DISTINCT VEH_MAKE_ID) FILTER (WHERE VEH_MAKE_ID NOT IN ('NA', 'UNKNOWN')), []) AS makes
  FROM crash_units WHERE length(VIN) = 17 GROUP BY VIN),
entries AS (SELECT VIN, p AS position, VIN[:p - 1] || VIN[p + 1:] AS rest FROM vins, range(1, 18) AS r(p))
SELECT a.VIN AS vin_1, b.VIN AS vin_2, CAST(x.position AS INTEGER) AS position, a.crashes AS crashes_1, b.crashes AS crashes_2,
       list_has_any(a.makes, b.makes) AS same_make
FROM entries x JOIN entries y ON x.position = y.position AND x.rest = y.rest AND x.VIN < y.VIN
JOIN vins a ON a.VIN = x.VIN JOIN vins b ON b.VIN = y.VIN
"""
