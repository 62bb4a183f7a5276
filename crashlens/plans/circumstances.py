"""What goes with citations and with severe crashes: test results, speeds, factors and words."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators import latest_per_key
from crashlens.plans.timeline import current_reports
from crashlens.schema import PERSON_KEY, UNIT_KEY

NO_FACTOR = ("NA", "NONE")
STATED_SPEEDS = r"(?i)([0-9]+)\s+MPH IN\s+([0-9]+)\s+MPH"


def charge_outcome_by_alcohol_result(persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Per alcohol test result: distinct persons, those charged, and their distinct charges."""
    tested = persons.select(*PERSON_KEY, "PRSN_ALC_RSLT_ID").distinct()
    per_person = charges.distinct().groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("n"))
    counts = tested.join(per_person, list(PERSON_KEY), "left").groupBy("PRSN_ALC_RSLT_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count("n").alias("charged_persons"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("charges"),
    )
    return counts.withColumn("charges_per_person", F.col("charges") / F.col("persons"))


CHARGE_OUTCOME_BY_ALCOHOL_RESULT_SQL = """
SELECT PRSN_ALC_RSLT_ID, COUNT(*) AS persons, COUNT(n) AS charged_persons, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS charges,
       COALESCE(SUM(n), 0) / CAST(COUNT(*) AS DOUBLE) AS charges_per_person
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_ALC_RSLT_ID FROM crash_persons) p
LEFT JOIN (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, COUNT(*) AS n FROM (SELECT DISTINCT * FROM unit_charges) GROUP BY ALL) c
  USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
GROUP BY PRSN_ALC_RSLT_ID
"""


def speeding_excess_severity(charges: DataFrame, units: DataFrame, band: int = 10) -> DataFrame:
    """Per band of miles per hour over the limit, as citations state it: units, and those with injuries or deaths.

    A charge such as ``52 MPH IN 35 MPH ZONE`` states an excess of 17. One with a number of
    more than nine digits states none. A unit counts once, with its largest excess and its current version.
    """
    speeds = [F.regexp_extract("CHARGE", STATED_SPEEDS, group).try_cast("bigint") for group in (1, 2)]
    driven, limit = (F.when(speed < 1_000_000_000, speed) for speed in speeds)
    excess = charges.select(*UNIT_KEY, (driven - limit).alias("excess")).groupBy(*UNIT_KEY).agg(F.max("excess").alias("excess"))
    counts = units.select(*UNIT_KEY, "REPORTED_AT", "TOT_INJRY_CNT", "DEATH_CNT")
    cited = latest_per_key(counts, UNIT_KEY, "REPORTED_AT").join(excess.where("excess IS NOT NULL"), list(UNIT_KEY))
    bands = cited.groupBy((F.floor(F.col("excess") / band) * band).cast("int").alias("excess_band")).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("TOT_INJRY_CNT") > 0).alias("injury_units"),
        F.count_if(F.col("DEATH_CNT") > 0).alias("fatal_units"),
    )
    return bands.withColumn("fatal_share", F.col("fatal_units") / F.col("units"))


SPEEDING_EXCESS_SEVERITY_SQL = r"""
WITH stated AS (
  SELECT CRASH_ID, UNIT_NBR, MAX(CAST(s[1] AS BIGINT) - CAST(s[2] AS BIGINT)) AS excess
  FROM (SELECT *, [regexp_extract(CHARGE, '(?i)([0-9]+)\s+MPH IN\s+([0-9]+)\s+MPH', 1),
                   regexp_extract(CHARGE, '(?i)([0-9]+)\s+MPH IN\s+([0-9]+)\s+MPH', 2)] AS s FROM unit_charges)
  WHERE s[1] <> '' GROUP BY 1, 2)
SELECT CAST(FLOOR(excess / 10) * 10 AS INTEGER) AS excess_band, COUNT(*) AS units,
       COUNT(*) FILTER (WHERE TOT_INJRY_CNT > 0) AS injury_units, COUNT(*) FILTER (WHERE DEATH_CNT > 0) AS fatal_units,
       COUNT(*) FILTER (WHERE DEATH_CNT > 0) / CAST(COUNT(*) AS DOUBLE) AS fatal_share
FROM stated JOIN (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT DESC) AS rn FROM crash_units) u
  USING (CRASH_ID, UNIT_NBR)
WHERE rn = 1 GROUP BY 1
"""


def narrative_words_by_severity(reports: DataFrame) -> DataFrame:
    """Per word of the current reports' narratives: crashes, fatal ones, and how far their share is above the usual.

    Words are unbroken runs of letters, whatever their case. ``lift`` is NULL
    if no crash with a narrative is fatal.
    """
    told = current_reports(reports, ["NARRATIVE", "CRASH_SEV_ID"]).where(F.col("NARRATIVE").isNotNull())
    fatal = F.coalesce(F.col("CRASH_SEV_ID") == L.KILLED, F.lit(False)).alias("fatal")
    found = F.transform(F.regexp_extract_all("NARRATIVE", F.lit(r"(\p{L}+)")), F.upper)
    words = told.select(F.explode(F.array_distinct(found)).alias("word"), fatal)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    usual = told.select(fatal).agg(F.avg(F.col("fatal").cast("int"))).scalar()
    shares = counts.withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    return shares.withColumn("lift", F.try_divide("fatal_share", usual))


NARRATIVE_WORDS_BY_SEVERITY_SQL = r"""
WITH told AS (
  SELECT NARRATIVE, COALESCE(CRASH_SEV_ID = 'KILLED', FALSE) AS fatal FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports)
  WHERE rn = 1 AND NARRATIVE IS NOT NULL),
words AS (
  SELECT unnest(list_distinct(list_transform(regexp_extract_all(NARRATIVE, '\p{L}+'), lambda w: upper(w)))) AS word, fatal FROM told)
SELECT word, COUNT(*) AS crashes, COUNT(*) FILTER (WHERE fatal) AS fatal_crashes, AVG(CAST(fatal AS INTEGER)) AS fatal_share,
       AVG(CAST(fatal AS INTEGER)) / NULLIF((SELECT AVG(CAST(fatal AS INTEGER)) FROM told), 0) AS lift
FROM words GROUP BY word
"""


def contributing_factor_sets(units: DataFrame, min_percent: int = 1) -> DataFrame:
    """Every set of contributing factors found together in at least ``min_percent`` of a hundred crashes.

    ``lift`` compares the share of crashes with that expected if the factors
    were independent. Factors come from the current versions of a crash's units.
    """
    slots = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"]
    current = latest_per_key(units.select(*UNIT_KEY, "REPORTED_AT", *slots), UNIT_KEY, "REPORTED_AT")
    factors = current.select("CRASH_ID", F.explode(F.array(*slots)).alias("factor"))
    known = F.when(~F.col("factor").isin(*NO_FACTOR), F.col("factor"))
    baskets = factors.select("CRASH_ID", known.alias("factor")).groupBy("CRASH_ID").agg(F.collect_set("factor").alias("items"))
    crashes = units.select("CRASH_ID").distinct().count()
    # Half a crash below the limit, because the share is rounded; the exact limit is applied after.
    share = max(0.0, (min_percent * crashes / 100 - 0.5) / max(crashes, 1))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.col("freq") * 100 >= min_percent * crashes)

    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("factor"), F.col("freq").alias("alone"))
    sets = found.select(F.array_sort("items").alias("items"), "freq")
    expected = sets.withColumn("factor", F.explode("items")).join(single, "factor").groupBy("items", "freq").agg(
        F.product(F.col("alone") / F.lit(crashes)).alias("expected")
    )
    return expected.select(
        F.array_join("items", " | ").alias("factors"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("crashes"),
        (F.col("freq") / F.lit(crashes) / F.col("expected")).alias("lift"),
    )
