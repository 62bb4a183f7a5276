"""Person records for publication, in which nobody stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import clean_zip
from crashlens.operators.joins import join_null_safe
from crashlens.schema import PERSON_KEY

SHARED = ["PRSN_GNDR_ID", "PRSN_ETHNICITY_ID"]
PROFILE = ["zip_area", "age_from", *SHARED]


def _age_from(age: str, step: int) -> Column:
    return (F.floor(F.col(age) / step) * step).cast("int")


def release_levels(persons: DataFrame, at_least: int = 10) -> DataFrame:
    """Every person with the finest of four levels of detail at which ``at_least`` persons look alike.

    Level 1 gives the zip code and five years of age, level 2 three digits of it and ten years, level 3 twenty years
    alone, level 4 no age either; gender and ethnicity always stay. Persons who were published at a finer
    level don't hide others. ``detail_level`` is NULL for those who are left over.

    Persons alike at one level are alike at the next. So the levels are found on counts of level 1, of which there are
    no more than zip codes times ages, and then given to the persons.
    """
    known = persons.dropDuplicates(list(PERSON_KEY)).select(clean_zip().alias("zip_area"), _age_from("PRSN_AGE", 5).alias("age_from"), *SHARED, "PRSN_INJRY_SEV_ID")
    profiles = known.groupBy(*PROFILE).agg(F.count("*").alias("n")).withColumn("published", F.lit(None).cast("struct<detail_level:int,zip_area:string,age_from:int>"))
    no_zip, no_age = F.lit(None).cast("string"), F.lit(None).cast("int")
    shown = [
        (F.col("zip_area"), F.col("age_from")),
        (F.substring("zip_area", 1, 3), _age_from("age_from", 10)),
        (no_zip, _age_from("age_from", 20)),
        (no_zip, no_age),
    ]
    for level, (zip_area, age_from) in enumerate(shown, 1):
        alike = F.sum(F.when(F.col("published").isNull(), F.col("n"))).over(Window.partitionBy(zip_area, age_from, *SHARED))
        view = F.struct(F.lit(level).alias("detail_level"), zip_area.alias("zip_area"), age_from.alias("age_from"))
        profiles = profiles.withColumn("alike", alike).withColumn("published", F.coalesce("published", F.when(F.col("alike") >= at_least, view)))
    levelled = join_null_safe(known, profiles.select(*PROFILE, "published"), PROFILE)
    return levelled.select("published.detail_level", "published.zip_area", "published.age_from", *SHARED, "PRSN_INJRY_SEV_ID")


PERSON_PUBLIC_RELEASE_SQL = """
WITH persons AS (
  SELECT *, row_number() OVER () AS id,
         CASE WHEN regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN z[1:5] END AS zip
  FROM (SELECT *, regexp_replace(DRVR_ZIP, '^\\s+|\\s+$', '', 'g') AS z, ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR) AS rn FROM crash_persons)
  WHERE rn = 1),
one AS (SELECT *, COUNT(*) OVER (PARTITION BY zip, floor(PRSN_AGE / 5), PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS n1 FROM persons),
two AS (SELECT *, COUNT(*) OVER (PARTITION BY zip[1:3], floor(PRSN_AGE / 10), PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS n2 FROM one WHERE n1 < 10),
three AS (SELECT *, COUNT(*) OVER (PARTITION BY floor(PRSN_AGE / 20), PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS n3 FROM two WHERE n2 < 10),
four AS (SELECT *, COUNT(*) OVER (PARTITION BY PRSN_GNDR_ID, PRSN_ETHNICITY_ID) AS n4 FROM three WHERE n3 < 10)
SELECT 1 AS detail_level, zip AS zip_area, CAST(floor(PRSN_AGE / 5) * 5 AS INTEGER) AS age_from, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID FROM one WHERE n1 >= 10
UNION ALL SELECT 2, zip[1:3], CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER), PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID FROM two WHERE n2 >= 10
UNION ALL SELECT 3, NULL, CAST(floor(PRSN_AGE / 20) * 20 AS INTEGER), PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID FROM three WHERE n3 >= 10
UNION ALL SELECT 4, NULL, NULL, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID FROM four WHERE n4 >= 10
"""
