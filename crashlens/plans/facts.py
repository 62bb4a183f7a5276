"""Fact tables: the person-unit wide table and per-unit and per-crash summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators import keyed_counts, salted_inner_join
from crashlens.schema import UNIT_KEY

KEY = list(UNIT_KEY)

PERSON_FACT_COLUMNS = [
    "CRASH_ID",
    "UNIT_NBR",
    "PRSN_NBR",
    "PRSN_TYPE_ID",
    "PRSN_INJRY_SEV_ID",
    "PRSN_GNDR_ID",
    "PRSN_ETHNICITY_ID",
    "PRSN_AIRBAG_ID",
    "DRVR_LIC_TYPE_ID",
    "DRVR_ZIP",
]
UNIT_FACT_COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_HNR_FL"]


def person_unit_facts(
    persons: DataFrame, units: DataFrame, hot_share: float = 0.001, target_rows_per_split: int = 100_000
) -> DataFrame:
    """Every person row paired with every unit row of the same unit, columns from their own side.

    One crash can hold a large share of all person rows, concentrated on a
    few of its units. Unit keys holding at least ``hot_share`` of the person
    rows are split over several tasks by a salted join (see
    ``salted_inner_join``); all pairs are kept.
    """
    person_side = persons.select(*PERSON_FACT_COLUMNS, F.col("DEATH_CNT").alias("PRSN_DEATH_CNT"))
    unit_side = units.select(*KEY, *UNIT_FACT_COLUMNS, F.col("DEATH_CNT").alias("UNIT_DEATH_CNT"), "REPORTED_AT")
    pairs = salted_inner_join(
        person_side, unit_side, KEY, share=hot_share, min_rows=1000, target_rows_per_split=target_rows_per_split
    )
    return pairs.select(*PERSON_FACT_COLUMNS, "PRSN_DEATH_CNT", *UNIT_FACT_COLUMNS, "UNIT_DEATH_CNT", "REPORTED_AT")


PERSON_UNIT_FACTS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, p.PRSN_INJRY_SEV_ID, p.PRSN_GNDR_ID, p.PRSN_ETHNICITY_ID,
       p.PRSN_AIRBAG_ID, p.DRVR_LIC_TYPE_ID, p.DRVR_ZIP, p.DEATH_CNT AS PRSN_DEATH_CNT,
       u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.VEH_LIC_STATE_ID, u.VEH_COLOR_ID, u.VEH_HNR_FL,
       u.DEATH_CNT AS UNIT_DEATH_CNT, u.REPORTED_AT
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def unit_fact_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, endorsements: DataFrame, restrictions: DataFrame
) -> DataFrame:
    """One row per unit key of crash_units with its row counts in every unit-level table.

    Each table is reduced to one row per unit key before the joins, and all
    the reduced tables are partitioned by the same key, so the joins do not
    shuffle again.
    """
    base = keyed_counts(units, KEY, (), "unit_rows")
    people = (
        persons.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("person_rows"),
            F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == L.KILLED, F.lit(1))).alias("killed_person_rows"),
        )
    )
    charged = (
        charges.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("charge_rows"),
            F.count(F.when(L.is_speeding_charge(), F.lit(1))).alias("speeding_charge_rows"),
        )
    )
    endorsed = keyed_counts(endorsements, KEY, (), "endorsement_rows")
    restricted = keyed_counts(restrictions, KEY, (), "restriction_rows")
    joined = (
        base.join(people, KEY, "left")
        .join(charged, KEY, "left")
        .join(endorsed, KEY, "left")
        .join(restricted, KEY, "left")
    )
    counts = [
        "unit_rows",
        "person_rows",
        "killed_person_rows",
        "charge_rows",
        "speeding_charge_rows",
        "endorsement_rows",
        "restriction_rows",
    ]
    return joined.select(*KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


UNIT_FACT_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS unit_rows FROM crash_units
           WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL GROUP BY 1, 2),
p AS (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS person_rows,
             COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed_person_rows FROM crash_persons GROUP BY 1, 2),
c AS (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS charge_rows,
             COUNT(*) FILTER (WHERE CHARGE LIKE '%SPEED%') AS speeding_charge_rows FROM unit_charges GROUP BY 1, 2),
e AS (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS endorsement_rows FROM unit_endorsements GROUP BY 1, 2),
r AS (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS restriction_rows FROM unit_restrictions GROUP BY 1, 2)
SELECT u.CRASH_ID, u.UNIT_NBR, u.unit_rows,
       COALESCE(p.person_rows, 0) AS person_rows, COALESCE(p.killed_person_rows, 0) AS killed_person_rows,
       COALESCE(c.charge_rows, 0) AS charge_rows, COALESCE(c.speeding_charge_rows, 0) AS speeding_charge_rows,
       COALESCE(e.endorsement_rows, 0) AS endorsement_rows, COALESCE(r.restriction_rows, 0) AS restriction_rows
FROM u
LEFT JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
LEFT JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
LEFT JOIN e ON u.CRASH_ID = e.CRASH_ID AND u.UNIT_NBR = e.UNIT_NBR
LEFT JOIN r ON u.CRASH_ID = r.CRASH_ID AND u.UNIT_NBR = r.UNIT_NBR
"""


def crash_summary(reports: DataFrame, units: DataFrame, persons: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash found in reports or units: report presence, units, persons, deaths, damage rows."""
    reported = (
        reports.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID").distinct().withColumn("has_report", F.lit(True))
    )
    unit_keys = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.count_distinct("UNIT_NBR").alias("unit_keys"))
    )
    killed = F.col("PRSN_INJRY_SEV_ID") == L.KILLED
    people = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(
            F.count(F.lit(1)).alias("person_rows"),
            F.count(F.when(killed, F.lit(1))).alias("killed_person_rows"),
            F.sum(F.when(killed, F.col("DEATH_CNT"))).alias("killed_deaths"),
        )
    )
    damage = (
        damages.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(
            F.count(F.lit(1)).alias("damage_rows"),
            F.count(F.when(F.col("DAMAGED_PROPERTY").isNull(), F.lit(1))).alias("null_damage_rows"),
        )
    )
    crashes = reported.join(unit_keys, "CRASH_ID", "full_outer")
    joined = crashes.join(people, "CRASH_ID", "left").join(damage, "CRASH_ID", "left")
    zero = F.lit(0)
    return joined.select(
        "CRASH_ID",
        F.coalesce("has_report", F.lit(False)).alias("has_report"),
        *[
            F.coalesce(F.col(c), zero).cast("bigint").alias(c)
            for c in ["unit_keys", "person_rows", "killed_person_rows", "killed_deaths", "damage_rows", "null_damage_rows"]
        ],
    )


CRASH_SUMMARY_SQL = """
WITH ids AS (SELECT CRASH_ID FROM crash_reports WHERE CRASH_ID IS NOT NULL
             UNION SELECT CRASH_ID FROM crash_units WHERE CRASH_ID IS NOT NULL),
r AS (SELECT DISTINCT CRASH_ID FROM crash_reports),
u AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS unit_keys FROM crash_units GROUP BY 1),
p AS (SELECT CRASH_ID, COUNT(*) AS person_rows, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed_person_rows,
             SUM(DEATH_CNT) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed_deaths FROM crash_persons GROUP BY 1),
d AS (SELECT CRASH_ID, COUNT(*) AS damage_rows, COUNT(*) FILTER (WHERE DAMAGED_PROPERTY IS NULL) AS null_damage_rows
      FROM crash_damages GROUP BY 1)
SELECT ids.CRASH_ID, r.CRASH_ID IS NOT NULL AS has_report, COALESCE(u.unit_keys, 0) AS unit_keys,
       COALESCE(p.person_rows, 0) AS person_rows, COALESCE(p.killed_person_rows, 0) AS killed_person_rows,
       CAST(COALESCE(p.killed_deaths, 0) AS BIGINT) AS killed_deaths,
       COALESCE(d.damage_rows, 0) AS damage_rows, COALESCE(d.null_damage_rows, 0) AS null_damage_rows
FROM ids LEFT JOIN r ON ids.CRASH_ID = r.CRASH_ID LEFT JOIN u ON ids.CRASH_ID = u.CRASH_ID
LEFT JOIN p ON ids.CRASH_ID = p.CRASH_ID LEFT JOIN d ON ids.CRASH_ID = d.CRASH_ID
"""
