"""Data-quality checks and clean-ups over the raw crash tables.

The raw extract repeats rows, re-submits unit records, pads and re-cases
labels and writes ``NA`` for missing values. These jobs measure that (column
profiles, duplicate keys, orphaned persons, disagreeing death counts) and
produce cleaned groupings (charge texts, zip codes).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import labels as L
from crashlens.operators import count_per_key_with_nulls, latest_per_key, top_k_with_ties
from crashlens.operators.joins import join_null_safe
from crashlens.schema import PERSON_KEY, TABLE_NAMES, UNIT_KEY, schema_of

KEY = list(UNIT_KEY)

EDGE_WHITE_SPACE = f"^{L.WHITE_SPACE}|{L.WHITE_SPACE}$"


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Charge rows per normalised charge text, with a speeding flag.

    Trimming, collapsing inner white space and upper-casing make
    ``'  unsafe speed '`` and ``'UNSAFE SPEED'`` one group; NULL is one group
    whose flag is NULL.
    """
    normalised = charges.select(L.normalize_text("CHARGE").alias("charge_text"))
    counts = normalised.groupBy("charge_text").agg(F.count(F.lit(1)).alias("charge_rows"))
    return counts.select("charge_text", "charge_rows", F.col("charge_text").contains(L.SPEEDING_MARK).alias("is_speeding"))


CHARGE_TEXT_COUNTS_SQL = """
SELECT charge_text, COUNT(*) AS charge_rows, charge_text LIKE '%SPEED%' AS is_speeding
FROM (SELECT UPPER(REGEXP_REPLACE(REGEXP_REPLACE(CHARGE, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), '^ | $', '', 'g')) AS charge_text
      FROM unit_charges)
GROUP BY charge_text
"""


def driver_zip_clean_counts(persons: DataFrame) -> DataFrame:
    """Person rows per five-digit zip, and how many raw spellings map to each."""
    zips = persons.select(L.clean_zip("DRVR_ZIP").alias("clean_zip"), "DRVR_ZIP")
    return zips.groupBy("clean_zip").agg(
        F.count(F.lit(1)).alias("person_rows"), F.count_distinct("DRVR_ZIP").alias("raw_variants")
    )


DRIVER_ZIP_CLEAN_COUNTS_SQL = """
SELECT clean_zip, COUNT(*) AS person_rows, COUNT(DISTINCT DRVR_ZIP) AS raw_variants
FROM (SELECT DRVR_ZIP,
             CASE WHEN regexp_full_match(regexp_replace(DRVR_ZIP, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '[0-9]{5}') THEN regexp_replace(DRVR_ZIP, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')
                  WHEN regexp_full_match(regexp_replace(DRVR_ZIP, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '[0-9]{5}-[0-9]{4}') THEN SUBSTR(regexp_replace(DRVR_ZIP, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), 1, 5)
             END AS clean_zip
      FROM crash_persons)
GROUP BY clean_zip
"""


def _long_form(df: DataFrame, table: str) -> DataFrame:
    """One row per (column, value as text) of ``df``; ``is_text`` marks string columns."""
    schema = schema_of(table)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).cast("string").alias("value"),
            F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
        )
        for f in schema.fields
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select(F.lit(table).alias("table_name"), "e.*")


def column_quality_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs, exact ``NA`` texts, edge-padded texts and distinct values.

    All tables are turned into (table, column, value) rows and counted per
    value first, so repeated values (NULL, ``NA``, a dominant label) collapse
    on the map side; a second aggregation per column gives the profile. Text
    casts are one-to-one for the numeric and timestamp columns, so distinct
    counts compare them by value. Columns of an empty table still get a row.
    """
    long = None
    for name in TABLE_NAMES:
        part = _long_form(tables[name], name)
        long = part if long is None else long.unionByName(part)
    per_value = long.groupBy("table_name", "column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    text = F.col("is_text")
    profile = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(text & (value == L.NOT_AVAILABLE), F.col("n")).otherwise(0)).alias("na_count"),
        F.sum(F.when(text & value.rlike(EDGE_WHITE_SPACE), F.col("n")).otherwise(0)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
    )
    catalog = spark.createDataFrame(
        [(t, f.name) for t in TABLE_NAMES for f in schema_of(t).fields],
        "table_name string, column_name string",
    )
    joined = catalog.join(profile, ["table_name", "column_name"], "left")
    counts = ["rows", "null_count", "na_count", "padded_count", "distinct_count"]
    return joined.select(
        "table_name", "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def column_quality_profile_sql() -> str:
    """Reference SQL for ``column_quality_profile``, one UNION ALL branch per column."""
    parts = []
    for t in TABLE_NAMES:
        for f in schema_of(t).fields:
            c = f'"{f.name}"'
            if isinstance(f.dataType, T.StringType):
                na = f"COUNT(*) FILTER (WHERE {c} = 'NA')"
                pad = f"COUNT(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$'))"
            else:
                na = pad = "0"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) - COUNT({c}) AS null_count, CAST({na} AS BIGINT) AS na_count, "
                f"CAST({pad} AS BIGINT) AS padded_count, COUNT(DISTINCT {c}) AS distinct_count FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = column_quality_profile_sql()


def unit_key_duplicates(units: DataFrame) -> DataFrame:
    """Unit keys on two or more rows: rows, distinct ``REPORTED_AT`` versions and exact copies.

    Whole rows are de-duplicated first (one shuffle keyed by every column);
    the second aggregation per unit key then sees at most one row per
    distinct version.
    """
    distinct_rows = units.groupBy(*units.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*KEY).agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("REPORTED_AT").alias("versions"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_key.where(F.col("row_count") >= 2).select(
        *KEY,
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("row_count") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"),
    )


def _all_columns_sql(table: str) -> str:
    return ", ".join(f'"{f.name}"' for f in schema_of(table).fields)


UNIT_KEY_DUPLICATES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(DISTINCT REPORTED_AT) AS versions,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS exact_copies
FROM (SELECT {_all_columns_sql('crash_units')}, COUNT(*) AS n FROM crash_units GROUP BY ALL)
GROUP BY CRASH_ID, UNIT_NBR
HAVING SUM(n) >= 2
"""


def orphan_person_keys(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person keys whose (CRASH_ID, UNIT_NBR) has no crash_units row, with their row counts.

    The unit keys of persons are checked against crash_units first, one row
    per unit key, which gives the (usually small) set of orphaned units; the
    per-person counts are then semi-joined to that set. Neither join sees the
    many person rows of a heavily populated unit as one group. NULL keys never
    match a unit, so they are orphans.
    """
    per_person = persons.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    orphan_units = persons.select(*KEY).distinct().join(units.select(*KEY), KEY, "left_anti")
    return join_null_safe(per_person, orphan_units, KEY, "left_semi")


ORPHAN_PERSON_KEYS_SQL = """
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, COUNT(*) AS row_count
FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR
"""


def killed_person_keys(persons: DataFrame) -> DataFrame:
    """Distinct person keys with ``PRSN_INJRY_SEV_ID`` exactly ``KILLED`` (copies count once)."""
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select(*PERSON_KEY).distinct()


def death_count_mismatches(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes whose current units' deaths differ from their distinct killed persons."""
    current = latest_per_key(units.select(*KEY, "REPORTED_AT", "DEATH_CNT"), KEY, "REPORTED_AT")
    unit_deaths = (
        current.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("unit_deaths"))
    )
    killed = (
        killed_person_keys(persons)
        .where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("killed_persons"))
    )
    both = unit_deaths.join(killed, "CRASH_ID", "full_outer").select(
        "CRASH_ID",
        F.coalesce("unit_deaths", F.lit(0)).cast("bigint").alias("unit_deaths"),
        F.coalesce("killed_persons", F.lit(0)).cast("bigint").alias("killed_persons"),
    )
    return both.where(F.col("unit_deaths") != F.col("killed_persons")).withColumn(
        "difference", F.col("unit_deaths") - F.col("killed_persons")
    )


DEATH_COUNT_MISMATCHES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT DESC) AS rn
                 FROM crash_units) WHERE rn = 1),
ud AS (SELECT CRASH_ID, CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS unit_deaths FROM cur
       WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID),
kp AS (SELECT CRASH_ID, COUNT(*) AS killed_persons FROM
         (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
       WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID)
SELECT CRASH_ID, unit_deaths, killed_persons, unit_deaths - killed_persons AS difference FROM (
  SELECT COALESCE(ud.CRASH_ID, kp.CRASH_ID) AS CRASH_ID, COALESCE(unit_deaths, 0) AS unit_deaths,
         CAST(COALESCE(killed_persons, 0) AS BIGINT) AS killed_persons
  FROM ud FULL OUTER JOIN kp ON ud.CRASH_ID = kp.CRASH_ID)
WHERE unit_deaths <> killed_persons
"""


def crashes_missing_property_entry(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes of units with no damaged-property row, or with at least one NULL entry."""
    crashes = units.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID").distinct()
    per_crash = count_per_key_with_nulls(damages, "CRASH_ID", "DAMAGED_PROPERTY")
    joined = crashes.join(per_crash, "CRASH_ID", "left")
    kept = joined.where(F.col("rows").isNull() | (F.col("null_rows") > 0))
    return kept.select(
        "CRASH_ID",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("damage_rows"),
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_damage_rows"),
    )


CRASHES_MISSING_PROPERTY_ENTRY_SQL = """
SELECT u.CRASH_ID, COALESCE(d.damage_rows, 0) AS damage_rows, COALESCE(d.null_damage_rows, 0) AS null_damage_rows
FROM (SELECT DISTINCT CRASH_ID FROM crash_units WHERE CRASH_ID IS NOT NULL) u
LEFT JOIN (SELECT CRASH_ID, COUNT(*) AS damage_rows, COUNT(*) FILTER (WHERE DAMAGED_PROPERTY IS NULL) AS null_damage_rows
           FROM crash_damages GROUP BY CRASH_ID) d ON u.CRASH_ID = d.CRASH_ID
WHERE d.damage_rows IS NULL OR d.null_damage_rows > 0
"""


def report_severity_changes(reports: DataFrame) -> DataFrame:
    """Crashes whose lowest and highest report versions record different severities (NULL-safe)."""
    pair = F.struct("RPT_VERSION", "CRASH_SEV_ID")
    per_crash = reports.groupBy("CRASH_ID").agg(
        F.min(pair).alias("_first"), F.max(pair).alias("_last"), F.count_distinct("RPT_VERSION").alias("versions")
    )
    out = per_crash.select(
        "CRASH_ID",
        F.col("_first.CRASH_SEV_ID").alias("first_severity"),
        F.col("_last.CRASH_SEV_ID").alias("last_severity"),
        F.col("versions").cast("bigint").alias("versions"),
    )
    return out.where((F.col("versions") >= 2) & ~F.col("first_severity").eqNullSafe(F.col("last_severity")))


REPORT_SEVERITY_CHANGES_SQL = """
WITH v AS (SELECT CRASH_ID, MIN(RPT_VERSION) AS lo, MAX(RPT_VERSION) AS hi, COUNT(DISTINCT RPT_VERSION) AS versions
           FROM crash_reports GROUP BY CRASH_ID HAVING COUNT(DISTINCT RPT_VERSION) >= 2),
s AS (SELECT DISTINCT CRASH_ID, RPT_VERSION, CRASH_SEV_ID FROM crash_reports)
SELECT v.CRASH_ID, f.CRASH_SEV_ID AS first_severity, l.CRASH_SEV_ID AS last_severity, v.versions
FROM v JOIN s f ON f.CRASH_ID = v.CRASH_ID AND f.RPT_VERSION = v.lo
       JOIN s l ON l.CRASH_ID = v.CRASH_ID AND l.RPT_VERSION = v.hi
WHERE f.CRASH_SEV_ID IS DISTINCT FROM l.CRASH_SEV_ID
"""


def crash_units_current(units: DataFrame) -> DataFrame:
    """Current units table: per unit key the row with the greatest ``REPORTED_AT``."""
    return latest_per_key(units, KEY, "REPORTED_AT")


def crash_reports_current(reports: DataFrame) -> DataFrame:
    """Current reports table: per crash the row with the highest ``RPT_VERSION``."""
    return latest_per_key(reports, ["CRASH_ID"], "RPT_VERSION")


CRASH_UNITS_CURRENT_SQL = f"""
SELECT {_all_columns_sql('crash_units')} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT DESC) AS rn FROM crash_units)
WHERE rn = 1
"""

CRASH_REPORTS_CURRENT_SQL = f"""
SELECT {_all_columns_sql('crash_reports')} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports)
WHERE rn = 1
"""


def units_where_expression(units: DataFrame, expression: str = "VEH_HNR_FL = 'Y' AND TOT_INJRY_CNT > 0") -> DataFrame:
    """Unit rows for which a SQL boolean expression over the unit columns is true.

    The expression is resolved against the schema immediately, so an unknown
    column fails before any data is read; rows where it is false or NULL are
    dropped.
    """
    filtered = units.where(F.expr(expression))
    if filtered.schema != units.schema:
        raise ValueError(f"filter expression changed the row schema: {expression!r}")
    return filtered


UNITS_WHERE_EXPRESSION_SQL = "SELECT * FROM crash_units WHERE VEH_HNR_FL = 'Y' AND TOT_INJRY_CNT > 0"


def top_values_by_column(units: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent values (NULL included, ties kept) of the label columns the analyses rank on."""
    def stacked(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        return df.select(F.explode(F.array(*entries)).alias("e")).select(F.lit(table).alias("table_name"), "e.*")

    long = stacked(units, "crash_units", ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID"]).unionByName(
        stacked(persons, "crash_persons", ["DRVR_ZIP", "PRSN_ETHNICITY_ID"])
    )
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return top_k_with_ties(counts, "row_count", k, ["table_name", "column_name"], name="value_rank")


def _top_values_sql(table: str, column: str) -> str:
    return f"""
SELECT table_name, column_name, value, row_count, CAST(value_rank AS INTEGER) AS value_rank FROM (
  SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, COUNT(*) AS row_count,
         RANK() OVER (ORDER BY COUNT(*) DESC) AS value_rank
  FROM {table} GROUP BY {column})
WHERE value_rank <= 10"""


TOP_VALUES_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    [_top_values_sql("crash_units", c) for c in ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID"]]
    + [_top_values_sql("crash_persons", c) for c in ["DRVR_ZIP", "PRSN_ETHNICITY_ID"]]
)


def top_makes_per_state(units: DataFrame, k: int = 3) -> DataFrame:
    """Per licence state, the makes with rank at most ``k`` by current units (ties kept)."""
    current = crash_units_current(units.select(*KEY, "REPORTED_AT", "VEH_LIC_STATE_ID", "VEH_MAKE_ID"))
    counts = (
        current.where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )
    return top_k_with_ties(counts, "unit_count", k, ["VEH_LIC_STATE_ID"], name="make_rank")


TOP_MAKES_PER_STATE_SQL = f"""
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, unit_count, CAST(make_rank AS INTEGER) AS make_rank FROM (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, COUNT(*) AS unit_count,
         RANK() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY COUNT(*) DESC) AS make_rank
  FROM ({CRASH_UNITS_CURRENT_SQL}) WHERE VEH_MAKE_ID IS NOT NULL
  GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID)
WHERE make_rank <= 3
"""


def hit_and_run_share_by_make(units: DataFrame) -> DataFrame:
    """Per make: current motor-vehicle units, hit-and-run units among them, and their share."""
    current = crash_units_current(units.select(*KEY, "REPORTED_AT", "UNIT_DESC_ID", "VEH_MAKE_ID", "VEH_HNR_FL"))
    vehicles = current.where(F.col("UNIT_DESC_ID") == L.MOTOR_VEHICLE)
    counts = vehicles.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count(F.when(F.col("VEH_HNR_FL") == "Y", F.lit(1))).alias("hit_and_run")
    )
    return counts.withColumn("hnr_share", (F.col("hit_and_run") / F.col("units")).cast("double"))


HIT_AND_RUN_SHARE_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, COUNT(*) AS units, COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS hit_and_run,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / COUNT(*) AS hnr_share
FROM ({CRASH_UNITS_CURRENT_SQL}) WHERE UNIT_DESC_ID = 'MOTOR VEHICLE'
GROUP BY VEH_MAKE_ID
"""
