"""The ten crash analyses and the intermediate results they are built from.

Each function takes the tables it reads as DataFrames and returns a lazy
DataFrame; constants are keyword arguments with the standard defaults. Joins
between person rows and unit rows count *pairs*: an exact copy or a
re-submitted version on either side multiplies the pairs, exactly as a plain
join of the raw rows would. The pair counts are computed from per-key row
counts on the person (or charge) side, joined to the raw unit rows (see
``crashlens.operators.pairs``): the same numbers without materialising the
join and without one task receiving the whole of a heavily skewed crash.

Every analysis has a reference query in SQL (the ``*_SQL`` constants) written
as the plain join it replaces; tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators import (
    count_distinct_values,
    count_per_key_with_nulls,
    count_rows,
    desc_then_label,
    keyed_counts,
    most_frequent,
    pair_weights,
    rank_slice,
    semi_join_values,
    sum_or_zero,
    sum_pairs,
    top_k,
    top_k_with_ties,
    top_per_group,
)
from crashlens.schema import UNIT_KEY

KEY = list(UNIT_KEY)

_CARS_SQL = "('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'PICKUP', 'POLICE CAR/TRUCK', 'SPORT UTILITY VEHICLE', 'TRUCK')"
_ALCOHOL_SQL = "('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')"
_SEVERE_SQL = "('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')"


# --- fatalities -------------------------------------------------------------------------------


def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes whose killed male persons' ``DEATH_CNT`` sums to more than ``more_than``.

    Rows are taken as given, so a copied row adds its deaths again; NULL
    ``DEATH_CNT`` is skipped and a crash with only NULLs has no total.
    """
    killed_males = persons.where((F.col("PRSN_INJRY_SEV_ID") == L.KILLED) & (F.col("PRSN_GNDR_ID") == L.MALE))
    totals = killed_males.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("bigint").alias("total_male_deaths"))
    return totals.where(F.col("total_male_deaths") > more_than)


def male_fatality_crash_count(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Number of crashes returned by ``male_fatality_crashes`` (one row, ``crash_count``)."""
    return count_rows(male_fatality_crashes(persons, more_than), "crash_count")


MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, CAST(SUM(DEATH_CNT) AS BIGINT) AS total_male_deaths
FROM crash_persons
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID
HAVING SUM(DEATH_CNT) > 2
"""

MALE_FATALITY_CRASH_COUNT_SQL = f"SELECT COUNT(*) AS crash_count FROM ({MALE_FATALITY_CRASHES_SQL})"


# --- two-wheelers -----------------------------------------------------------------------------


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Unit rows whose body style is a two-wheeler, copies and versions included."""
    return count_rows(units.where(L.is_two_wheeler()), "vehicle_count")


def multi_two_wheeler_crashes(units: DataFrame, more_than: int = 1) -> DataFrame:
    """Crashes (NULL being one) with more than ``more_than`` two-wheeler unit rows."""
    counts = units.where(L.is_two_wheeler()).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("vehicle_count"))
    return counts.where(F.col("vehicle_count") > more_than)


TWO_WHEELER_COUNT_SQL = """
SELECT COUNT(*) AS vehicle_count FROM crash_units
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

MULTI_TWO_WHEELER_CRASHES_SQL = """
SELECT CRASH_ID, COUNT(*) AS vehicle_count FROM crash_units
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
GROUP BY CRASH_ID HAVING COUNT(*) > 1
"""


# --- person/unit pair analyses -----------------------------------------------------------------


def top_makes_fatal_no_airbag(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes of cars paired with a killed driver whose airbag did not deploy.

    ``VEH_MAKE_COUNT`` counts pairs with a non-NULL make, so a NULL-make group
    scores 0. Ties at the cut go to the smaller make label.
    """
    drivers = persons.where(
        (F.col("PRSN_INJRY_SEV_ID") == L.KILLED)
        & (F.col("PRSN_AIRBAG_ID") == L.NOT_DEPLOYED)
        & (F.col("PRSN_TYPE_ID") == L.DRIVER)
    )
    cars = units.where(L.is_car())
    pairs = pair_weights(cars.select(*KEY, "VEH_MAKE_ID"), keyed_counts(drivers, KEY, (), "_p"), KEY, None, "_p")
    per_make = sum_pairs(pairs, ["VEH_MAKE_ID"], "VEH_MAKE_COUNT", when=F.col("VEH_MAKE_ID").isNotNull())
    return top_k(per_make, desc_then_label("VEH_MAKE_COUNT", "VEH_MAKE_ID"), k)


TOP_MAKES_FATAL_NO_AIRBAG_SQL = f"""
SELECT u.VEH_MAKE_ID, COUNT(u.VEH_MAKE_ID) AS VEH_MAKE_COUNT
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND p.PRSN_TYPE_ID = 'DRIVER'
  AND u.VEH_BODY_STYL_ID IN {_CARS_SQL}
GROUP BY u.VEH_MAKE_ID
ORDER BY VEH_MAKE_COUNT DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


def licensed_hit_and_run_count(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a driver holding a ``DRIVER LICENSE`` and a hit-and-run unit row of the same unit."""
    drivers = persons.where((F.col("DRVR_LIC_TYPE_ID") == L.DRIVER_LICENSE) & (F.col("PRSN_TYPE_ID") == L.DRIVER))
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    pairs = pair_weights(hit_and_run.select(*KEY), keyed_counts(drivers, KEY, (), "_p"), KEY, None, "_p")
    return sum_or_zero(pairs, F.col("pairs"), "vehicle_count")


LICENSED_HIT_AND_RUN_COUNT_SQL = """
SELECT COUNT(*) AS vehicle_count
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE' AND p.PRSN_TYPE_ID = 'DRIVER' AND u.VEH_HNR_FL = 'Y'
"""


def top_state_non_female(persons: DataFrame, units: DataFrame, k: int = 1) -> DataFrame:
    """The licence state with the most pairs of non-female persons (gender not NULL) and their units."""
    persons_kept = persons.where(F.col("PRSN_GNDR_ID") != L.FEMALE)
    pairs = pair_weights(units.select(*KEY, "VEH_LIC_STATE_ID"), keyed_counts(persons_kept, KEY, (), "_p"), KEY, None, "_p")
    per_state = sum_pairs(pairs, ["VEH_LIC_STATE_ID"], "VEH_LIC_STATE_COUNT", when=F.col("VEH_LIC_STATE_ID").isNotNull())
    return top_k(per_state, desc_then_label("VEH_LIC_STATE_COUNT", "VEH_LIC_STATE_ID"), k)


TOP_STATE_NON_FEMALE_SQL = """
SELECT u.VEH_LIC_STATE_ID, COUNT(u.VEH_LIC_STATE_ID) AS VEH_LIC_STATE_COUNT
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_GNDR_ID <> 'FEMALE'
GROUP BY u.VEH_LIC_STATE_ID
ORDER BY VEH_LIC_STATE_COUNT DESC, VEH_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""


def makes_by_casualty_rank(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at places ``first``..``last`` by total injuries plus deaths.

    A row with either count NULL contributes nothing; a make with no
    contributing row has a NULL total and sorts last.
    """
    casualties = (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).cast("bigint")
    per_make = units.groupBy("VEH_MAKE_ID").agg(F.sum(casualties).alias("total_injuries"))
    return rank_slice(per_make, desc_then_label("total_injuries", "VEH_MAKE_ID"), first, last, "row_num")


MAKES_BY_CASUALTY_RANK_SQL = """
SELECT VEH_MAKE_ID, total_injuries, CAST(row_num AS INTEGER) AS row_num FROM (
  SELECT VEH_MAKE_ID, total_injuries,
         ROW_NUMBER() OVER (ORDER BY total_injuries DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS row_num
  FROM (SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS total_injuries
        FROM crash_units GROUP BY VEH_MAKE_ID))
WHERE row_num BETWEEN 3 AND 5
"""


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style (``NA``, ``UNKNOWN`` and NULL dropped), the ethnicity paired with it most often."""
    styled = units.where(F.col("VEH_BODY_STYL_ID").isNotNull() & ~F.col("VEH_BODY_STYL_ID").isin("NA", "UNKNOWN"))
    pairs = pair_weights(
        styled.select(*KEY, "VEH_BODY_STYL_ID"), keyed_counts(persons, KEY, ["PRSN_ETHNICITY_ID"], "_p"), KEY, None, "_p"
    )
    counts = sum_pairs(pairs, ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], "ethnicity_count")
    best = top_per_group(counts, ["VEH_BODY_STYL_ID"], desc_then_label("ethnicity_count", "PRSN_ETHNICITY_ID"))
    return best.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "ethnicity_count")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, ethnicity_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY ethnicity_count DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS pos
  FROM (SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS ethnicity_count
        FROM crash_units u JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
        WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN')
        GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID))
WHERE pos = 1
"""


def alcohol_cars(units: DataFrame) -> DataFrame:
    """Car unit rows with an alcohol contributing factor in either slot."""
    return units.where(L.is_car() & L.has_alcohol_factor())


def alcohol_car_count(units: DataFrame) -> DataFrame:
    """Number of ``alcohol_cars`` rows, before any person join."""
    return count_rows(alcohol_cars(units), "vehicle_count")


ALCOHOL_CAR_COUNT_SQL = f"""
SELECT COUNT(*) AS vehicle_count FROM crash_units
WHERE VEH_BODY_STYL_ID IN {_CARS_SQL}
  AND (CONTRIB_FACTR_1_ID IN {_ALCOHOL_SQL} OR CONTRIB_FACTR_2_ID IN {_ALCOHOL_SQL})
"""


def top_alcohol_zip_codes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver zips, as written, among persons of alcohol-involved cars (NULL zips dropped)."""
    zips = persons.where(F.col("DRVR_ZIP").isNotNull())
    pairs = pair_weights(alcohol_cars(units).select(*KEY), keyed_counts(zips, KEY, ["DRVR_ZIP"], "_p"), KEY, None, "_p")
    per_zip = sum_pairs(pairs, ["DRVR_ZIP"], "count")
    return top_k(per_zip, desc_then_label("count", "DRVR_ZIP"), k)


TOP_ALCOHOL_ZIP_CODES_SQL = f"""
SELECT p.DRVR_ZIP, COUNT(*) AS count
FROM crash_units u JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IN {_CARS_SQL}
  AND (u.CONTRIB_FACTR_1_ID IN {_ALCOHOL_SQL} OR u.CONTRIB_FACTR_2_ID IN {_ALCOHOL_SQL})
  AND p.DRVR_ZIP IS NOT NULL
GROUP BY p.DRVR_ZIP
ORDER BY count DESC, DRVR_ZIP ASC
LIMIT 5
"""


# --- damage and insurance ----------------------------------------------------------------------


def insured_severe_pairs(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Per insured, severely damaged unit row: how many of its unit-damage pairs lack a property entry.

    A unit pairs with every damage row of its crash, or once with an empty
    row when the crash has none (always so for a NULL ``CRASH_ID``). Only
    pairs whose ``DAMAGED_PROPERTY`` is NULL are kept, so ``pair_rows`` is 1
    for a crash without damage rows and the number of NULL-property rows
    otherwise. Damage rows are first reduced to one row per crash.
    """
    kept_units = units.where(L.is_severe_damage() & L.is_insured()).select("CRASH_ID")
    per_crash = count_per_key_with_nulls(damages, "CRASH_ID", "DAMAGED_PROPERTY")
    joined = kept_units.join(per_crash, "CRASH_ID", "left")
    pair_rows = F.when(F.col("rows").isNull(), F.lit(1)).otherwise(F.col("null_rows")).cast("bigint")
    return joined.select("CRASH_ID", pair_rows.alias("pair_rows")).where(F.col("pair_rows") > 0)


def insured_severe_no_property_count(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes (NULL counting as one) with a kept unit-damage pair."""
    return count_distinct_values(insured_severe_pairs(units, damages), "CRASH_ID", "crash_count")


def insured_severe_no_property_rows(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Number of kept unit-damage pairs, before taking distinct crashes."""
    return sum_or_zero(insured_severe_pairs(units, damages), F.col("pair_rows"), "row_count")


_INSURED_SEVERE_PAIRS_SQL = f"""
SELECT u.CRASH_ID
FROM crash_units u LEFT JOIN crash_damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY IS NULL
  AND (u.VEH_DMAG_SCL_1_ID IN {_SEVERE_SQL} OR u.VEH_DMAG_SCL_2_ID IN {_SEVERE_SQL})
  AND u.FIN_RESP_TYPE_ID IS NOT NULL AND u.FIN_RESP_TYPE_ID <> 'NA'
"""

INSURED_SEVERE_NO_PROPERTY_COUNT_SQL = (
    f"SELECT COUNT(*) AS crash_count FROM (SELECT DISTINCT CRASH_ID FROM ({_INSURED_SEVERE_PAIRS_SQL}))"
)

INSURED_SEVERE_NO_PROPERTY_ROWS_SQL = f"SELECT COUNT(*) AS row_count FROM ({_INSURED_SEVERE_PAIRS_SQL})"


# --- speeding ----------------------------------------------------------------------------------


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains ``SPEED`` (case-sensitive)."""
    return charges.where(L.is_speeding_charge())


def top_unit_colors(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` colours (NULL included) with the most unit rows."""
    return most_frequent(units, "VEH_COLOR_ID", n, "count")


def top_speeding_states(charges: DataFrame, units: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` licence states (NULL included) with the most speeding charge-unit pairs."""
    pairs = pair_weights(
        units.select(*KEY, "VEH_LIC_STATE_ID"), keyed_counts(speeding_charges(charges), KEY, (), "_c"), KEY, None, "_c"
    )
    per_state = sum_pairs(pairs, ["VEH_LIC_STATE_ID"], "count")
    return top_k(per_state, desc_then_label("count", "VEH_LIC_STATE_ID"), n)


def eligible_units(
    charges: DataFrame, units: DataFrame, n_colors: int = 10, n_states: int = 25
) -> DataFrame:
    """Unit rows whose colour and state are non-NULL members of the top colour and state sets.

    Both sets hold at most ``n_colors`` / ``n_states`` rows, so they are
    broadcast to the semi joins; the plan stays one lazy query.
    """
    colors = top_unit_colors(units, n_colors)
    states = top_speeding_states(charges, units, n_states)
    return semi_join_values(semi_join_values(units, colors, "VEH_COLOR_ID"), states, "VEH_LIC_STATE_ID")


def eligible_unit_count(charges: DataFrame, units: DataFrame, n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Number of ``eligible_units`` rows."""
    return count_rows(eligible_units(charges, units, n_colors, n_states), "vehicle_count")


def licensed_speeding_multiplicity(charges: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per unit key with speeding, endorsement and restriction rows: the three counts and their product."""
    s = keyed_counts(speeding_charges(charges), KEY, (), "speeding_rows")
    e = keyed_counts(endorsements, KEY, (), "endorsement_rows")
    r = keyed_counts(restrictions, KEY, (), "restriction_rows")
    joined = s.join(e, KEY, "inner").join(r, KEY, "inner")
    product = F.col("speeding_rows") * F.col("endorsement_rows") * F.col("restriction_rows")
    return joined.select(*KEY, "speeding_rows", "endorsement_rows", "restriction_rows", product.alias("joined_rows"))


def top_speeding_makes(
    charges: DataFrame,
    endorsements: DataFrame,
    restrictions: DataFrame,
    units: DataFrame,
    k: int = 5,
    n_colors: int = 10,
    n_states: int = 25,
) -> DataFrame:
    """Makes ranked by rows of speeding ⋈ endorsements ⋈ restrictions ⋈ eligible units.

    A unit with 2 speeding charges, 2 endorsements and 3 restrictions counts
    12 per eligible unit row. Every make whose rank (1 + makes with a strictly
    higher count) is at most ``k`` is returned, so ties can give more rows.
    """
    eligible = eligible_units(charges, units, n_colors, n_states).select(*KEY, "VEH_MAKE_ID")
    multiplicity = licensed_speeding_multiplicity(charges, endorsements, restrictions).select(*KEY, "joined_rows")
    pairs = pair_weights(eligible, multiplicity, KEY, None, "joined_rows")
    per_make = sum_pairs(pairs, ["VEH_MAKE_ID"], "count")
    return top_k_with_ties(per_make, "count", k)


_SPEEDING_SQL = "SELECT * FROM unit_charges WHERE CHARGE LIKE '%SPEED%'"

TOP_UNIT_COLORS_SQL = """
SELECT VEH_COLOR_ID, COUNT(*) AS count FROM crash_units
GROUP BY VEH_COLOR_ID ORDER BY count DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""

TOP_SPEEDING_STATES_SQL = f"""
SELECT u.VEH_LIC_STATE_ID, COUNT(*) AS count
FROM ({_SPEEDING_SQL}) c JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
GROUP BY u.VEH_LIC_STATE_ID ORDER BY count DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""

_ELIGIBLE_UNITS_SQL = f"""
SELECT * FROM crash_units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_UNIT_COLORS_SQL}) WHERE VEH_COLOR_ID IS NOT NULL)
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM ({TOP_SPEEDING_STATES_SQL}) WHERE VEH_LIC_STATE_ID IS NOT NULL)
"""

ELIGIBLE_UNIT_COUNT_SQL = f"SELECT COUNT(*) AS vehicle_count FROM ({_ELIGIBLE_UNITS_SQL})"

LICENSED_SPEEDING_MULTIPLICITY_SQL = f"""
SELECT s.CRASH_ID, s.UNIT_NBR, s.n AS speeding_rows, e.n AS endorsement_rows, r.n AS restriction_rows,
       s.n * e.n * r.n AS joined_rows
FROM (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS n FROM ({_SPEEDING_SQL}) GROUP BY 1, 2) s
JOIN (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS n FROM unit_endorsements GROUP BY 1, 2) e
  ON s.CRASH_ID = e.CRASH_ID AND s.UNIT_NBR = e.UNIT_NBR
JOIN (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS n FROM unit_restrictions GROUP BY 1, 2) r
  ON s.CRASH_ID = r.CRASH_ID AND s.UNIT_NBR = r.UNIT_NBR
"""

TOP_SPEEDING_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, count FROM (
  SELECT VEH_MAKE_ID, count, RANK() OVER (ORDER BY count DESC) AS rnk FROM (
    SELECT u.VEH_MAKE_ID, COUNT(*) AS count
    FROM ({_SPEEDING_SQL}) c
    JOIN unit_endorsements e ON c.CRASH_ID = e.CRASH_ID AND c.UNIT_NBR = e.UNIT_NBR
    JOIN unit_restrictions r ON c.CRASH_ID = r.CRASH_ID AND c.UNIT_NBR = r.UNIT_NBR
    JOIN ({_ELIGIBLE_UNITS_SQL}) u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
    GROUP BY u.VEH_MAKE_ID))
WHERE rnk <= 5
"""
