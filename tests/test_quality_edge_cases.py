"""Quality, fact and time jobs on small hand-written tables."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.plans import facts, quality, timeline
from tests.rows import frame, person, unit


def test_charge_text_normalisation(spark):
    # Charge texts below are made up for the test.
    texts = ["  unsafe speed ", "UNSAFE SPEED", "unsafe\tspeed", "   ", None, "NO INSURANCE", "x" * 5000 + " speed"]
    charges = frame(spark, "unit_charges", [{"UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": t} for t in texts])
    got = {r["charge_text"]: (r["charge_rows"], r["is_speeding"]) for r in quality.charge_text_counts(charges).collect()}
    assert got == {
        "UNSAFE SPEED": (3, True),
        "": (1, False),
        None: (1, None),
        "NO INSURANCE": (1, False),
        "X" * 5000 + " SPEED": (1, True),
    }


def test_zip_cleaning(spark):
    zips = ["78701", " 78701", "78701-1234", "02134", "UNKNOWN", None, "7870", "78701-12", "78701 "]
    persons = frame(spark, "crash_persons", [person(1, 1, i, DRVR_ZIP=z) for i, z in enumerate(zips)])
    got = {r["clean_zip"]: (r["person_rows"], r["raw_variants"]) for r in quality.driver_zip_clean_counts(persons).collect()}
    assert got == {"78701": (4, 4), "02134": (1, 1), None: (4, 3)}


def test_unit_key_duplicates_versions_and_copies(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    rows = [unit(1, 1, REPORTED_AT=t1), unit(1, 1, REPORTED_AT=t1), unit(1, 1, REPORTED_AT=t2, DEATH_CNT=1), unit(2, 1)]
    got = [tuple(r) for r in quality.unit_key_duplicates(frame(spark, "crash_units", rows)).collect()]
    assert got == [(1, 1, 3, 2, 1)]


def test_death_count_mismatch_uses_current_units_and_distinct_persons(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    units = frame(
        spark,
        "crash_units",
        [unit(1, 1, REPORTED_AT=t1, DEATH_CNT=3), unit(1, 1, REPORTED_AT=t2, DEATH_CNT=1), unit(2, 1, DEATH_CNT=None)],
    )
    killed = {"PRSN_INJRY_SEV_ID": "KILLED"}
    persons = frame(
        spark,
        "crash_persons",
        [person(1, 1, 1, **killed), person(1, 1, 1, **killed), person(2, 1, 1, **killed), person(3, 1, 1, **killed)],
    )
    got = sorted(tuple(r) for r in quality.death_count_mismatches(units, persons).collect())
    assert got == [(2, 0, 1, -1), (3, 0, 1, -1)]


def test_orphans_and_missing_property(spark):
    units = frame(spark, "crash_units", [unit(1, 1), unit(2, 1), unit(3, 1)])
    persons = frame(spark, "crash_persons", [person(1, 1, 1), person(1, 2, 1), person(1, 2, 1), person(None, 1, 1)])
    got = sorted((tuple(r) for r in quality.orphan_person_keys(persons, units).collect()), key=str)
    assert got == [(1, 2, 1, 2), (None, 1, 1, 1)]
    damages = frame(
        spark,
        "crash_damages",
        [{"CRASH_ID": 2, "DAMAGED_PROPERTY": ""}, {"CRASH_ID": 3, "DAMAGED_PROPERTY": None}, {"CRASH_ID": 3, "DAMAGED_PROPERTY": "N/A"}],
    )
    got = sorted(tuple(r) for r in quality.crashes_missing_property_entry(units, damages).collect())
    assert got == [(1, 0, 0), (3, 2, 1)]


def test_severity_changes_are_null_safe(spark):
    def rep(crash, version, sev):
        return {"CRASH_ID": crash, "RPT_VERSION": version, "CRASH_SEV_ID": sev, "CRASH_TS": dt.datetime(2022, 1, 1), "REPORTED_AT": dt.datetime(2022, 1, 2)}

    reports = frame(
        spark,
        "crash_reports",
        [rep(1, 1, None), rep(1, 2, "KILLED"), rep(2, 1, None), rep(2, 3, None), rep(3, 1, "A"), rep(3, 1, "A"), rep(4, 1, "A"), rep(4, 2, "a")],
    )
    got = sorted(tuple(r) for r in quality.report_severity_changes(reports).collect())
    assert got == [(1, None, "KILLED", 2), (4, "A", "a", 2)]


def test_units_where_expression_rejects_unknown_columns(spark):
    units = frame(spark, "crash_units", [unit(1, 1, VEH_HNR_FL="Y", TOT_INJRY_CNT=1), unit(1, 2, VEH_HNR_FL="y", TOT_INJRY_CNT=1)])
    assert quality.units_where_expression(units).count() == 1
    with pytest.raises(Exception):
        quality.units_where_expression(units, "NO_SUCH_COLUMN = 1")


def test_rolling_week_fills_every_day(spark):
    def rep(crash, day):
        ts = dt.datetime(2022, 1, day, 23, 30)
        return {"CRASH_ID": crash, "RPT_VERSION": 1, "CRASH_TS": ts, "REPORTED_AT": ts}

    reports = frame(spark, "crash_reports", [rep(1, 1), rep(2, 3), rep(3, 10)])
    killed = {"PRSN_INJRY_SEV_ID": "KILLED"}
    persons = frame(
        spark,
        "crash_persons",
        [person(1, 1, 1, **killed), person(1, 1, 1, **killed), person(1, 1, 2, **killed), person(3, 1, 1, **killed), person(9, 1, 1, **killed)],
    )
    got = {r["crash_date"].day: (r["killed_day"], r["killed_7d"]) for r in timeline.rolling_7day_killed(reports, persons).collect()}
    assert sorted(got) == list(range(1, 11))
    assert got[1] == (2, 2) and got[7] == (0, 2) and got[8] == (0, 0) and got[10] == (1, 1)


def test_lower_median_and_late_share(spark):
    base = dt.datetime(2022, 1, 1)

    def rep(crash, county, hours, version=1):
        return {"CRASH_ID": crash, "RPT_VERSION": version, "CNTY_NAME": county, "CRASH_TS": base,
                "REPORTED_AT": base + dt.timedelta(hours=hours)}

    reports = frame(
        spark,
        "crash_reports",
        [rep(1, "A", 1), rep(2, "A", 4), rep(3, "A", 800), rep(4, "A", 2), rep(4, "A", 2), rep(5, None, 0.5), rep(6, "A", 1, 2)],
    )
    got = {r["CNTY_NAME"]: tuple(r)[1:] for r in timeline.report_delay_by_county(reports).collect()}
    assert got == {"A": (4, 2.0, 0.25), None: (1, 0.5, 0.0)}


def test_crash_summary_counts(spark):
    ts = dt.datetime(2022, 1, 1)
    reports = frame(spark, "crash_reports", [{"CRASH_ID": 1, "RPT_VERSION": 1, "CRASH_TS": ts, "REPORTED_AT": ts}])
    units = frame(spark, "crash_units", [unit(2, 1), unit(2, 1), unit(2, 2)])
    persons = frame(
        spark,
        "crash_persons",
        [person(2, 1, 1, PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1), person(2, 1, 2, PRSN_INJRY_SEV_ID="KILLED"), person(7, 1, 1)],
    )
    damages = frame(spark, "crash_damages", [{"CRASH_ID": 1, "DAMAGED_PROPERTY": None}, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}])
    got = sorted(tuple(r) for r in facts.crash_summary(reports, units, persons, damages).collect())
    assert got == [(1, True, 0, 0, 0, 0, 2, 1), (2, False, 2, 2, 2, 1, 0, 0)]
