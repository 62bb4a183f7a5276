"""Factor sets against an enumeration of all subsets; one analysis from CSV; one scan per table in the report."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain, combinations

import pytest

from crashlens import jobs
from crashlens.plans import circumstances, report
from crashlens.sources.tables import Locations, read_table, read_tables
from tests.rows import frame, person, unit


def test_factor_sets_match_enumeration(spark, sf0001):
    factors, latest = defaultdict(set), {}
    for row in read_table(spark, sf0001, "crash_units").collect():
        key = row["CRASH_ID"], row["UNIT_NBR"]
        if key not in latest or latest[key]["REPORTED_AT"] < row["REPORTED_AT"]:
            latest[key] = row
    for (crash, _), row in latest.items():
        factors[crash] |= {row["CONTRIB_FACTR_1_ID"], row["CONTRIB_FACTR_2_ID"]} - {None, "NA", "NONE"}
    subsets = chain.from_iterable(combinations(sorted(f), n) for f in factors.values() for n in range(1, len(f) + 1) if len(f) < 15)
    expected = {" | ".join(s): n for s, n in Counter(subsets).items() if 100 * n >= len(factors)}
    got = {r["factors"]: r for r in jobs.contributing_factor_sets(spark, sf0001).collect()}
    assert {f: r["crashes"] for f, r in got.items()} == expected
    assert all(abs(r["lift"] - 1) < 1e-9 for r in got.values() if r["set_size"] == 1)


def test_factor_sets_of_an_empty_table(spark):
    assert circumstances.contributing_factor_sets(frame(spark, "crash_units", [])).collect() == []


def test_speeds_over_the_limit(spark):
    texts = ["Speeding - 52 mph  in 35 MPH zone", "SPEEDING - 52 MPH IN 35 MPH ZONE", "30 MPH IN 35 MPH", "SPEEDING", None, "99999999999 MPH IN 35 MPH"]
    charges = frame(spark, "unit_charges", [{"CRASH_ID": i, "UNIT_NBR": 1, "CHARGE": t} for i, t in enumerate(texts)])
    units = frame(spark, "crash_units", [unit(i, 1, DEATH_CNT=i) for i in range(len(texts))])
    rows = {r["excess_band"]: (r["units"], r["fatal_units"]) for r in circumstances.speeding_excess_severity(charges, units).collect()}
    assert rows == {10: (1, 1), -10: (1, 1)}


@pytest.fixture
def csv_locations(tmp_path):
    settings = {"input_dir": str(tmp_path), "output_dir": str(tmp_path / "out"), "format": "csv", "options": {"multiLine": "true"}}
    return Locations.resolve({"test": settings}, "test")


def test_one_analysis_from_csv(spark, csv_locations):
    styles = ["VAN", 'BUS, "LONG"\nSTYLE', " BUS", "NA", None]
    units = frame(spark, "crash_units", [unit(i, 1, VEH_BODY_STYL_ID=s) for i, s in enumerate(styles)])
    persons = frame(spark, "crash_persons", [person(i, 1, PRSN_ETHNICITY_ID="WHITE") for i in range(len(styles))])
    for name, table in (("crash_units", units), ("crash_persons", persons)):
        table.write.csv(csv_locations.input_path(name), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = report.run_analysis(spark, csv_locations, "top_ethnicity_by_body_style").orderBy("position").collect()
    assert [(r[0], r[1]) for r in rows] == [(1, " BUS"), (2, 'BUS, "LONG"\nSTYLE'), (3, "VAN")]


def test_one_analysis_needs_all_columns(spark, csv_locations):
    for name in ("crash_units", "crash_persons"):
        frame(spark, name, []).drop("CRASH_ID").write.csv(csv_locations.input_path(name), header=True)
    with pytest.raises(ValueError, match="CRASH_ID"):
        report.run_analysis(spark, csv_locations, "top_ethnicity_by_body_style")


def test_report_scans_each_table_once(spark, sf0001):
    tables = report.keep_shared(read_tables(spark, sf0001, report.REPORT_TABLES))
    try:
        plans = [analysis(tables)._jdf.queryExecution().withCachedData().toString() for analysis in report.ANALYSES.values()]
    finally:
        for table in tables.values():
            table.unpersist()
    reads = sum(line.lstrip(" :+-").startswith("Relation") for plan in plans for line in plan.splitlines())
    assert reads == 3  # endorsements, restrictions and damages; the other three are read while they are kept
