"""Table readers, location maps, ingest and the jobs that write tables."""

from __future__ import annotations

import json
import os

import pytest

from crashlens import jobs
from crashlens.plans import extracts
from crashlens.schema import TABLE_NAMES
from crashlens.sources import ingest
from crashlens.sources.tables import Locations, bind_schema, read_csv, read_table, read_typed_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return str(path)


def test_typed_csv_binds_by_name_and_keeps_zip_text(spark, tmp_path):
    # Rows are made up for the test; columns come in a different order and with an extra one.
    text = (
        "DRVR_ZIP,EXTRA,CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_TYPE_ID,PRSN_INJRY_SEV_ID,PRSN_AGE,PRSN_GNDR_ID,"
        "PRSN_ETHNICITY_ID,PRSN_AIRBAG_ID,PRSN_ALC_RSLT_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID\n"
        '02134,x,10,1,1,DRIVER,NA,,MALE,"W, H",NOT DEPLOYED,,NA,DRIVER LICENSE, TX\n'
    )
    path = _write(tmp_path / "persons.csv", text)
    row = read_typed_csv(spark, path, "crash_persons").collect()[0]
    assert row["DRVR_ZIP"] == "02134" and row["CRASH_ID"] == 10 and row["PRSN_INJRY_SEV_ID"] == "NA"
    assert row["PRSN_AGE"] is None and row["DEATH_CNT"] is None and row["PRSN_ETHNICITY_ID"] == "W, H"
    assert row["DRVR_LIC_STATE_ID"] == " TX"
    inferred = read_csv(spark, path).collect()[0]
    assert inferred["DRVR_ZIP"] == 2134


def test_typed_csv_keeps_doubled_quotes_in_one_field(spark, tmp_path):
    # The charge text is made up for the test.
    text = 'CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR\n1,1,1,"say ""x"", y",C1\n'
    path = _write(tmp_path / "charges.csv", text)
    row = read_typed_csv(spark, path, "unit_charges").collect()[0]
    assert row["CHARGE"] == 'say "x", y' and row["CITATION_NBR"] == "C1"


def test_report_job_writes_csv_results(spark, sf0001, tmp_path):
    from crashlens.plans.report import run_crash_report

    location_map = {"test": {"input_dir": sf0001, "output_dir": str(tmp_path / "results")}}
    manifest = {r["analysis"]: r["rows_written"] for r in run_crash_report(spark, Locations.resolve(location_map, "test"), result_format="csv").collect()}
    parquet = {r["analysis"]: r["rows_written"] for r in jobs.crash_report_job(spark, sf0001).collect()}
    assert manifest == parquet
    header = open(next((tmp_path / "results" / "two_wheeler_count").glob("part-*.csv")), encoding="utf-8").readline()
    assert header.strip() == "vehicle_count"


def test_missing_column_fails_before_reading(spark, tmp_path):
    path = _write(tmp_path / "damages.csv", "CRASH_ID\n1\n")
    with pytest.raises(ValueError, match="DAMAGED_PROPERTY"):
        read_typed_csv(spark, path, "crash_damages")


def test_location_map_resolution(tmp_path):
    location_map = {"prod": {"input_dir": "/in", "output_dir": "/out", "tables": {"crash_units": "units_v2"}}}
    path = _write(tmp_path / "map.json", json.dumps(location_map))
    loc = Locations.from_json(path, "prod")
    assert loc.input_path("crash_units") == "/in/units_v2"
    assert loc.input_path("crash_damages") == "/in/crash_damages.parquet"
    assert loc.output_path("two_wheeler_count") == "/out/two_wheeler_count"
    with pytest.raises(KeyError):
        Locations.resolve(location_map, "dev")
    with pytest.raises(KeyError):
        loc.input_path("crashes")


def test_ingest_quarantines_missing_keys_and_reruns_identically(spark, sf001, tmp_path):
    raw = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in TABLE_NAMES}
    out = str(tmp_path / "ingest")
    first = {r["table_name"]: tuple(r)[1:] for r in ingest.crash_tables_ingest(spark, raw, out).collect()}
    second = {r["table_name"]: tuple(r)[1:] for r in ingest.crash_tables_ingest(spark, raw, out).collect()}
    assert first == second
    for read, loaded, rejected in first.values():
        assert loaded + rejected == read
    quarantine = spark.read.parquet(f"{out}/_quarantine")
    assert quarantine.count() == sum(r for _, _, r in first.values())
    assert {r["reason"][:12] for r in quarantine.select("reason").distinct().collect()} <= {"missing key:"}
    assert spark.read.parquet(f"{out}/unit_charges").where("CRASH_ID IS NULL").count() == 0


def test_ingest_fails_on_missing_column(spark, sf001, tmp_path):
    raw = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in TABLE_NAMES}
    raw["crash_units"] = raw["crash_units"].drop("VIN")
    with pytest.raises(ValueError, match="VIN"):
        ingest.crash_tables_ingest(spark, raw, str(tmp_path / "bad"))


def test_copy_removal_is_idempotent(spark, sf001, tmp_path):
    tables = {name: read_table(spark, sf001, name) for name in TABLE_NAMES}
    out1, out2 = str(tmp_path / "once"), str(tmp_path / "twice")
    first = {r["table_name"]: r["copies_removed"] for r in extracts.exact_copy_removal(spark, tables, out1).collect()}
    assert sum(first.values()) > 0
    again = {name: bind_schema(spark.read.parquet(f"{out1}/{name}"), name) for name in TABLE_NAMES}
    second = {r["table_name"]: r["copies_removed"] for r in extracts.exact_copy_removal(spark, again, out2).collect()}
    assert set(second.values()) == {0}


def test_subset_keeps_whole_crashes(spark, sf001, tmp_path):
    tables = {name: read_table(spark, sf001, name) for name in TABLE_NAMES}
    out = str(tmp_path / "subset")
    summary = {r["table_name"]: (r["rows_in"], r["rows_kept"]) for r in extracts.crash_subset_extract(spark, tables, out, 10, 3).collect()}
    units = spark.read.parquet(f"{out}/crash_units")
    assert units.where("pmod(CRASH_ID, 10) <> 3").count() == 0
    assert summary["crash_units"][1] == units.count() == tables["crash_units"].where("pmod(CRASH_ID, 10) = 3").count()


def test_report_job_writes_every_analysis(spark, sf0001):
    manifest = {r["analysis"]: r["rows_written"] for r in jobs.crash_report_job(spark, sf0001).collect()}
    assert len(manifest) == 10
    for name in ["male_fatality_crash_count", "two_wheeler_count", "licensed_hit_and_run_count",
                 "insured_severe_no_property_count"]:
        assert manifest[name] == 1
    assert manifest["top_makes_fatal_no_airbag"] <= 5


def test_report_job_rejects_unknown_environment(spark, sf0001):
    from crashlens.plans.report import run_crash_report

    with pytest.raises(KeyError):
        run_crash_report(spark, Locations.resolve({"local": {"input_dir": sf0001, "output_dir": "/x"}}, "prod"))
    assert os.path.isdir(sf0001)


def test_report_from_csv_tables_matches_parquet(spark, sf0001, tmp_path):
    """CSV in, result tables out: the same answers as from Parquet when NULL has its own mark
    and blanks at the edges of texts are kept."""
    from crashlens.plans.report import ANALYSES, REPORT_TABLES, run_crash_report

    csv_dir = tmp_path / "csv"
    for name in REPORT_TABLES:
        (
            read_table(spark, sf0001, name)
            .write.option("header", "true")
            .option("nullValue", "\\N")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(str(csv_dir / name))
        )
    settings = {
        "input_dir": str(csv_dir),
        "output_dir": str(tmp_path / "out"),
        "format": "csv",
        "options": {"nullValue": "\\N"},
        "tables": {name: name for name in REPORT_TABLES},
    }
    locations = Locations.resolve({"csv": settings}, "csv")
    csv_tables = {name: locations.read(spark, name) for name in REPORT_TABLES}
    parquet_tables = {name: read_table(spark, sf0001, name) for name in REPORT_TABLES}
    for name, analysis in ANALYSES.items():
        from_csv = sorted(map(tuple, analysis(csv_tables).collect()), key=str)
        from_parquet = sorted(map(tuple, analysis(parquet_tables).collect()), key=str)
        assert from_csv == from_parquet, name
    assert run_crash_report(spark, locations).count() == 10
