"""Streaming jobs: any split into files and batches, stops and restarts, replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashlens.operators import latest_per_key
from crashlens.plans import analyses as A
from crashlens.plans.quality import crash_units_current
from crashlens.sources.tables import read_table
from crashlens.streaming import fatalities, reports, units
from crashlens.schema import CRASH_UNITS
from crashlens.streaming.upsert import read_current, read_stored, upsert_by_key
from tests.conftest import normalise
from tests.rows import frame, unit


def _split(df, folder: str, parts: int) -> list:
    """Rows of ``df`` split by hash into ``parts`` DataFrames, written later file by file."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def test_units_upsert_survives_restarts(spark, sf001, tmp_path):
    source = str(tmp_path / "source")
    base = str(tmp_path / "job")
    table = read_table(spark, sf001, "crash_units")
    pieces = _split(table, source, 4)
    for i, piece in enumerate(pieces[:2]):
        piece.write.parquet(os.path.join(source, f"part{i}"))
    units.crash_units_stream_upsert(spark, source + "/*", base, max_files_per_trigger=1)
    for i, piece in enumerate(pieces[2:], start=2):
        piece.write.parquet(os.path.join(source, f"part{i}"))
    result = units.crash_units_stream_upsert(spark, source + "/*", base, max_files_per_trigger=1)
    assert normalise(result.collect()) == normalise(crash_units_current(table).collect())
    again = units.crash_units_stream_upsert(spark, source + "/*", base)
    assert again.count() == result.count()


def test_upsert_replay_and_late_versions_change_nothing(spark, tmp_path):
    target = str(tmp_path / "target")
    newer = frame(spark, "crash_units", [unit(1, 1, VEH_MAKE_ID="NEW", REPORTED_AT=dt.datetime(2023, 1, 2))])
    older = frame(spark, "crash_units", [unit(1, 1, VEH_MAKE_ID="OLD", REPORTED_AT=dt.datetime(2023, 1, 1)), unit(2, 1)])
    upsert_by_key(newer, target, ["CRASH_ID", "UNIT_NBR"], "REPORTED_AT")
    upsert_by_key(older, target, ["CRASH_ID", "UNIT_NBR"], "REPORTED_AT")
    upsert_by_key(older, target, ["CRASH_ID", "UNIT_NBR"], "REPORTED_AT")
    current = read_current(spark, target, CRASH_UNITS, ["CRASH_ID", "UNIT_NBR"], "REPORTED_AT")
    rows = current.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID").collect()
    assert normalise(rows) == [(1, 1, "NEW"), (2, 1, None)]


def test_a_stop_during_a_write_loses_and_doubles_nothing(spark, sf0001, tmp_path, monkeypatch):
    source, base = str(tmp_path / "source"), str(tmp_path / "job")
    table = read_table(spark, sf0001, "crash_units")
    first, second = _split(table, source, 2)
    first.write.parquet(os.path.join(source, "part0"))
    units.crash_units_stream_upsert(spark, source + "/*", base)
    second.write.parquet(os.path.join(source, "part1"))

    def write_half_and_stop(updates, *arguments):
        upsert_by_key(updates.where("CRASH_ID % 2 = 0"), *arguments)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(units, "upsert_by_key", write_half_and_stop)
        with pytest.raises(Exception, match="stopped"):
            units.crash_units_stream_upsert(spark, source + "/*", base)
    result = units.crash_units_stream_upsert(spark, source + "/*", base)
    assert normalise(result.collect()) == normalise(crash_units_current(table).collect())


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none"), CRASH_UNITS).isEmpty()
    with pytest.raises(Exception):
        read_stored(spark, "nosuchstore://table", CRASH_UNITS).isEmpty()


def test_daily_report_counts_with_late_rows_and_restart(spark, sf001, tmp_path):
    source = str(tmp_path / "reports")
    base = str(tmp_path / "daily")
    table = read_table(spark, sf001, "crash_reports")
    pieces = _split(table, source, 3)
    pieces[0].write.parquet(os.path.join(source, "p0"))
    reports.crash_reports_stream_daily(spark, source + "/*", base, max_files_per_trigger=1)
    for i in (1, 2):
        pieces[i].write.parquet(os.path.join(source, f"p{i}"))
    got = reports.crash_reports_stream_daily(spark, source + "/*", base, max_files_per_trigger=1)
    on_time = table.where(~reports.is_late())
    expected = on_time.groupBy(F.to_date("CRASH_TS").alias("crash_date")).agg(
        F.count_distinct("CRASH_ID").alias("crash_count"),
        F.count_distinct(F.when(F.col("CRASH_SEV_ID") == "KILLED", F.col("CRASH_ID"))).alias("fatal_crash_count"),
    )
    assert normalise(got.collect()) == normalise(expected.collect())
    late = reports.late_reports(spark, base)
    assert late.count() == table.where(reports.is_late()).count() > 0


def test_male_fatality_stream_with_restart(spark, sf001, tmp_path):
    source = str(tmp_path / "persons")
    base = str(tmp_path / "fatal")
    table = read_table(spark, sf001, "crash_persons")
    pieces = _split(table, source, 3)
    pieces[0].write.parquet(os.path.join(source, "p0"))
    fatalities.male_fatality_crashes_stream(spark, source + "/*", base, max_files_per_trigger=1)
    for i in (1, 2):
        pieces[i].write.parquet(os.path.join(source, f"p{i}"))
    got = fatalities.male_fatality_crashes_stream(spark, source + "/*", base, max_files_per_trigger=1)
    assert normalise(got.collect()) == normalise(A.male_fatality_crashes(table).collect())


def test_latest_per_key_is_the_stream_merge_rule(spark, sf001):
    table = read_table(spark, sf001, "crash_units")
    assert latest_per_key(table, ["CRASH_ID", "UNIT_NBR"], "REPORTED_AT").count() == table.select(
        "CRASH_ID", "UNIT_NBR"
    ).distinct().count()
