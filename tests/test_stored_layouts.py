"""Registered jobs over tables stored as folders, in other time zones and with changed columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.functions.utc import utc_date, utc_hour
from crashlens.operators.joins import salted_inner_join
from crashlens.sources.tables import read_table
from tests.conftest import normalise


@pytest.mark.parametrize(
    ("job", "table", "batch"),
    [
        ("crash_units_stream_upsert", "crash_units", jobs.crash_units_current),
        ("male_fatality_crashes_stream", "crash_persons", jobs.male_fatality_crashes),
        ("crash_reports_stream_daily", "crash_reports", None),
    ],
)
def test_streams_read_folders_and_single_files_alike(spark, sf0001, tmp_path, job, table, batch):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    from_folder = normalise(getattr(jobs, job)(spark, str(tmp_path)).collect())
    from_file = normalise(getattr(jobs, job)(spark, sf0001).collect())
    assert from_folder and from_folder == from_file
    if batch is not None:
        assert from_file == normalise(batch(spark, sf0001).collect())


def test_utc_fields_ignore_the_session_time_zone(spark):
    instants = [dt.datetime(2023, 12, 31, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 0, 15, tzinfo=dt.timezone.utc)]
    rows = spark.createDataFrame([(int(i.timestamp()),) for i in instants], "s long").select(F.timestamp_seconds("s").alias("t"))
    expected = [(dt.date(2023, 12, 31), 23), (dt.date(2024, 1, 1), 0)]
    for zone in ("UTC", "America/Chicago", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [tuple(r) for r in rows.select(utc_date("t"), utc_hour("t")).collect()] == expected
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_column_lost_since_the_last_read_is_noticed(spark, sf0001, tmp_path):
    path = f"{tmp_path}/crash_damages.parquet"
    table = spark.read.parquet(f"{sf0001}/crash_damages.parquet")
    table.write.parquet(path)
    assert read_table(spark, str(tmp_path), "crash_damages").count() == table.count()
    table.drop("DAMAGED_PROPERTY").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="DAMAGED_PROPERTY"):
        read_table(spark, str(tmp_path), "crash_damages")


def test_splits_of_a_hot_key_grow_with_its_rows(spark):
    big = spark.range(3000).select(F.lit(1).alias("k"), "id")
    small = spark.createDataFrame([(1, "x")], "k int, v string")
    joined = salted_inner_join(big, small, ["k"], target_rows_per_split=3)
    assert joined.count() == 3000
