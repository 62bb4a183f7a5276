"""Year folders, standard labels, alerts over stops, VIN pairs, series over midnight and the word index."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from crashlens import jobs
from crashlens.plans import search, sequences
from crashlens.sources.tables import read_table
from crashlens.streaming import alerts
from tests.conftest import duck_for, normalise
from tests.rows import T0, frame, unit


@pytest.mark.parametrize("first,second", [("crash_units", "crash_reports"), ("crash_reports", "crash_units")])
def test_alerts_survive_stops_in_either_stream(spark, sf0001, tmp_path, monkeypatch, first, second):
    def arrive(name: str, part: int) -> None:
        table = read_table(spark, sf0001, name)
        table.where(f"pmod(xxhash64(*), 3) = {part}").repartition(2).write.parquet(f"{tmp_path}/{name}/{part}")

    def run():
        sources = [f"{tmp_path}/{name}/*" for name in ("crash_units", "crash_reports")]
        return alerts.fatal_crash_alerts_stream(spark, *sources, f"{tmp_path}/job", max_files_per_trigger=1)

    for name in (first, second):
        arrive(name, 2)
    run()
    arrive(first, 0)
    earliest = alerts._earliest

    def write_half_and_stop(batch):
        earliest(batch).where("CRASH_ID % 2 = 0").write.mode("append").parquet(f"{tmp_path}/job/table")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(alerts, "_earliest", write_half_and_stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    for name, part in ((second, 0), (second, 1), (first, 1)):
        arrive(name, part)
    expected = duck_for(sf0001).execute(alerts.FATAL_CRASH_ALERTS_STREAM_SQL).fetchall()
    assert expected and normalise(run().collect()) == normalise(expected)


def test_a_placeholder_vin_makes_no_pairs_of_its_own(spark):
    vins = ["0" * 17] * 500 + ["0" * 16 + "1", "1" + "0" * 16, "0" * 16, "o" + "0" * 16, None]
    units = frame(spark, "crash_units", [unit(i, 1, VIN=v, VEH_MAKE_ID=["FORD", "NA", None][i % 3]) for i, v in enumerate(vins)])
    found = {tuple(r) for r in search.misread_vins(units).collect()}
    zero = "0" * 17
    assert found == {
        (zero, "0" * 16 + "1", 17, 500, 1, False),
        (zero, "1" + "0" * 16, 1, 500, 1, True),
        (zero, "o" + "0" * 16, 1, 500, 1, False),
        ("1" + "0" * 16, "o" + "0" * 16, 1, 1, 1, False),
    }


def test_vins_are_shuffled_by_parts_not_by_places(spark):
    base = "ABCDEFGHIJKLMNOPQ"
    changed = [base[:i] + "9" + base[i + 1 :] for i in range(17)]
    pairs = search.misread_vins(frame(spark, "crash_units", [unit(i, 1, VIN=v) for i, v in enumerate([base, *changed])]))
    assert sorted((r.vin_1, r.vin_2, r.position) for r in pairs.collect()) == sorted((v, base, i + 1) if v < base else (base, v, i + 1) for i, v in enumerate(changed))
    shuffles = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("position" in line or "place" in line for line in shuffles)


def test_words_are_counted_within_their_narrative(spark):
    told = {1: ["B", "A", "B"], 2: [], 3: ["É"] * 3, 4: ["A"]}
    counts = search._with_counts(spark.createDataFrame(list(told.items()), "CRASH_ID long, words array<string>"))
    expected = {(crash, len(words), w, words.count(w)) for crash, words in told.items() for w in words}
    assert sorted(tuple(r) for r in counts.collect()) == sorted(expected)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_series_go_on_over_midnight(spark):
    def report(crash: int, minutes: float, county: str | None = "A") -> dict:
        return {"CRASH_ID": crash, "RPT_VERSION": 1, "CNTY_NAME": county, "CRASH_TS": T0 + dt.timedelta(minutes=minutes)}

    endless = [report(i, 30 * i) for i in range(200)]
    others = [report(900, 30 * 199 + 30.001), report(901, 0, None), report(902, 5, None), report(903, 0, "B"), report(904, 0, "B"), report(905, 10_000, "B")]
    found = {r.CRASH_ID: r for r in sequences.crash_series(frame(spark, "crash_reports", endless + others)).collect()}
    assert set(found) == {*range(200), 903, 904}
    assert all((found[i].sequence_nbr, found[i].series_crashes, found[i].series_start) == (i + 1, 200, T0) for i in range(200))
    assert [found[i].minutes_since_previous for i in (0, 1, 199, 903, 904)] == [None, 30, 30, None, 0]


def test_a_search_reads_only_its_words(spark, sf0001, tmp_path):
    search.write_narrative_index(read_table(spark, sf0001, "crash_reports"), str(tmp_path))
    wanted = search.search_narratives(spark, str(tmp_path), "Odor, of ODOR", 3)
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "folder" in plan.split("PartitionFilters: [")[1].split("]")[0] and "word" in plan.split("PushedFilters: [")[1].split("]")[0]
    assert wanted.count() >= 3 and search.search_narratives(spark, str(tmp_path), "qqq", 3).isEmpty()
    assert search.search_narratives(spark, str(tmp_path), " 12! ", 3).isEmpty()


def test_jobs_on_empty_tables(spark, tmp_path):
    for name, table in {"crash_reports": frame(spark, "crash_reports", []), "crash_units": frame(spark, "crash_units", [])}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.crash_series, jobs.misread_vins, jobs.narrative_search, jobs.units_known_at_report):
        assert job(spark, str(tmp_path)).isEmpty()
