"""Sketch-based jobs within their error bounds; the risk model above its quality bar."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crashlens.plans import approx, risk_model
from crashlens.plans.timeline import first_report_delays
from crashlens.sources.tables import read_table


def test_distinct_crashes_by_state_within_five_percent(spark, sf001):
    units = read_table(spark, sf001, "crash_units")
    est = {r[0]: r[1] for r in approx.approx_distinct_crashes_by_state(units).collect()}
    exact = {r[0]: r[1] for r in units.groupBy("VEH_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID")).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n


def test_distinct_vins_within_two_percent(spark, sf001):
    units = read_table(spark, sf001, "crash_units")
    est = approx.approx_distinct_vins(units).collect()[0][0]
    exact = units.select(F.count_distinct("VIN")).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_top_makes_within_bounds(spark, sf001):
    units = read_table(spark, sf001, "crash_units")
    counts = {r[0]: r[1] for r in units.where("VEH_MAKE_ID IS NOT NULL").groupBy("VEH_MAKE_ID").count().collect()}
    total = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = {r[0]: r[1] for r in approx.approx_top_makes(units).collect()}
    assert len(got) <= 10
    for make, c in counts.items():
        if c >= c10 + 0.01 * total:
            assert make in got
    for make, estimate in got.items():
        assert counts[make] >= c10 - 0.01 * total
        assert abs(estimate - counts[make]) <= 0.01 * total


def test_delay_quantiles_within_rank_error(spark, sf001):
    reports = read_table(spark, sf001, "crash_reports")
    delays = {}
    for r in first_report_delays(reports).collect():
        delays.setdefault(r["CNTY_NAME"], []).append(r["delay_hours"])
    got = {r[0]: tuple(r)[1:] for r in approx.approx_report_delay_quantiles(reports).collect()}
    assert set(got) == set(delays)
    for county, values in delays.items():
        values.sort()
        n = len(values)
        e = max(1, 0.01 * n)
        for q, estimate in zip((0.5, 0.9, 0.99), got[county]):
            rank = math.ceil(q * n)
            lo = values[max(1, math.floor(rank - e)) - 1]
            hi = values[min(n, math.ceil(rank + e)) - 1]
            assert lo <= estimate <= hi


def test_risk_model_beats_chance_on_held_out_units(spark, sf001):
    units = read_table(spark, sf001, "crash_units")
    result = risk_model.fatality_risk_model(units)
    assert result.held_out_auc >= 0.65
    scores = result.scores
    current_vehicles = risk_model.model_examples(units).count()
    assert scores.count() == current_vehicles
    bounds = scores.agg(F.min("fatality_score"), F.max("fatality_score")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_labels_of_held_out_units_do_not_change_scores(spark, sf0001):
    units = read_table(spark, sf0001, "crash_units")
    held_out = F.pmod("CRASH_ID", F.lit(5)) == 0
    flipped = units.withColumn("DEATH_CNT", F.when(held_out, F.when(F.col("DEATH_CNT") > 0, 0).otherwise(1)).otherwise(F.col("DEATH_CNT")))
    scores, again = (
        {r[:2]: r[2] for r in risk_model.fatality_risk_model(u, max_iter=5).scores.collect()} for u in (units, flipped)
    )
    assert scores.keys() == again.keys()
    assert all(abs(score - again[key]) < 1e-9 for key, score in scores.items())


def test_model_size_does_not_follow_the_number_of_labels(spark, sf0001):
    units = read_table(spark, sf0001, "crash_units").withColumn("VEH_MAKE_ID", F.concat("VEH_MAKE_ID", F.col("CRASH_ID").cast("string")))
    classifier = risk_model.fatality_risk_model(units, max_iter=2).model.stages[-1]
    assert classifier.coefficients.size == risk_model.HASHED_FEATURES
