"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products,
rank filters planned as group limits, and no action while a plan is built."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import analyses
from crashlens.sources.tables import read_table

PLAN_JOBS = [
    jobs.male_fatality_crash_count,
    jobs.top_makes_fatal_no_airbag,
    jobs.top_state_non_female,
    jobs.makes_by_casualty_rank,
    jobs.top_ethnicity_by_body_style,
    jobs.top_alcohol_zip_codes,
    jobs.insured_severe_no_property_count,
    jobs.top_speeding_makes,
    jobs.eligible_unit_count,
    jobs.column_quality_profile,
    jobs.unit_fact_summary,
    jobs.crash_summary,
    jobs.rolling_7day_killed,
    jobs.report_delay_by_county,
    jobs.top_values_by_column,
    jobs.top_makes_per_state,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_pushed_into_scan(spark, sf001):
    plan = _plan(jobs.top_makes_fatal_no_airbag(spark, sf001))
    assert "PushedFilters: [IsNotNull(PRSN_INJRY_SEV_ID)" in plan or "EqualTo(PRSN_INJRY_SEV_ID,KILLED)" in plan
    assert "In(VEH_BODY_STYL_ID" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.two_wheeler_count(spark, sf001))
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in plan


def test_rank_filters_use_group_limits(spark, sf001):
    plan = _plan(jobs.top_speeding_makes(spark, sf001))
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


def test_building_an_analysis_runs_no_job(spark, sf001):
    """The top-N value sets stay inside one lazy plan; nothing is collected while it is built."""
    tables = [read_table(spark, sf001, t) for t in ("unit_charges", "unit_endorsements", "unit_restrictions", "crash_units")]
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = analyses.top_speeding_makes(*tables)
    eligible = analyses.eligible_unit_count(tables[0], tables[3])
    after = set(tracker.getJobIdsForGroup(None))
    assert df.columns == ["VEH_MAKE_ID", "count"] and eligible.columns == ["vehicle_count"]
    assert after == before
