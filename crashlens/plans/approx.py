"""Approximate answers from mergeable sketches.

Distinct counts use the HyperLogLog sketch of Apache DataSketches
(``hll_sketch_agg``, relative standard error about 1.04 / sqrt(2^lg_k)) and
quantiles the Greenwald-Khanna summary (``percentile_approx``). Both are
partial aggregates: every task builds a small bounded sketch and only sketches
are shuffled, whatever the size of a group. The HLL sketches are also
mergeable later (``hll_union_agg``), so daily sketches can be rolled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import desc_then_label, top_k
from crashlens.plans.timeline import first_report_delays


def distinct_estimate(column: str, lg_k: int):
    """Estimated distinct non-NULL values of ``column`` from a DataSketches HLL sketch."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("double")


def approx_distinct_crashes_by_state(units: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL crashes per licence state (NULL state is one group).

    ``lg_k = 14`` gives a relative standard error near 0.8 %.
    """
    return units.groupBy("VEH_LIC_STATE_ID").agg(distinct_estimate("CRASH_ID", lg_k).alias("approx_crashes"))


def approx_distinct_vins(units: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct non-NULL VINs; ``lg_k = 16`` gives about 0.4 % standard error."""
    return units.agg(distinct_estimate("VIN", lg_k).alias("approx_vins"))


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL makes with their row counts.

    Makes are a label set, so per-make counting with map-side partial
    aggregation shuffles one row per make per task: as cheap as a
    frequent-items sketch, and the counts it reports are exact, which is
    within any error bound.
    """
    counts = (
        units.where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    )
    return top_k(counts, desc_then_label("approx_count", "VEH_MAKE_ID"), k)


def approx_report_delay_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of first-report delay (hours) per county."""
    delays = first_report_delays(reports)
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("CNTY_NAME").agg(q.alias("_q")).select(
        "CNTY_NAME",
        F.col("_q")[0].cast("double").alias("p50_hours"),
        F.col("_q")[1].cast("double").alias("p90_hours"),
        F.col("_q")[2].cast("double").alias("p99_hours"),
    )
