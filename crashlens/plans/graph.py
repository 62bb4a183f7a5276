"""Crashes linked through vehicles that appear in more than one crash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.joins import salted_inner_join


def repeat_vehicle_crash_groups(units: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Crashes in groups of two or more, linked directly or transitively by a shared VIN.

    Only VINs seen in at least two distinct crashes can link anything, so the
    graph is restricted to them before the component search; a VIN repeated
    within one crash links nothing. ``group_id`` is the smallest crash of the
    group and ``group_size`` the number of its crashes.
    """
    links = (
        units.where(F.col("CRASH_ID").isNotNull() & F.col("VIN").isNotNull()).select("CRASH_ID", "VIN").distinct()
    )
    shared = links.groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes")).where(F.col("crashes") >= 2).select("VIN")
    edges = links.join(shared, "VIN", "left_semi")
    components = connected_components(edges, "CRASH_ID", "VIN", max_iterations)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    grouped = salted_inner_join(components, sizes, ["component"])
    return grouped.select("CRASH_ID", F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))


# Brute-force reference: the transitive closure of "shares a VIN", then per crash the smallest
# reachable crash and the number of reachable crashes.
REPEAT_VEHICLE_CRASH_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT CRASH_ID, VIN FROM crash_units WHERE CRASH_ID IS NOT NULL AND VIN IS NOT NULL),
pairs AS (SELECT DISTINCT a.CRASH_ID AS a, b.CRASH_ID AS b FROM links a JOIN links b ON a.VIN = b.VIN),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS CRASH_ID, MIN(b) AS group_id, COUNT(*) AS group_size FROM reach GROUP BY a HAVING COUNT(*) >= 2
"""
