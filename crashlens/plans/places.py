"""Where crashes happen: rates by stretch of road, and sites for ambulance posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.utc import utc_date
from crashlens.operators.joins import salted_inner_join
from crashlens.operators.near import CELL, DEGREE_M, distance_to_line, ground_distance, with_cell, with_cells_near
from crashlens.plans.timeline import current_reports
from crashlens.session import shared_root

LINE = ("FROM_LAT", "FROM_LON", "TO_LAT", "TO_LON")
SITE = ("FROM_LAT", "FROM_LON", "FROM_LAT", "FROM_LON")
TIE_M = 0.001
GRAVE = ("KILLED", "INCAPACITATING INJURY")


def crash_segments(locations: DataFrame, segments: DataFrame, reach_m: float = 100.0) -> DataFrame:
    """Per crash, the road segment nearest to it and the distance; both NULL if none is within ``reach_m``.

    Segments less than a millimetre farther than the nearest tie with it, and the smallest id wins.
    Crashes meet only the segments near their grid cell; a cell with very many crashes is split over tasks.
    """
    crashes = locations.select("CRASH_ID", "LATITUDE", "LONGITUDE").dropDuplicates(["CRASH_ID"])
    points = with_cell(crashes.where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL"), "LATITUDE", "LONGITUDE", 5 * reach_m)
    lines = with_cells_near(segments.select("SEGMENT_ID", *LINE), LINE, reach_m + TIE_M, 5 * reach_m)
    distance = distance_to_line(F.col("LATITUDE"), F.col("LONGITUDE"), tuple(map(F.col, LINE)))
    met = salted_inner_join(points, lines, CELL).select("CRASH_ID", "SEGMENT_ID", distance.alias("distance_m"))
    least = F.min("distance_m").over(Window.partitionBy("CRASH_ID"))
    tied = met.where(F.col("distance_m") < reach_m + TIE_M).withColumn("least", least).where((F.col("least") <= reach_m) & (F.col("distance_m") < F.col("least") + TIE_M))
    nearest = tied.groupBy("CRASH_ID").agg(F.min(F.struct("SEGMENT_ID", "distance_m")).alias("nearest"))
    return crashes.select("CRASH_ID").join(nearest, "CRASH_ID", "left").select("CRASH_ID", "nearest.SEGMENT_ID", "nearest.distance_m")


def road_crash_rates(placed: DataFrame, segments: DataFrame, reports: DataFrame) -> DataFrame:
    """Crashes of each road segment per million vehicle-kilometres driven on it, from ``crash_segments``.

    The traffic is that of all days between the first and the last reported crash. The rate is NULL where
    traffic or length isn't known. Crashes on no segment are counted in a row of their own.
    """
    first, last = reports.agg(F.min(utc_date("CRASH_TS")), F.max(utc_date("CRASH_TS"))).first()
    days = None if first is None else (last - first).days + 1
    fatal = current_reports(reports, ["CRASH_SEV_ID"]).where("CRASH_SEV_ID = 'KILLED'").select("CRASH_ID", F.lit(1).alias("fatal"))
    counts = placed.join(fatal, "CRASH_ID", "left").groupBy("SEGMENT_ID").agg(F.count("*").alias("crashes"), F.count("fatal").alias("fatal_crashes"))

    length = ground_distance(*map(F.col, LINE), F.col("FROM_LAT"))
    roads = segments.select("SEGMENT_ID", "ROAD_ID", "DAILY_TRAFFIC", length.alias("length_m"))
    driven = F.when((F.col("DAILY_TRAFFIC") > 0) & (F.col("length_m") > 0), F.col("DAILY_TRAFFIC") * F.col("length_m") * F.lit(days) / 1e9)
    # The counts without a segment match none, and stay as the row of the other crashes.
    return roads.join(counts, "SEGMENT_ID", "full").na.fill(0, ["crashes", "fatal_crashes"]).select(
        "SEGMENT_ID", "ROAD_ID", "length_m", "crashes", "fatal_crashes", (F.col("crashes") / driven).alias("crash_rate")
    )


ROAD_CRASH_RATES_SQL = """
WITH places AS (SELECT DISTINCT CRASH_ID, LATITUDE AS lat, LONGITUDE AS lon, 111195 * cos(radians(LATITUDE)) AS k FROM crash_locations),
scaled AS (
  SELECT CRASH_ID, SEGMENT_ID, (lon - FROM_LON) * k AS x, (lat - FROM_LAT) * 111195 AS y,
         (TO_LON - FROM_LON) * k AS dx, (TO_LAT - FROM_LAT) * 111195 AS dy
  FROM places JOIN road_segments ON lat BETWEEN least(FROM_LAT, TO_LAT) - 0.001 AND greatest(FROM_LAT, TO_LAT) + 0.001),
along AS (SELECT *, CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE greatest(0, least(1, (x * dx + y * dy) / (dx * dx + dy * dy))) END AS t FROM scaled),
measured AS (SELECT CRASH_ID, SEGMENT_ID, sqrt(pow(x - t * dx, 2) + pow(y - t * dy, 2)) AS d FROM along),
nearest AS (
  SELECT CRASH_ID, MIN(SEGMENT_ID) AS SEGMENT_ID
  FROM (SELECT *, MIN(d) OVER (PARTITION BY CRASH_ID) AS least_d FROM measured) WHERE least_d <= 100 AND d < least_d + 0.001 GROUP BY CRASH_ID),
fatal AS (
  SELECT CRASH_ID FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports)
  WHERE rn = 1 AND CRASH_SEV_ID = 'KILLED'),
counts AS (
  SELECT n.SEGMENT_ID, COUNT(*) AS crashes, COUNT(f.CRASH_ID) AS fatal_crashes
  FROM (SELECT DISTINCT CRASH_ID FROM places) p LEFT JOIN nearest n USING (CRASH_ID) LEFT JOIN fatal f ON f.CRASH_ID = p.CRASH_ID GROUP BY n.SEGMENT_ID),
roads AS (
  SELECT *, sqrt(pow((TO_LAT - FROM_LAT) * 111195, 2) + pow((TO_LON - FROM_LON) * 111195 * cos(radians(FROM_LAT)), 2)) AS length_m FROM road_segments),
period AS (SELECT date_diff('day', MIN(CRASH_TS)::DATE, MAX(CRASH_TS)::DATE) + 1 AS days FROM crash_reports)
SELECT r.SEGMENT_ID, ROAD_ID, length_m, COALESCE(crashes, 0) AS crashes, COALESCE(fatal_crashes, 0) AS fatal_crashes,
       CASE WHEN DAILY_TRAFFIC > 0 AND length_m > 0 THEN COALESCE(crashes, 0) / (DAILY_TRAFFIC * length_m * days / 1e9) END AS crash_rate
FROM roads r LEFT JOIN counts c ON r.SEGMENT_ID = c.SEGMENT_ID, period
UNION ALL SELECT NULL, NULL, NULL, crashes, fatal_crashes, NULL FROM counts WHERE SEGMENT_ID IS NULL
"""


def _reached(lat: Column, lon: Column, reach_m: float) -> Column:
    return ground_distance(lat, lon, F.col("LATITUDE"), F.col("LONGITUDE"), lat) <= reach_m


def reached_again(crashes: DataFrame, sites: DataFrame, post_lat: float, reach_m: float) -> DataFrame:
    """Each of ``crashes``, which a post at the latitude ``post_lat`` reaches, with every site that reaches it too.

    Such sites are within twice the reach of the post. They are shuffled: sent through the driver, they
    would add up over all posts.
    """
    near = sites.where(F.abs(F.col("FROM_LAT") - post_lat) <= 2.002 * reach_m / DEGREE_M + 1e-9)
    return crashes.join(near.hint("merge"), CELL).where(_reached(F.col("FROM_LAT"), F.col("FROM_LON"), reach_m))


def ambulance_post_sites(locations: DataFrame, reports: DataFrame, segments: DataFrame, posts: int = 25, reach_m: float = 3000.0) -> DataFrame:
    """Sites for ambulance posts, each reaching the most crashes with grave injuries that no earlier one reaches.

    Sites are the starts of road segments; the smallest segment id wins ties. How many crashes each site reaches
    is counted once. A chosen post then takes its crashes away from the sites around it, so a further post costs
    only a look at its surroundings.
    """
    spark = reports.sparkSession
    shared_root(spark)
    grave = current_reports(reports, ["CRASH_SEV_ID"]).where(F.col("CRASH_SEV_ID").isin(*GRAVE)).select("CRASH_ID")
    located = locations.where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL").dropDuplicates(["CRASH_ID"]).join(grave, "CRASH_ID", "left_semi")
    points = with_cell(located.groupBy("LATITUDE", "LONGITUDE").agg(F.count("*").alias("n")), "LATITUDE", "LONGITUDE", 2 * reach_m).checkpoint()
    starts = segments.groupBy("FROM_LAT", "FROM_LON").agg(F.min("SEGMENT_ID").alias("SEGMENT_ID"))
    sites = with_cells_near(starts, SITE, reach_m, 2 * reach_m).checkpoint()

    def reached(lat, lon):
        return _reached(lat, lon, reach_m)

    def count_by_site(crashes: DataFrame) -> DataFrame:
        met = salted_inner_join(crashes, sites, CELL).where(reached(F.col("FROM_LAT"), F.col("FROM_LON")))
        return met.groupBy("SEGMENT_ID", "FROM_LAT", "FROM_LON").agg(F.sum("n").alias("n"))

    total = points.agg(F.sum("n")).first()[0]
    gains, chosen, covered = count_by_site(points).checkpoint(), [], 0
    while len(chosen) < posts:
        best = gains.where("n > 0").orderBy(F.desc("n"), "SEGMENT_ID").first()
        if best is None:
            break
        covered += best["n"]
        chosen.append((len(chosen) + 1, best["SEGMENT_ID"], best["n"], covered / total))
        here = reached(F.lit(best["FROM_LAT"]), F.lit(best["FROM_LON"]))
        lost = reached_again(points.where(here), sites, best["FROM_LAT"], reach_m).select("SEGMENT_ID", "FROM_LAT", "FROM_LON", (-F.col("n")).alias("n"))
        gains = gains.unionByName(lost).groupBy("SEGMENT_ID", "FROM_LAT", "FROM_LON").agg(F.sum("n").alias("n")).checkpoint()
        points = points.where(~here)
    return spark.createDataFrame(chosen, "post_nbr int, SEGMENT_ID long, crashes_added long, reached_share double")
