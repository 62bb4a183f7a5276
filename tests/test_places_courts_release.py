"""Nearest roads, greedy ambulance posts, outcomes with open cases and the public release, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from crashlens import jobs
from crashlens.operators.near import DEGREE_M
from crashlens.plans import courts, places, release
from crashlens.sources.tables import read_table
from tests.rows import T0, frame, person


def report(crash: int, severity: str | None = None, version: int = 1, at: dt.datetime = T0) -> dict:
    return {"CRASH_ID": crash, "RPT_VERSION": version, "CRASH_TS": at, "REPORTED_AT": at, "CRASH_SEV_ID": severity}


def test_crashes_meet_slanting_level_and_pointlike_roads(spark):
    rng = random.Random(3)
    ends = [(31 + rng.uniform(0, 0.05), -97 - rng.uniform(0, 0.05)) for _ in range(30)]
    lines = [(i, *a, *b) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False))]
    lines += [(90, 31.02, -97.05, 31.02, -97.0), (91, *ends[0], *ends[0]), (92, *lines[5][1:])]
    names = ("SEGMENT_ID", *places.LINE)
    segments = frame(spark, "road_segments", [dict(zip(names, line, strict=True)) for line in lines])
    spots = [(31 + rng.uniform(-0.002, 0.052), -97 - rng.uniform(-0.002, 0.052)) for _ in range(400)]
    crashes = [{"CRASH_ID": i, "LATITUDE": lat, "LONGITUDE": lon} for i, (lat, lon) in enumerate(spots)]
    crashes += [crashes[0], {"CRASH_ID": 900, "LATITUDE": 31.0}, {"CRASH_ID": 901, "LATITUDE": 0.0, "LONGITUDE": 0.0}]

    def distance(lat, lon, a, b, c, d):
        k = DEGREE_M * math.cos(math.radians(lat))
        x, y, dx, dy = (lon - b) * k, (lat - a) * DEGREE_M, (d - b) * k, (c - a) * DEGREE_M
        t = min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        return math.hypot(x - t * dx, y - t * dy)

    expected = {900: None, 901: None}
    for i, (lat, lon) in enumerate(spots):
        found = [(distance(lat, lon, *line[1:]), line[0]) for line in lines]
        least = min(found)[0]
        expected[i] = min(s for d, s in found if d < least + 0.001) if least <= 100 else None
    placed = places.crash_segments(frame(spark, "crash_locations", crashes), segments).collect()
    assert len(placed) == len(expected)
    assert {r.CRASH_ID: r.SEGMENT_ID for r in placed} == expected
    assert len({*expected.values()}) > 20


def test_rates_without_traffic_or_reports_are_null(spark):
    segments = frame(spark, "road_segments", [
        {"SEGMENT_ID": i, "FROM_LAT": 0.0, "FROM_LON": i / 10, "TO_LAT": 1000 / DEGREE_M, "TO_LON": i / 10, "DAILY_TRAFFIC": t}
        for i, t in enumerate((1000, 0, None))
    ])
    placed = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "CRASH_ID long, SEGMENT_ID long")
    reports = frame(spark, "crash_reports", [report(1, "KILLED"), report(2, "KILLED"), report(2, "NOT INJURED", 2, T0 + dt.timedelta(days=9))])
    rows = {r.SEGMENT_ID: r for r in places.road_crash_rates(placed, segments, reports).collect()}
    assert [(rows[s].crashes, rows[s].fatal_crashes) for s in (0, 1, 2, None)] == [(2, 1), (0, 0), (0, 0), (1, 0)]
    # 1000 vehicles a day on one kilometre for ten days are 0.01 million vehicle-kilometres.
    assert rows[0].crash_rate == pytest.approx(200)
    assert rows[1].crash_rate is rows[2].crash_rate is rows[None].crash_rate is None
    assert all(r.crash_rate is None for r in places.road_crash_rates(placed, segments, reports.limit(0)).collect())


def greedy_posts(crashes, sites, posts, reach):
    """Brute force: look at every site and crash for each post."""

    def reaches(site, crash):
        k = math.cos(math.radians(site[1]))
        return math.hypot((crash[0] - site[1]) * DEGREE_M, (crash[1] - site[2]) * DEGREE_M * k) <= reach

    left, chosen = list(crashes), []
    for nbr in range(1, posts + 1):
        gain, site = max((sum(reaches(s, c) for c in left), -s[0]) for s in sites)
        if not gain:
            break
        best = next(s for s in sites if s[0] == -site)
        left = [c for c in left if not reaches(best, c)]
        chosen.append((nbr, best[0], gain, 1 - len(left) / len(crashes)))
    return chosen


@pytest.mark.parametrize("posts", [4, 40])
def test_posts_are_those_of_a_plain_search(spark, posts):
    rng = random.Random(5)
    sites = [(i, 30 + rng.uniform(0, 0.2), -98 + rng.uniform(0, 0.2)) for i in range(40)]
    spots = [(30 + rng.uniform(0, 0.2), -98 + rng.uniform(0, 0.2)) for _ in range(150)] + [(30.1, -97.9)] * 20
    segments = frame(spark, "road_segments", [{"SEGMENT_ID": i, "FROM_LAT": a, "FROM_LON": b, "TO_LAT": a, "TO_LON": b} for i, a, b in sites])
    located = [{"CRASH_ID": i, "LATITUDE": a, "LONGITUDE": b} for i, (a, b) in enumerate(spots)]
    located += [located[3], {"CRASH_ID": 800, "LATITUDE": 30.0}, {"CRASH_ID": 801, "LATITUDE": 30.1, "LONGITUDE": -97.9}]
    reports = [report(i, places.GRAVE[i % 2]) for i in range(len(spots))] + [report(800, "KILLED"), report(801, "KILLED"), report(801, "NOT INJURED", 2)]
    found = places.ambulance_post_sites(frame(spark, "crash_locations", located), frame(spark, "crash_reports", reports), segments, posts, 3000.0)
    expected = greedy_posts(spots, sites, posts, 3000.0)
    assert [tuple(r)[:3] for r in found.collect()] == [e[:3] for e in expected]
    assert [r.reached_share for r in found.collect()] == pytest.approx([e[3] for e in expected])


def test_sites_around_a_post_are_not_sent_through_the_driver(spark):
    crashes = spark.createDataFrame([(0, 0, 31.0, -97.0, 2)], "cell_row long, cell_col long, LATITUDE double, LONGITUDE double, n long")
    rows = [(1, 0, 0, 31.02, -97.0), (2, 0, 0, 31.03, -97.0), (3, 0, 0, 32.0, -97.0), (4, 0, 1, 31.0, -97.0)]
    sites = spark.createDataFrame(rows, "SEGMENT_ID long, cell_row long, cell_col long, FROM_LAT double, FROM_LON double")
    again = places.reached_again(crashes, sites, 30.98, 3000.0)
    assert [r.SEGMENT_ID for r in again.collect()] == [1]
    assert "BroadcastExchange" not in again._jdf.queryExecution().executedPlan().toString()


def test_no_grave_crash_needs_no_post(spark):
    none = [frame(spark, t, []) for t in ("crash_locations", "crash_reports", "road_segments")]
    assert places.ambulance_post_sites(*none).collect() == []


def test_open_cases_count_until_they_are_last_seen(spark):
    def case(nbr, ended=None, outcome=None, filed=0):
        at = None if ended is None else T0 + dt.timedelta(days=filed + ended)
        return {"CASE_ID": nbr, "FILED_AT": T0 + dt.timedelta(days=filed), "DISPOSED_AT": at, "DISPOSITION_ID": outcome}

    # Two cases end on day 2, one is open since day 7 of 10, one ends on day 10.
    rows = [case(1, 2, "DISMISSED"), case(1, 2, "DISMISSED"), case(2, 2, " convicted "), case(3, filed=7), case(4, 10, "CONVICTED")]
    found = courts.citation_case_outcomes(frame(spark, "citation_cases", rows), frame(spark, "unit_charges", [])).collect()
    shares = {(r.days, r.outcome): (r.charge_group, r.at_risk, r.ended_share) for r in found}
    assert shares[2, "DISMISSED"] == ("UNMATCHED", 4, 0.25)
    # Half were left after day 2, and the only case still followed ended as well.
    assert shares[10, "CONVICTED"] == ("UNMATCHED", 1, 0.25 + 0.5)
    assert len(found) == 3
    assert courts.citation_case_outcomes(frame(spark, "citation_cases", []), frame(spark, "unit_charges", [])).collect() == []


def test_published_persons_look_like_ten(spark, sf0001):
    published = jobs.person_public_release(spark, sf0001)
    alike = published.groupBy("detail_level", *release.PROFILE).count()
    assert alike.agg({"count": "min"}).first()[0] >= 10
    levels = release.release_levels(read_table(spark, sf0001, "crash_persons"))
    assert levels.count() == read_table(spark, sf0001, "crash_persons").select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()


def test_persons_left_over_are_withheld(spark):
    rows = [person(i, 1, PRSN_AGE=20 + i % 2, DRVR_ZIP="78701" if i % 2 else " 78701-1234 ", PRSN_GNDR_ID="MALE") for i in range(10)]
    rows += [person(50 + i, 1, PRSN_AGE=30, PRSN_GNDR_ID="FEMALE") for i in range(9)] + [rows[0]]
    found = release.release_levels(frame(spark, "crash_persons", rows)).groupBy("detail_level", "zip_area", "age_from").count().collect()
    assert sorted(map(tuple, found), key=str) == [(1, "78701", 20, 10), (None, None, None, 9)]
