"""Random small tables: the pre-aggregated pair counts equal a brute-force join in Python,
and results do not depend on row order or partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.plans import analyses as A
from tests.rows import frame, person, unit

CRASH = st.one_of(st.none(), st.integers(1, 3))
NBR = st.one_of(st.none(), st.integers(1, 2))

units_st = st.lists(
    st.fixed_dictionaries(
        {
            "CRASH_ID": CRASH,
            "UNIT_NBR": NBR,
            "VEH_MAKE_ID": st.sampled_from(["A", "B", "a", None]),
            "VEH_BODY_STYL_ID": st.sampled_from(["PICKUP", "PICKUP ", "TRUCK", "VAN", None]),
            "VEH_LIC_STATE_ID": st.sampled_from(["TX", " TX", None]),
            "VEH_HNR_FL": st.sampled_from(["Y", "N", None]),
            "CONTRIB_FACTR_1_ID": st.sampled_from(["HAD BEEN DRINKING", "NONE", None]),
            "VEH_DMAG_SCL_1_ID": st.sampled_from(["DAMAGED 6", "DAMAGED 2", None]),
            "FIN_RESP_TYPE_ID": st.sampled_from(["BOND", "NA", None]),
        }
    ),
    max_size=8,
)
persons_st = st.lists(
    st.fixed_dictionaries(
        {
            "CRASH_ID": CRASH,
            "UNIT_NBR": NBR,
            "PRSN_TYPE_ID": st.sampled_from(["DRIVER", "driver", None]),
            "PRSN_INJRY_SEV_ID": st.sampled_from(["KILLED", "NOT INJURED", None]),
            "PRSN_AIRBAG_ID": st.sampled_from(["NOT DEPLOYED", None]),
            "PRSN_GNDR_ID": st.sampled_from(["MALE", "FEMALE", None]),
            "DRVR_LIC_TYPE_ID": st.sampled_from(["DRIVER LICENSE", None]),
            "DRVR_ZIP": st.sampled_from(["78701", " 78701", None]),
        }
    ),
    max_size=10,
)
damages_st = st.lists(
    st.fixed_dictionaries({"CRASH_ID": CRASH, "DAMAGED_PROPERTY": st.sampled_from(["FENCE", "", None])}), max_size=5
)

def _units(spark, rows):
    return frame(spark, "crash_units", [unit(r["CRASH_ID"], r["UNIT_NBR"], **_rest(r)) for r in rows])


def _persons(spark, rows):
    return frame(spark, "crash_persons", [person(r["CRASH_ID"], r["UNIT_NBR"], 1, **_rest(r)) for r in rows])


def _rest(row):
    return {k: v for k, v in row.items() if k not in ("CRASH_ID", "UNIT_NBR")}


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _pairs(units, persons):
    return [
        (u, p)
        for u in units
        for p in persons
        if u["CRASH_ID"] is not None and u["UNIT_NBR"] is not None
        and (u["CRASH_ID"], u["UNIT_NBR"]) == (p["CRASH_ID"], p["UNIT_NBR"])
    ]


@SETTINGS
@given(units_st, persons_st)
def test_pair_counts_equal_brute_force(spark, units, persons):
    u = _units(spark, units)
    p = _persons(spark, persons)
    pairs = _pairs(units, persons)

    hnr = sum(1 for a, b in pairs if a["VEH_HNR_FL"] == "Y" and b["DRVR_LIC_TYPE_ID"] == "DRIVER LICENSE" and b["PRSN_TYPE_ID"] == "DRIVER")
    assert A.licensed_hit_and_run_count(p, u).collect()[0][0] == hnr

    states = Counter(a["VEH_LIC_STATE_ID"] for a, b in pairs if b["PRSN_GNDR_ID"] is not None and b["PRSN_GNDR_ID"] != "FEMALE")
    got = A.top_state_non_female(p, u).collect()
    if not states:
        assert got == []
    else:
        scores = {s: (n if s is not None else 0) for s, n in states.items()}
        assert got[0][1] == max(scores.values())

    cars = {"PICKUP", "TRUCK"}
    makes = Counter()
    for a, b in pairs:
        if a["VEH_BODY_STYL_ID"] in cars and b["PRSN_INJRY_SEV_ID"] == "KILLED" and b["PRSN_AIRBAG_ID"] == "NOT DEPLOYED" and b["PRSN_TYPE_ID"] == "DRIVER":
            makes[a["VEH_MAKE_ID"]] += 1 if a["VEH_MAKE_ID"] is not None else 0
            makes.setdefault(a["VEH_MAKE_ID"], 0)
    expected = sorted(makes.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:5]
    assert [tuple(r) for r in A.top_makes_fatal_no_airbag(p, u).collect()] == expected

    zips = Counter(b["DRVR_ZIP"] for a, b in pairs if a["VEH_BODY_STYL_ID"] in cars and a["CONTRIB_FACTR_1_ID"] == "HAD BEEN DRINKING" and b["DRVR_ZIP"] is not None)
    expected_zips = sorted(zips.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [tuple(r) for r in A.top_alcohol_zip_codes(u, p).collect()] == expected_zips


@SETTINGS
@given(units_st, damages_st)
def test_absence_test_equals_left_join(spark, units, damages):
    u = _units(spark, units)
    d = frame(spark, "crash_damages", damages)
    kept = []
    for r in units:
        if r["VEH_DMAG_SCL_1_ID"] != "DAMAGED 6" or r["FIN_RESP_TYPE_ID"] in (None, "NA"):
            continue
        matches = [x for x in damages if r["CRASH_ID"] is not None and x["CRASH_ID"] == r["CRASH_ID"]]
        rows = matches if matches else [{"DAMAGED_PROPERTY": None}]
        kept += [r["CRASH_ID"] for x in rows if x["DAMAGED_PROPERTY"] is None]
    assert A.insured_severe_no_property_rows(u, d).collect()[0][0] == len(kept)
    assert A.insured_severe_no_property_count(u, d).collect()[0][0] == len(set(kept))


@SETTINGS
@given(units_st, persons_st)
def test_row_order_and_partitioning_do_not_matter(spark, units, persons):
    u1, p1 = _units(spark, units), _persons(spark, persons)
    u2 = _units(spark, list(reversed(units))).repartition(3)
    p2 = _persons(spark, list(reversed(persons))).repartition(2)
    for build in (
        lambda u, p: A.top_ethnicity_by_body_style(u, p),
        lambda u, p: A.makes_by_casualty_rank(u),
        lambda u, p: A.male_fatality_crashes(p),
    ):
        assert sorted(map(tuple, build(u1, p1).collect()), key=str) == sorted(map(tuple, build(u2, p2).collect()), key=str)
