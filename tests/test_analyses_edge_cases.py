"""The analyses on small hand-written tables: NULLs, ties, copies, thresholds, empty input."""

from __future__ import annotations

from crashlens.plans import analyses as A
from tests.rows import frame, person, unit

CAR = "PASSENGER CAR, 4-DOOR"


def test_male_fatality_threshold_nulls_and_copies(spark):
    killed_male = {"PRSN_INJRY_SEV_ID": "KILLED", "PRSN_GNDR_ID": "MALE"}
    rows = [person(1, 1, i, DEATH_CNT=1, **killed_male) for i in range(3)]
    rows += [person(2, 1, i, DEATH_CNT=1, **killed_male) for i in range(2)]
    rows += [person(3, 1, 1, DEATH_CNT=3, **killed_male)]
    rows += [person(4, 1, 1, DEATH_CNT=None, **killed_male)]
    rows += [person(5, 1, 1, DEATH_CNT=5, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="Male")]
    rows += [person(6, 1, 1, DEATH_CNT=2, **killed_male)] * 2
    rows += [person(None, 1, 1, DEATH_CNT=3, **killed_male)]
    persons = frame(spark, "crash_persons", rows)
    assert A.male_fatality_crash_count(persons).collect()[0]["crash_count"] == 4
    got = {r["CRASH_ID"]: r["total_male_deaths"] for r in A.male_fatality_crashes(persons).collect()}
    assert got == {1: 3, 3: 3, 6: 4, None: 3}


def test_two_wheelers_exact_labels(spark):
    units = frame(
        spark,
        "crash_units",
        [
            unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE"),
            unit(1, 2, VEH_BODY_STYL_ID="POLICE MOTORCYCLE"),
            unit(2, 1, VEH_BODY_STYL_ID="MOTORCYCLE"),
            unit(2, 2, VEH_BODY_STYL_ID="motorcycle"),
            unit(3, 1, VEH_BODY_STYL_ID=None),
        ],
    )
    assert A.two_wheeler_count(units).collect()[0][0] == 3
    assert [tuple(r) for r in A.multi_two_wheeler_crashes(units).collect()] == [(1, 2)]


def test_top_makes_null_make_scores_zero(spark):
    driver = {"PRSN_INJRY_SEV_ID": "KILLED", "PRSN_AIRBAG_ID": "NOT DEPLOYED", "PRSN_TYPE_ID": "DRIVER"}
    persons = frame(spark, "crash_persons", [person(c, 1, **driver) for c in (1, 2, 3)])
    units = frame(
        spark,
        "crash_units",
        [unit(1, 1, VEH_BODY_STYL_ID=CAR), unit(2, 1, VEH_BODY_STYL_ID=CAR), unit(3, 1, VEH_BODY_STYL_ID="PICKUP", VEH_MAKE_ID="X")],
    )
    got = [tuple(r) for r in A.top_makes_fatal_no_airbag(persons, units).collect()]
    assert got == [("X", 1), (None, 0)]


def test_licensed_hit_and_run_pairs(spark):
    units = frame(spark, "crash_units", [unit(1, 1, VEH_HNR_FL="Y"), unit(2, 1, VEH_HNR_FL="N")])
    persons = frame(
        spark,
        "crash_persons",
        [
            person(1, 1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
            person(1, 1, 2, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
            person(1, 1, 3, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC."),
            person(2, 1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
        ],
    )
    assert A.licensed_hit_and_run_count(persons, units).collect()[0][0] == 2


def test_top_state_non_female(spark):
    units = frame(spark, "crash_units", [unit(1, 1, VEH_LIC_STATE_ID="S")])
    genders = ["MALE", "FEMALE", "UNKNOWN", None]
    persons = frame(spark, "crash_persons", [person(1, 1, i, PRSN_GNDR_ID=g) for i, g in enumerate(genders)])
    assert [tuple(r) for r in A.top_state_non_female(persons, units).collect()] == [("S", 2)]


def test_casualty_rank_ties_and_nulls(spark):
    counts = {"A": (9, 0), "B": (5, 0), "C": (4, 1), "D": (None, 99)}
    units = frame(
        spark,
        "crash_units",
        [unit(i, 1, VEH_MAKE_ID=m, TOT_INJRY_CNT=inj, DEATH_CNT=dead) for i, (m, (inj, dead)) in enumerate(counts.items())],
    )
    got = [tuple(r) for r in A.makes_by_casualty_rank(units).orderBy("row_num").collect()]
    assert got == [("C", 5, 3), ("D", None, 4)]


def test_top_ethnicity_per_style(spark):
    units = frame(
        spark,
        "crash_units",
        [
            unit(1, 1, VEH_BODY_STYL_ID="VAN"),
            unit(2, 1, VEH_BODY_STYL_ID="TRUCK"),
            unit(3, 1, VEH_BODY_STYL_ID="NA"),
            unit(4, 1, VEH_BODY_STYL_ID=None),
        ],
    )
    persons = frame(
        spark,
        "crash_persons",
        [
            person(1, 1, 1, PRSN_ETHNICITY_ID="G2"),
            person(1, 1, 2, PRSN_ETHNICITY_ID="G1"),
            person(2, 1, 1, PRSN_ETHNICITY_ID=None),
            person(2, 1, 2, PRSN_ETHNICITY_ID=None),
            person(2, 1, 3, PRSN_ETHNICITY_ID="G1"),
            person(3, 1, 1, PRSN_ETHNICITY_ID="G1"),
            person(4, 1, 1, PRSN_ETHNICITY_ID="G1"),
        ],
    )
    got = sorted(tuple(r) for r in A.top_ethnicity_by_body_style(units, persons).collect())
    assert got == [("TRUCK", None, 2), ("VAN", "G1", 1)]


def test_alcohol_zip_one_factor_enough(spark):
    units = frame(
        spark,
        "crash_units",
        [
            unit(1, 1, VEH_BODY_STYL_ID=CAR, CONTRIB_FACTR_1_ID=None, CONTRIB_FACTR_2_ID="HAD BEEN DRINKING"),
            unit(2, 1, VEH_BODY_STYL_ID=CAR, CONTRIB_FACTR_1_ID="had been drinking"),
        ],
    )
    persons = frame(
        spark,
        "crash_persons",
        [person(1, 1, 1, DRVR_ZIP="02134"), person(1, 1, 2, DRVR_ZIP="02134"), person(1, 1, 3), person(2, 1, 1, DRVR_ZIP="9")],
    )
    assert [tuple(r) for r in A.top_alcohol_zip_codes(units, persons).collect()] == [("02134", 2)]
    assert A.alcohol_car_count(units).collect()[0][0] == 1


def test_insured_severe_absence_test(spark):
    severe = {"VEH_DMAG_SCL_1_ID": "DAMAGED 6", "FIN_RESP_TYPE_ID": "LIABILITY POLICY"}
    units = frame(spark, "crash_units", [unit(c, 1, **severe) for c in (1, 2, 3, 4)])
    damages = frame(
        spark,
        "crash_damages",
        [
            {"CRASH_ID": 2, "DAMAGED_PROPERTY": "FENCE"},
            {"CRASH_ID": 3, "DAMAGED_PROPERTY": "FENCE"},
            {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
            {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
            {"CRASH_ID": 4, "DAMAGED_PROPERTY": "NONE"},
        ],
    )
    assert A.insured_severe_no_property_count(units, damages).collect()[0][0] == 2
    assert A.insured_severe_no_property_rows(units, damages).collect()[0][0] == 3


def test_insured_severe_null_crash_counts_once(spark):
    severe = {"VEH_DMAG_SCL_2_ID": "DAMAGED 7 HIGHEST", "FIN_RESP_TYPE_ID": "BOND"}
    units = frame(
        spark,
        "crash_units",
        [unit(None, 1, **severe), unit(None, 2, **severe), unit(5, 1, VEH_DMAG_SCL_1_ID="DAMAGED 5", FIN_RESP_TYPE_ID="NA")],
    )
    damages = frame(spark, "crash_damages", [{"CRASH_ID": None, "DAMAGED_PROPERTY": None}])
    assert A.insured_severe_no_property_count(units, damages).collect()[0][0] == 1
    assert A.insured_severe_no_property_rows(units, damages).collect()[0][0] == 2


def _speeding_tables(spark, plan: dict[str, tuple[int, int, int]]):
    """One unit per make with the given (speeding charges, endorsements, restrictions) rows."""
    units, charges, endorsements, restrictions = [], [], [], []
    for crash, (make, (s, e, r)) in enumerate(plan.items(), start=1):
        units.append(unit(crash, 1, VEH_MAKE_ID=make, VEH_COLOR_ID="RED", VEH_LIC_STATE_ID="TX"))
        charges += [{"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}] * s
        charges.append({"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "unsafe speed"})
        endorsements += [{"CRASH_ID": crash, "UNIT_NBR": 1, "DRVR_LIC_ENDORS_ID": "NONE"}] * e
        restrictions += [{"CRASH_ID": crash, "UNIT_NBR": 1, "DRVR_LIC_RESTRIC_ID": "NONE"}] * r
    return (
        frame(spark, "unit_charges", charges),
        frame(spark, "unit_endorsements", endorsements),
        frame(spark, "unit_restrictions", restrictions),
        frame(spark, "crash_units", units),
    )


def test_speeding_makes_multiply_joined_rows(spark):
    tables = _speeding_tables(spark, {"X": (2, 2, 3), "Y": (1, 1, 0)})
    assert [tuple(r) for r in A.top_speeding_makes(*tables).collect()] == [("X", 12)]
    multiplicity = [tuple(r) for r in A.licensed_speeding_multiplicity(*tables[:3]).collect()]
    assert multiplicity == [(1, 1, 2, 2, 3, 12)]


def test_speeding_makes_keep_ties_at_the_cut(spark):
    plan = {m: (n, 1, 1) for m, n in zip("ABCDEFG", [6, 5, 4, 3, 2, 2, 1])}
    got = sorted(tuple(r) for r in A.top_speeding_makes(*_speeding_tables(spark, plan)).collect())
    assert got == [("A", 6), ("B", 5), ("C", 4), ("D", 3), ("E", 2), ("F", 2)]


def test_empty_tables(spark):
    persons = frame(spark, "crash_persons", [])
    units = frame(spark, "crash_units", [])
    damages = frame(spark, "crash_damages", [])
    charges = frame(spark, "unit_charges", [])
    endorsements = frame(spark, "unit_endorsements", [])
    restrictions = frame(spark, "unit_restrictions", [])
    scalars = [
        A.male_fatality_crash_count(persons),
        A.two_wheeler_count(units),
        A.licensed_hit_and_run_count(persons, units),
        A.insured_severe_no_property_count(units, damages),
        A.insured_severe_no_property_rows(units, damages),
        A.alcohol_car_count(units),
        A.eligible_unit_count(charges, units),
    ]
    for df in scalars:
        assert [tuple(r) for r in df.collect()] == [(0,)]
    tables = [
        A.top_makes_fatal_no_airbag(persons, units),
        A.top_state_non_female(persons, units),
        A.makes_by_casualty_rank(units),
        A.top_ethnicity_by_body_style(units, persons),
        A.top_alcohol_zip_codes(units, persons),
        A.top_speeding_makes(charges, endorsements, restrictions, units),
        A.male_fatality_crashes(persons),
    ]
    for df in tables:
        assert df.count() == 0
