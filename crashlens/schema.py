"""Declared schemas of the seven crash tables, and of others that some jobs join to them.

Column names, order and types follow the extract's data dictionary. Every
column is nullable; which columns must be present to load a row is decided by
``KEY_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRASH_REPORTS = _schema(
    ("CRASH_ID", _L),
    ("RPT_VERSION", _I),
    ("CRASH_TS", _TS),
    ("REPORTED_AT", _TS),
    ("CNTY_NAME", _S),
    ("CRASH_SEV_ID", _S),
    ("SPEED_LIMIT", _I),
    ("WTHR_COND_ID", _S),
    ("NARRATIVE", _S),
)

CRASH_UNITS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("UNIT_DESC_ID", _S),
    ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S),
    ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S),
    ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S),
    ("VEH_MAKE_ID", _S),
    ("VEH_BODY_STYL_ID", _S),
    ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S),
    ("CONTRIB_FACTR_2_ID", _S),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
    ("REPORTED_AT", _TS),
)

CRASH_PERSONS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S),
    ("PRSN_AGE", _I),
    ("PRSN_GNDR_ID", _S),
    ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_AIRBAG_ID", _S),
    ("PRSN_ALC_RSLT_ID", _S),
    ("DEATH_CNT", _I),
    ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_ZIP", _S),
)

UNIT_CHARGES = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("CHARGE", _S),
    ("CITATION_NBR", _S),
)

UNIT_ENDORSEMENTS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("DRVR_LIC_ENDORS_ID", _S),
)

UNIT_RESTRICTIONS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("DRVR_LIC_RESTRIC_ID", _S),
)

CRASH_DAMAGES = _schema(
    ("CRASH_ID", _L),
    ("DAMAGED_PROPERTY", _S),
)

# Table name -> declared schema, in the extract's order.
TABLES: dict[str, T.StructType] = {
    "crash_reports": CRASH_REPORTS,
    "crash_units": CRASH_UNITS,
    "crash_persons": CRASH_PERSONS,
    "unit_charges": UNIT_CHARGES,
    "unit_endorsements": UNIT_ENDORSEMENTS,
    "unit_restrictions": UNIT_RESTRICTIONS,
    "crash_damages": CRASH_DAMAGES,
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Tables from other offices: where crashes happened, the roads, and the courts' cases.
RELATED_TABLES: dict[str, T.StructType] = {
    "crash_locations": _schema(("CRASH_ID", _L), ("LATITUDE", _D), ("LONGITUDE", _D)),
    "road_segments": _schema(
        ("SEGMENT_ID", _L),
        ("ROAD_ID", _L),
        ("FROM_LAT", _D),
        ("FROM_LON", _D),
        ("TO_LAT", _D),
        ("TO_LON", _D),
        ("DAILY_TRAFFIC", _I),
    ),
    "citation_cases": _schema(
        ("CASE_ID", _L),
        ("CRASH_ID", _L),
        ("CITATION_NBR", _S),
        ("FILED_AT", _TS),
        ("DISPOSED_AT", _TS),
        ("DISPOSITION_ID", _S),
        ("FINE_CENTS", _L),
    ),
}

# Columns without which a row cannot be placed in the crash/unit/person hierarchy.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "crash_reports": ("CRASH_ID", "RPT_VERSION"),
    "crash_units": ("CRASH_ID", "UNIT_NBR"),
    "crash_persons": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    "unit_charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    "unit_endorsements": ("CRASH_ID", "UNIT_NBR"),
    "unit_restrictions": ("CRASH_ID", "UNIT_NBR"),
    "crash_damages": ("CRASH_ID",),
    "crash_locations": ("CRASH_ID",),
    "road_segments": ("SEGMENT_ID",),
    "citation_cases": ("CASE_ID",),
}

# A vehicle or other unit within a crash.
UNIT_KEY: tuple[str, ...] = ("CRASH_ID", "UNIT_NBR")
# A person within a unit.
PERSON_KEY: tuple[str, ...] = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def schema_of(table: str) -> T.StructType:
    """Declared schema of ``table``; unknown names raise ``KeyError``."""
    try:
        return TABLES.get(table) or RELATED_TABLES[table]
    except KeyError:
        raise KeyError(f"unknown crash table {table!r}; known: {', '.join([*TABLES, *RELATED_TABLES])}") from None
