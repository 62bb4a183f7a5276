"""Label sets and predicates used by the analyses.

All label tests are exact and case-sensitive: ``motorcycle`` or ``PICKUP ``
(with a trailing blank) do not belong to the sets below. The expressions are
built-in Spark functions, so they run inside whole-stage code generation and
are pushed into Parquet scans where possible.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body styles counted as cars (passenger cars, pickups, SUVs, trucks, police cars).
CAR_BODY_STYLES: tuple[str, ...] = (
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "PICKUP",
    "POLICE CAR/TRUCK",
    "SPORT UTILITY VEHICLE",
    "TRUCK",
)

# Body styles counted as two-wheelers.
TWO_WHEELER_BODY_STYLES: tuple[str, ...] = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Contributing-factor labels that mean alcohol was involved.
ALCOHOL_FACTORS: tuple[str, ...] = ("HAD BEEN DRINKING", "UNDER INFLUENCE - ALCOHOL")

# Vehicle damage ratings counted as severe (above 4 on the 1-7 scale).
SEVERE_DAMAGE: tuple[str, ...] = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Text that marks a speeding charge; matched case-sensitively anywhere in the charge.
SPEEDING_MARK = "SPEED"

KILLED = "KILLED"
MALE = "MALE"
FEMALE = "FEMALE"
DRIVER = "DRIVER"
NOT_DEPLOYED = "NOT DEPLOYED"
DRIVER_LICENSE = "DRIVER LICENSE"
MOTOR_VEHICLE = "MOTOR VEHICLE"
NOT_AVAILABLE = "NA"

# White space as the text clean-ups understand it: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_in(columns: Iterable[str | Column], values: Iterable[str]) -> Column:
    """True when any of ``columns`` holds one of ``values``.

    One match is enough even if another column is NULL; the result is NULL
    only when no column matches and at least one is NULL, which a filter drops.
    """
    vals = list(values)
    tests = [_col(c).isin(vals) for c in columns]
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out


def is_car(body_style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    return _col(body_style).isin(list(CAR_BODY_STYLES))


def is_two_wheeler(body_style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    return _col(body_style).isin(list(TWO_WHEELER_BODY_STYLES))


def has_alcohol_factor(
    factor_1: str | Column = "CONTRIB_FACTR_1_ID", factor_2: str | Column = "CONTRIB_FACTR_2_ID"
) -> Column:
    return any_in([factor_1, factor_2], ALCOHOL_FACTORS)


def is_severe_damage(
    scale_1: str | Column = "VEH_DMAG_SCL_1_ID", scale_2: str | Column = "VEH_DMAG_SCL_2_ID"
) -> Column:
    return any_in([scale_1, scale_2], SEVERE_DAMAGE)


def is_insured(fin_resp: str | Column = "FIN_RESP_TYPE_ID") -> Column:
    """Proof of insurance is present: not NULL and not the ``NA`` label."""
    c = _col(fin_resp)
    return c.isNotNull() & (c != NOT_AVAILABLE)


def is_speeding_charge(charge: str | Column = "CHARGE") -> Column:
    """Charge text contains ``SPEED`` (case-sensitive); NULL for a NULL charge."""
    return _col(charge).contains(SPEEDING_MARK)


def normalize_text(text: str | Column) -> Column:
    """Trim, collapse inner white space to one blank and upper-case by Unicode rules.

    NULL stays NULL; text that is only white space becomes ``''``.
    """
    collapsed = F.regexp_replace(_col(text), WHITE_SPACE + "+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | \z", ""))


def clean_zip(zip_code: str | Column = "DRVR_ZIP") -> Column:
    """Five-digit zip as text, or NULL.

    White space is trimmed; five ASCII digits are kept as they are, ZIP+4
    (``78701-1234``) keeps its first five characters, anything else is NULL.
    """
    trimmed = F.regexp_replace(_col(zip_code), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return (
        F.when(trimmed.rlike(r"^[0-9]{5}\z"), trimmed)
        .when(trimmed.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.substring(trimmed, 1, 5))
        .otherwise(F.lit(None).cast("string"))
    )
