"""Column expressions over crash labels: value sets, predicates and clean-up."""

from crashlens.functions.labels import (
    ALCOHOL_FACTORS,
    CAR_BODY_STYLES,
    SEVERE_DAMAGE,
    TWO_WHEELER_BODY_STYLES,
    any_in,
    clean_zip,
    has_alcohol_factor,
    is_car,
    is_insured,
    is_severe_damage,
    is_speeding_charge,
    is_two_wheeler,
    normalize_text,
)

__all__ = [
    "ALCOHOL_FACTORS",
    "CAR_BODY_STYLES",
    "SEVERE_DAMAGE",
    "TWO_WHEELER_BODY_STYLES",
    "any_in",
    "clean_zip",
    "has_alcohol_factor",
    "is_car",
    "is_insured",
    "is_severe_damage",
    "is_speeding_charge",
    "is_two_wheeler",
    "normalize_text",
]
