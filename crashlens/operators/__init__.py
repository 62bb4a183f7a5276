"""Reusable DataFrame compositions shared by the analyses."""

from crashlens.operators.counting import count_distinct_values, count_rows, sum_or_zero
from crashlens.operators.joins import count_per_key_with_nulls, hot_keys, salted_inner_join, semi_join_values
from crashlens.operators.pairs import keyed_counts, pair_weights, sum_pairs
from crashlens.operators.ranking import (
    desc_then_label,
    most_frequent,
    rank_slice,
    top_k,
    top_k_with_ties,
    top_per_group,
    value_counts,
)
from crashlens.operators.versions import latest_per_key

__all__ = [
    "count_distinct_values",
    "count_per_key_with_nulls",
    "count_rows",
    "desc_then_label",
    "hot_keys",
    "keyed_counts",
    "latest_per_key",
    "most_frequent",
    "pair_weights",
    "rank_slice",
    "salted_inner_join",
    "semi_join_values",
    "sum_or_zero",
    "sum_pairs",
    "top_k",
    "top_k_with_ties",
    "top_per_group",
    "value_counts",
]
