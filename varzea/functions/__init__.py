"""Column expressions: keys, outcomes and cleaning rules."""

from varzea.functions.cleaning import (
    blank_to_null,
    finished_flag,
    is_plain_digits,
    leading_int,
    normalized_type,
    parse_flag,
    trim_text_columns,
)
from varzea.functions.keys import composite_key, surrogate_key
from varzea.functions.outcomes import both_scored, outcome_letter, outcome_points, result_letter

__all__ = [
    "blank_to_null",
    "both_scored",
    "composite_key",
    "finished_flag",
    "is_plain_digits",
    "leading_int",
    "normalized_type",
    "outcome_letter",
    "outcome_points",
    "parse_flag",
    "result_letter",
    "surrogate_key",
    "trim_text_columns",
]
