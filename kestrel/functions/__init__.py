"""Column expressions built only from Spark's native functions, so they stay
inside whole-stage code generation and never call back into Python."""

from kestrel.functions.columns import (
    decide_class,
    first_non_empty,
    parse_day_month_year_or_iso,
    parse_iso_date,
    round_half_up,
    split_hash,
    truncate_text,
)

__all__ = [
    "decide_class",
    "first_non_empty",
    "parse_day_month_year_or_iso",
    "parse_iso_date",
    "round_half_up",
    "split_hash",
    "truncate_text",
]
