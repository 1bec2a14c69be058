"""Column expressions used by the jobs; all run inside Spark's generated code."""

from fintally.functions.columns import (
    blank_to_null,
    decimal_numeral,
    dmy_month_name_date,
    dmy_slash_date,
    dmy_slash_shape_ok,
    fiscal_year_label,
    full_name,
    holding_term,
    integer_numeral,
    is_numeral,
    iso_date,
    strip_ws,
)

__all__ = [
    "blank_to_null",
    "decimal_numeral",
    "dmy_month_name_date",
    "dmy_slash_date",
    "dmy_slash_shape_ok",
    "fiscal_year_label",
    "full_name",
    "holding_term",
    "integer_numeral",
    "is_numeral",
    "iso_date",
    "strip_ws",
]
