"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from carlot.functions.numbers import (
    decimal_text_to_double,
    exact_mean,
    exact_mean_double,
    integer_text_to_long,
    parse_flag,
    plain_number_to_double,
    round_half_up,
)
from carlot.functions.text import blank_to_null, is_missing, strip_ws, strip_ws_nullify
from carlot.functions.urls import listing_id_from_url

__all__ = [
    "blank_to_null", "decimal_text_to_double", "exact_mean", "exact_mean_double",
    "integer_text_to_long", "is_missing", "listing_id_from_url", "parse_flag",
    "plain_number_to_double", "round_half_up", "strip_ws", "strip_ws_nullify",
]
