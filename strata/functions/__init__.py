"""Column expressions shared by the operators; all are built-in Spark expressions."""

from strata.functions.parsing import (
    PLAIN_DECIMAL, integer_part, parse_date, parse_timestamp_utc, plain_decimal,
    plain_integer, cast_by_name,
)
from strata.functions.exact import exact_sum
from strata.functions.names import standard_name, standard_names

__all__ = [
    "PLAIN_DECIMAL", "integer_part", "parse_date", "parse_timestamp_utc", "plain_decimal",
    "plain_integer", "cast_by_name", "exact_sum",
    "standard_name", "standard_names",
]
