"""Column expressions: cleaning, typing, time keys and money arithmetic.

All are built-in Spark SQL expressions, so they run inside whole-stage codegen and
behave the same in batch and streaming plans.
"""

from salesyard.functions.money import line_amount, line_profit, sum_exact
from salesyard.functions.text import clean_text, nullify, strip_spaces
from salesyard.functions.time import (
    epoch_text_to_timestamp,
    parse_instant,
    utc_date,
    utc_month_key,
    utc_year,
)
from salesyard.functions.typing import (
    contains_hyphen,
    digits_to_int,
    price_to_decimal,
    ssn_to_long,
    whole_number_to_int,
)

__all__ = [
    "clean_text",
    "contains_hyphen",
    "digits_to_int",
    "epoch_text_to_timestamp",
    "line_amount",
    "line_profit",
    "nullify",
    "parse_instant",
    "price_to_decimal",
    "ssn_to_long",
    "strip_spaces",
    "sum_exact",
    "utc_date",
    "utc_month_key",
    "utc_year",
    "whole_number_to_int",
]
