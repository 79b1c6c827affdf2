"""Typing of landed text. A value that does not parse becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesyard.schemas import PRICE


def whole_number_to_int(c: Column) -> Column:
    """An optional sign and digits within int range, else NULL (``3.0`` is NULL)."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def digits_to_int(c: Column) -> Column:
    """All-digit text as an int, leading zeros dropped; NULL otherwise (zip codes)."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def contains_hyphen(c: Column) -> Column:
    """True when the text holds a hyphen, false otherwise, also for NULL."""
    return F.coalesce(c.contains("-"), F.lit(False))


def ssn_to_long(c: Column) -> Column:
    """The SSN with hyphens removed as a whole number; NULL unless the rest is all digits."""
    bare = F.translate(c, "-", "")
    return F.when(bare.rlike(r"^[0-9]+$"), bare.try_cast("long"))


def price_to_decimal(c: Column) -> Column:
    """A decimal number rounded half up to cents; NULL if not a number or over 8 integer digits."""
    # A cast to 18 decimals would round a first time; further digits can't change the cents.
    wide = F.regexp_replace(F.trim(c), r"(\.[0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")
    return F.round(wide, 2).try_cast(PRICE)
