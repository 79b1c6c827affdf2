"""Text cleaning of landed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" once padding is stripped. Upper-case NULL is real text.
NULL_TOKENS = ("", "null")


def strip_spaces(c: Column) -> Column:
    """Remove space characters (not tabs) from both ends."""
    return F.trim(c)


def nullify(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the value is one of the missing-value tokens, otherwise the value."""
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column, tokens=NULL_TOKENS) -> Column:
    """Strip padding spaces, then turn empty strings and the text ``null`` into NULL."""
    return nullify(strip_spaces(c), tokens)
