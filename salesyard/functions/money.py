"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def line_amount(quantity: Column, sold_price: Column) -> Column:
    """Quantity times unit price, exact; NULL when either is missing."""
    return quantity.cast("decimal(10,0)") * sold_price


def line_profit(sold_price: Column, list_price: Column, quantity: Column) -> Column:
    """(sold price - list price) * quantity. May be negative; NULL when any input is."""
    return (sold_price - list_price) * quantity.cast("decimal(10,0)")


def sum_exact(c: Column) -> Column:
    """Sum of decimal amounts as decimal(38,2); NULL when nothing is summed."""
    return F.sum(c).cast(TOTAL)
