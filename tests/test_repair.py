"""Repaired order headers worked out by hand on made-up rows."""

import datetime as dt

from salesyard.operators.repair import REPAIRED, repair_orders

SCHEMA = "order_id string, " + ", ".join(f"{x} {dict(shipping_address_zip='int', submitted_at='timestamp').get(x, 'string')}" for x in REPAIRED)
DAY = dt.datetime(2018, 5, 1, 12)


def test_each_column_takes_the_value_most_rows_hold(spark):
    rows = [
        # The city is cut on one row and missing on two; the rep is outvoted; zips tie.
        ("o1", "c", "r1", "Al", "1 Elm", "Springfi", "NC", 20, DAY),
        ("o1", "c", "r1", "Al", "1 Elm", "Springfield", "NC", 10, DAY),
        ("o1", "c", "r2", "Al", "1 Elm", None, "NC", None, DAY),
        ("o1", "c", "r1", "Al", "1 Elm", None, "NC", None, None),
        # Repeated rows agree.
        ("o2", "c", None, "B", "b", "b", "b", 1, None),
        ("o2", "c", None, "B", "b", "b", "b", 1, None),
        (None, "c", "r", "B", "b", "b", "b", 1, DAY),
    ]
    got = {r["order_id"]: tuple(r)[1:] for r in repair_orders(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "o1": ("c", "r1", "Al", "1 Elm", "Springfield", "NC", 10, DAY, "2018-05", 4),
        "o2": ("c", None, "B", "b", "b", "b", 1, None, None, 0),
    }
    assert repair_orders(spark.createDataFrame([], SCHEMA)).count() == 0
