"""Answers of the business questions worked out by hand on a few made-up rows."""

from decimal import Decimal

import pytest

from salesyard.plans import questions as Q


@pytest.fixture(scope="module")
def star(spark):
    orders = [("o1", "r1", "NC"), ("o2", "r1", None), ("o3", "r2", "NC"), ("o4", None, "NC")]
    lines = [("o1", "p1", 2, "10.00"), ("o1", "p1", 1, "20.00"), ("o2", "p2", 1, "5.00"), ("o3", "p1", 1, None), ("o3", "px", 1, "9.00"), ("o4", "p1", 1, "7.00")]
    # r1 has a record for each way its number was written, so its lines count twice.
    reps = [("r1", "Ann", "Ash", True), ("r1", "Ann", "Ash", False), ("r2", "Bo", "Birch", True)]
    products = [("p1", "green", "4.005"), ("p2", "red", "1000000000.00")]
    return Q.Star(
        orders=spark.createDataFrame(orders, "order_id string, sales_rep_id string, shipping_address_state string"),
        line_items=spark.createDataFrame([(*x[:3], x[3] and Decimal(x[3])) for x in lines], "order_id string, product_id string, product_quantity int, product_sold_price decimal(10,2)"),
        sales_reps=spark.createDataFrame(reps, "sales_rep_id string, sales_rep_first_name string, sales_rep_last_name string, _error_ssn_format boolean"),
        products=spark.createDataFrame(products, "product_id string, color string, price string"),
    )


def test_profit_keeps_every_digit_and_large_prices(star):
    rows = {r["sales_rep_id"]: (r["line_count"], r["total_profit"]) for r in Q.profit_by_rep(star).collect()}
    ann = 2 * (2 * 5.995 + 15.995 + 5 - 1e9)
    assert rows["r1"][0] == 6 and rows["r1"][1] == pytest.approx(ann, abs=1e-3)
    assert rows["r2"] == (1, None)


def test_price_statistics(star):
    assert tuple(Q.sold_price_stats(star).first()) == (Decimal("15.000000"), Decimal("10.00"), Decimal("20.00"))
    assert tuple(Q.sold_price_stats(star, color="blue").first()) == (None, None, None)
    groups = {tuple(r)[:3]: tuple(r)[3:] for r in Q.sold_price_stats_by_group(star).collect()}
    assert groups["green", "NC", True] == (3, Decimal("15.000000"), Decimal("10.00"), Decimal("20.00"))
    assert groups["red", None, False] == (1, Decimal("5.000000"), Decimal("5.00"), Decimal("5.00"))


def test_orders_without_lines(star):
    missing = Q.orders_without_lines(star.orders, star.line_items.where("order_id != 'o2'"))
    assert [tuple(r) for r in missing.collect()] == [("o2", 1)]
