"""Estimates stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from salesyard.plans import jobs
from salesyard.plans.questions import approx_distinct_customers_by_state


def test_distinct_customers_within_five_percent(spark, tiny, odd):
    for folder in (tiny, odd):
        approx = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_state(spark, folder).collect()}
        exact = {
            r[0]: r[1]
            for r in jobs.all_orders(spark, folder).groupBy("shipping_address_state").agg(F.count_distinct("customer_id")).collect()
        }
        assert set(approx) == set(exact)
        for state, n in exact.items():
            assert abs(approx[state] - n) <= 0.05 * n, state


def test_small_states_are_counted_exactly(spark):
    rows = [(f"s{i}", f"c{i}-{j % n}") for i in range(600) for n in [i % 30] for j in range(2 * n)] + [("none", None)]
    found = approx_distinct_customers_by_state(spark.createDataFrame(rows, "shipping_address_state string, customer_id string"))
    assert {r[0]: r[1] for r in found.collect()} == {"none": 0} | {f"s{i}": i % 30 for i in range(600) if i % 30}


def test_quantiles_within_one_percent_rank(spark, tiny, odd):
    for folder in (tiny, odd):
        prices = sorted(
            r[0] for r in jobs.all_line_items(spark, folder).select("product_sold_price").collect() if r[0] is not None
        )
        n = len(prices)
        rows = jobs.approx_sold_price_quantiles(spark, folder).collect()
        assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
        for r in rows:
            ranks = [i + 1 for i, p in enumerate(prices) if p == r["value"]]
            assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n
