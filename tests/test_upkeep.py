"""Figures that are kept up to date equal those computed from everything at once. All orders
are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_rows
from salesyard.operators.sessions import customer_sessions
from salesyard.plans import customer_months, reference_sql
from salesyard.plans.sales_upkeep import FIGURES, SalesByMonth, document_deliveries
from salesyard.sources.feed import valid_documents
from salesyard.streaming import jobs as stream_jobs
from salesyard.streaming.queries import feed_path


def _expected(files):
    """Month -> lines, orders and revenue over the latest document of every order."""
    latest = {}
    for name, (at, order, month, prices) in sorted(files.items(), key=lambda x: (x[1][0], x[0])):
        latest[order or name] = (order, month, prices)
    found = {}
    for order, month, prices in latest.values():
        if prices:
            lines, orders, revenue = found.get(month, (0, 0, None))
            priced = [p for p in prices if p is not None]
            found[month] = (lines + len(prices), orders + (order is not None), (revenue or 0) + sum(priced) if priced else revenue)
    return found


def _documents(spark, files):
    rows = []
    for name, (at, order, month, prices) in files.items():
        items = ",".join('{"quantity":1}' if p is None else f'{{"quantity":1,"soldPrice":{p}}}' for p in prices)
        head = f'"orderId":"{order}",' if order else ""
        rows.append((name, dt.datetime(2020, 1, at), f'{{{head}"submittedAt":"{month}-03","products":[{items}]}}'))
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, payload string")


def test_any_sequence_of_loads_gives_the_full_figures(spark, warehouse, monkeypatch):
    chance, loaded, sales = random.Random(8), {}, SalesByMonth(warehouse)
    for step in range(4):
        names = chance.sample([f"f{i}" for i in range(9)], 5)
        load = {
            n: (chance.randrange(1, 5), chance.choice(["a", "b", "c", None]), chance.choice(["2019-12", "2020-01", "2020-02"]), [chance.choice([None, 5, 7]) for _ in range(chance.randrange(4))])
            for n in names
        }
        loaded |= load
        deliveries = document_deliveries(valid_documents(_documents(spark, load)))
        if step == 1:
            before = sorted(map(tuple, sales.figures().collect()))
            with monkeypatch.context() as patched:
                patched.setattr(spark, "createDataFrame", lambda *args: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    sales.add(deliveries)
            assert warehouse.table(FIGURES).select("load").distinct().count() == 2
            assert sorted(map(tuple, sales.figures().collect())) == before
        sales.add(deliveries)
        assert {r[0]: tuple(r[1:]) for r in sales.figures().collect()} == _expected(loaded)
    before = sorted(map(tuple, sales.figures().collect()))
    sales.add(deliveries)
    assert sorted(map(tuple, sales.figures().collect())) == before
    sales.add(deliveries.limit(0), spark.createDataFrame([(n,) for n in loaded], "file_name string"))
    assert sales.figures().count() == 0


def test_exports_and_feed_match_reference_sql(spark, odd):
    got = stream_jobs.refresh_sales_by_month(spark, odd, feed_path(odd), 1000)
    cols, want = duckdb_rows(odd, reference_sql.REFRESH_SALES_BY_MONTH)
    assert got.columns == cols and differences([tuple(r) for r in got.collect()], want) == []


def test_customers_of_periods(spark, warehouse):
    months = ["2019-11", "2019-12", "2020-01", "2020-02"]
    rows = [(f"c{i % 700}" if i % 9 else None, months[i % 4] if i % 7 else None) for i in range(6000)] + [("one", "2018-01"), ("two", "2018-01")] * 3
    orders = spark.createDataFrame(rows, "customer_id string, submitted_yyyy_mm string")
    for part in (orders.filter("submitted_yyyy_mm < '2020'"), orders, orders.limit(500)):
        customer_months.add_orders(warehouse, part)
    periods = [("2018-01", "2018-01"), ("2017-02", "2019-11"), ("2019-12", "2020-01"), ("2019-01", "2020-02")]
    asked = spark.createDataFrame(periods, "first_month string, last_month string")
    found = {(r[0], r[1]): r[2] for r in customer_months.customers_in_period(warehouse, asked).collect()}
    for first, last in periods:
        exact = len({c for c, month in rows if c and month and first <= month <= last})
        assert abs(found[first, last] - exact) <= (0.05 * exact if exact >= 20 else 0)
    assert customer_months.periods_ending_each_month(warehouse).filter("last_month = '2020-01'").first()[0] == "2019-02"


def test_sessions_equal_a_walk_through_the_events(spark):
    chance, rows = random.Random(9), []
    for user in range(40):
        at = dt.datetime(2020, 3, 27)
        for _ in range(chance.randrange(1, 25)):
            at += dt.timedelta(minutes=chance.choice([0, 0, 1, 50, 600, 1439, 1440]))
            rows.append((user, at, chance.choice(["view", "click", "purchase", "View", None])))
    rows += [(None, at, "view"), (1, None, "view")]
    expected = []
    for user in range(40):
        session = []
        for event in [*sorted((x[1:] for x in rows if x[0] == user and x[1]), key=lambda x: x[0]), (dt.datetime.max, None)]:
            if session and event[0] - session[-1][0] >= dt.timedelta(hours=24):
                times = {kind: [t for t, k in session if k == kind] for kind in ("view", "click", "purchase")}
                converted = any(v < c < p for v in times["view"] for c in times["click"] for p in times["purchase"])
                expected.append((user, session[0][0], session[-1][0], len(session), converted))
                session = []
            session.append(event)
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string").repartition(3)
    assert sorted(map(tuple, customer_sessions(events).collect())) == sorted(expected)
    assert 0 < sum(x[-1] for x in expected) < len(expected)
