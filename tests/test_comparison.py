"""Two small made-up databases compared by their answers."""

import uuid
from decimal import Decimal

import pytest

from salesyard.plans.comparison import compare_databases
from salesyard.sources.tables import Warehouse

ORDERS = [("o1", "r1", "NC"), ("o2", "r1", None), ("o3", "r2", "VA")]
LINES = [("o1", "p1", 2, "10.00"), ("o2", "p1", 1, "5.00"), ("o3", "p1", 1, "7.00")]


def _database(spark, scratch, orders, lines):
    tag = uuid.uuid4().hex[:10]
    wh = Warehouse(spark, f"compared_{tag}", f"{scratch}/{tag}")
    tables = {
        "batched_orders": ([], "order_id string"),
        "orders": (orders, "order_id string, sales_rep_id string, shipping_address_state string"),
        "line_items": ([(*x[:3], Decimal(x[3])) for x in lines], "order_id string, product_id string, product_quantity int, product_sold_price decimal(10,2)"),
        "sales_reps": ([("r1", "Ann", "Ash", True), ("r2", "Bo", "Birch", False)], "sales_rep_id string, sales_rep_first_name string, sales_rep_last_name string, _error_ssn_format boolean"),
        "products": ([("p1", "green", "4.00")], "product_id string, color string, price string"),
    }
    for name, (rows, schema) in tables.items():
        wh.save(spark.createDataFrame(rows, schema), name)
    return wh


@pytest.fixture()
def results(spark, scratch):
    return Warehouse(spark, f"results_{uuid.uuid4().hex[:10]}", f"{scratch}/results")


def _counts(rows):
    return {r["answer"]: tuple(r)[1:] for r in rows.collect()}


def test_changes_between_two_databases(spark, scratch, results):
    before = _database(spark, scratch, ORDERS, LINES)
    after = _database(spark, scratch, [*ORDERS[:2], ("o3", "r2", "TX")], [*LINES[:2], ("o3", "p1", 1, "7.01")])
    got = _counts(compare_databases(spark, before.database, after.database, tolerance=0.02, results=results))
    assert got == {"orders_by_state": (1, 1, 0, 2), "sold_price_stats_by_group": (1, 1, 0, 2), "profit_by_rep": (0, 0, 0, 2)}
    missing = results.table("compared_keys").where("answer = 'orders_by_state' and side = 'missing'").first()
    assert missing["key"] == {"shipping_address_state": "VA"} and [tuple(v) for v in missing["values"]] == [("count", "1", None)]

    finer = _counts(compare_databases(spark, before.database, after.database, tolerance=0.001, results=results))
    assert finer["profit_by_rep"] == (0, 0, 1, 1)
    changed = results.table("compared_keys").where("answer = 'profit_by_rep' and side = 'changed'").first()
    assert changed["key"]["sales_rep_id"] == "r2" and [tuple(v) for v in changed["values"]] == [("total_profit", "3.0", "3.01")]

    swapped = _counts(compare_databases(spark, after.database, before.database, results=results))
    assert swapped["orders_by_state"] == (1, 1, 0, 2)


def test_a_database_equals_itself_and_empty_ones_have_no_keys(spark, scratch, results):
    full, empty = _database(spark, scratch, ORDERS, LINES), _database(spark, scratch, [], [])
    assert set(_counts(compare_databases(spark, full.database, full.database, results=results)).values()) == {(0, 0, 0, 3), (0, 0, 0, 2)}
    assert results.table("schema_differences").count() == 0
    assert set(_counts(compare_databases(spark, empty.database, empty.database, results=results)).values()) == {(0, 0, 0, 0)}
    assert _counts(compare_databases(spark, full.database, empty.database, results=results))["orders_by_state"] == (3, 0, 0, 0)


def test_stored_schemas_are_compared_with_order_on_request(spark, scratch, results):
    plain, other = _database(spark, scratch, ORDERS, LINES), _database(spark, scratch, ORDERS, LINES)
    other.save(spark.createDataFrame([("green", "p1", 4.0)], "color string, product_id string, price double"), "products")
    differences = lambda: [tuple(r) for r in results.table("schema_differences").collect()]
    compare_databases(spark, plain.database, other.database, results=results)
    assert differences() == [("products", "column price is double, expected string")]
    compare_databases(spark, plain.database, other.database, strict_schemas=True, results=results)
    assert len(differences()) == 2 and any("order color, product_id" in text for _, text in differences())
