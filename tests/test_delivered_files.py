"""Loading a folder of delivered files. All records are made up for the test."""

import os
from decimal import Decimal

import pytest

from salesyard.plans.delivered import load_delivered_files
from salesyard.schemas import BATCHED_ORDERS, ORDER_FIELDS

VALUES = {"order_id": "o1", "product_id": "p1", "product_quantity": "2", "product_sold_price": "1.50"}


def record(separator, **values):
    return separator.join({**VALUES, **values}.get(f, "null") for f in ORDER_FIELDS)


def test_files_are_loaded_with_totals(spark, scratch):
    folder = f"{scratch}/in coming+1"
    os.makedirs(f"{folder}/a b")
    header = "\t".join(ORDER_FIELDS)
    files = {
        # A repeated header and an empty line after the first line are data.
        "a b/x 2018.csv": [header, record("\t"), header, "", record("\t", product_quantity="null")],
        "y2019.csv": [record(","), record(",", product_sold_price="4")],
        "a b/2019.csv": ["header only"],
        "products.xml": ["<products>", '<product product_id="p1"><price><usd>2</usd></price></product>', '<product product_id="p2"/>', "</products>"],
        "notes.md": ["other"],
    }
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w") as file:
            file.writelines(x + "\n" for x in lines)
    landing = f"{scratch}/landed"
    found = {r["file_name"]: tuple(r)[1:] for r in load_delivered_files(spark, folder, landing).collect()}
    assert found == {
        "a b/x 2018.csv": ("batched_orders", 4, Decimal("3.00")),
        "y2019.csv": ("batched_orders", 1, Decimal("8.00")),
        "a b/2019.csv": ("batched_orders", 0, None),
        "products.xml": ("products", 1, None),
    }
    stored = spark.read.parquet(landing)
    assert stored.columns == BATCHED_ORDERS.names and stored.count() == 5
    with pytest.raises(Exception, match="already exists"):
        load_delivered_files(spark, folder, landing)
