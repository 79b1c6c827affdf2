"""Feed documents at the edge of what counts as one JSON object. All payloads are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesyard.functions import parse_instant
from salesyard.operators.feed_rows import feed_line_items, feed_orders
from salesyard.sources.feed import read_order_json

VALID = {
    '{"orderId":"a","products":"x"}': None,
    '{"orderId":"a","products":[1,2]}': 2,
    '{"orderId":"a","shippingAddress":"here","products":[{"productId":"p","quantity":2}]}': 1,
    ' {"orderId":"a","products":[]}\n': 0,
    '{"orderId":"a","products":null}': None,
}
INVALID = ['{"orderId":"x"}] }', '{"orderId":"x"},"end"] }', '{"orderId":"x"},7', '{"orderId":"a"}{"orderId":"b"}', '{"orderId":"a"} junk }', "{'orderId':'a'}", '{"orderId":NaN}', '{"orderId":"a"', "[1]", "7", "", None]


def _feed(spark, payloads):
    at = dt.datetime(2020, 2, 1)
    return spark.createDataFrame([(f"f{i}", at, x) for i, x in enumerate(payloads)], "file_name string, arrived_at timestamp, payload string")


def test_validity_and_product_count(spark):
    rows = read_order_json(_feed(spark, [*VALID, *INVALID])).orderBy(F.substring("file_name", 2, 9).cast("int")).collect()
    assert [r["valid"] for r in rows] == [True] * len(VALID) + [False] * len(INVALID)
    assert [r["product_count"] for r in rows[: len(VALID)]] == list(VALID.values())


def test_odd_fields_leave_the_document_intact(spark):
    feed = _feed(spark, [*VALID, *INVALID])
    assert feed_orders(feed).count() == len(VALID)
    lines = sorted((r["ingest_file_name"], r["product_id"], r["product_quantity"]) for r in feed_line_items(feed).fillna("", "product_id").fillna(0).collect())
    assert lines == [("f1", "", 0), ("f1", "", 0), ("f2", "p", 2)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_instants_do_not_depend_on_the_session_zone(spark, zone):
    texts = {
        "2020-03-01": 1583020800,
        "12:00:00": None,
        "2020-03-01 12:00:00": 1583064000,
        "2020-03-01T12:00:00.5Z": 1583064000,
        "2020-03-01T12:00:00-05:00": 1583082000,
        "soon": None,
    }
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(x,) for x in texts], "t string").select("t", F.unix_seconds(parse_instant(F.col("t")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {t: s for t, s in rows} == texts
