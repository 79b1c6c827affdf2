"""Typing rules: bad text becomes NULL, never an error."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesyard.functions import (
    clean_text,
    contains_hyphen,
    digits_to_int,
    epoch_text_to_timestamp,
    parse_instant,
    price_to_decimal,
    ssn_to_long,
    utc_date,
    utc_month_key,
    whole_number_to_int,
)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    assert _one(spark, ["  a b ", "", "   ", "null", " null ", "NULL", "\ta\t", None], clean_text) == [
        "a b", None, None, None, None, "NULL", "\ta\t", None,
    ]


def test_zip_and_quantity(spark):
    assert _one(spark, ["01234", "12a45", "", "99999999999", None], digits_to_int) == [1234, None, None, None, None]
    assert _one(spark, ["3", "3.0", "+4", "-2", "007", "2147483648", "x"], whole_number_to_int) == [3, None, 4, -2, 7, None, None]


def test_price(spark):
    got = _one(spark, ["1.005", "123456789.00", "99999999.994", "abc", "12", " 4.5 ", "-1.239", None, "1.0049999999999999999"], price_to_decimal)
    assert got == [Decimal("1.01"), None, Decimal("99999999.99"), None, Decimal("12.00"), Decimal("4.50"), Decimal("-1.24"), None, Decimal("1.00")]


def test_ssn(spark):
    assert _one(spark, ["123-45-6789", "123456789", None, "12-ab"], ssn_to_long) == [123456789, 123456789, None, None]
    assert _one(spark, ["123-45-6789", "123456789", None], contains_hyphen) == [True, False, False]


def test_epoch_and_month_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = _one(spark, ["1514764799", "1514764800", "x", "99999999999999999999", "253402300800"], epoch_text_to_timestamp)
        df = spark.createDataFrame([("1514764799",), ("1514764800",)], "v string")
        months = [r[0] for r in df.select(utc_month_key(epoch_text_to_timestamp(F.col("v")))).collect()]
        days = [r[0] for r in df.select(utc_date(epoch_text_to_timestamp(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ts[2] is None and ts[3] is None and ts[4] is None
    assert months == ["2017-12", "2018-01"]
    assert days == [dt.date(2017, 12, 31), dt.date(2018, 1, 1)]


def test_parse_instant(spark):
    got = _one(
        spark,
        ["2020-01-01T00:30:00+02:00", "2020-03-01 12:00:00", "2020-01-26T11:57:02.662Z", "2020-03-01T12:00:00-05:00", "junk"],
        parse_instant,
    )
    assert got == [
        dt.datetime(2019, 12, 31, 22, 30),
        dt.datetime(2020, 3, 1, 12, 0),
        dt.datetime(2020, 1, 26, 11, 57, 2, 662000),
        dt.datetime(2020, 3, 1, 17, 0),
        None,
    ]
