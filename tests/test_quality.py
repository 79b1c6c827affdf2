"""Each check passes on clean rows and fails on dirty ones; rules skip on failed prerequisites."""

import datetime as dt

from salesyard.operators import quality
from salesyard.schemas import ORDER_FIELDS


def _rows(spark, values):
    schema = ", ".join(f"{n} string" for n in ORDER_FIELDS) + ", ingest_file_name string, ingested_at timestamp"
    out = []
    for v in values:
        d = dict.fromkeys(ORDER_FIELDS)
        d.update(v)
        out.append(tuple(d[n] for n in ORDER_FIELDS) + (v.get("ingest_file_name", "x/2017.txt"), v.get("ingested_at")))
    return spark.createDataFrame(out, schema)


def _by_column(df):
    return {r["column"]: r for r in df.collect()}


CLEAN = {"submitted_at": "1500000000", "order_id": "a" * 36, "sales_rep_ssn": "123-45-6789", "sales_rep_zip": "01234"}


def test_hygiene_checks(spark):
    clean = _rows(spark, [CLEAN, {}])
    for check in (quality.check_trimmed, quality.check_no_empty, quality.check_no_null_text):
        assert all(r["passed"] for r in check(clean).collect())
    dirty = _rows(spark, [{"order_id": " a", "customer_id": "  ", "sales_rep_id": " null", "product_id": "NULL"}])
    assert not _by_column(quality.check_trimmed(dirty))["order_id"]["passed"]
    assert not _by_column(quality.check_no_empty(dirty))["customer_id"]["passed"]
    null_text = _by_column(quality.check_no_null_text(dirty))
    assert not null_text["sales_rep_id"]["passed"] and null_text["product_id"]["passed"]


def test_lengths_and_lineage(spark):
    assert all(r["passed"] for r in quality.check_lengths(_rows(spark, [CLEAN, {}])).collect())
    bad = _by_column(quality.check_lengths(_rows(spark, [{"sales_rep_ssn": "1234", "submitted_at": "15"}])))
    assert bad["sales_rep_ssn"]["observed"] == 1 and bad["submitted_at"]["observed"] == 1 and bad["order_id"]["passed"]
    # 1514764800 is 2018-01-01T00:00:00Z: a late row in the 2017 file counts against 2018.
    lineage = _by_column(quality.check_lineage_file(_rows(spark, [{"submitted_at": "1514764800"}, {"submitted_at": "1500000000"}])))
    assert lineage["2018"]["observed"] == 1 and lineage["2017"]["passed"]


def test_ingest_date(spark):
    rows = _rows(spark, [{"ingested_at": dt.datetime(2021, 5, 1, 23, 59)}, {"ingested_at": dt.datetime(2021, 5, 2, 0, 1)}])
    assert quality.check_ingest_date(rows, "2021-05-01", 1).first()["passed"]
    assert quality.check_ingest_date(rows, "2021-05-03", 0).first()["observed"] == 0


def test_rules_skip_length_when_hygiene_fails(spark):
    rules = {(r["rule"], r["column"]): r for r in quality.run_rules(_rows(spark, [{"order_id": " short "}])).collect()}
    assert len(rules) == 66
    assert rules[("trimmed", "order_id")]["status"] == "failed"
    assert rules[("length", "order_id")]["status"] == "skipped" and rules[("length", "order_id")]["observed"] is None
    assert rules[("length", "customer_id")]["status"] == "passed"


def test_extremes_and_partitions(spark):
    products = spark.createDataFrame([(1.0, 0.9), (1.1, 1.0), (None, None)], "color_adj double, size_adj double")
    assert all(r["passed"] for r in quality.check_extremes(products, quality.ADJUSTMENT_RANGES).collect())
    off = spark.createDataFrame([(1.05, 0.9)], "color_adj double, size_adj double")
    assert not all(r["passed"] for r in quality.check_extremes(off, quality.ADJUSTMENT_RANGES).collect())
    orders = spark.createDataFrame([("2017-01",), ("2017-01",), ("2018-01",), (None,)], "m string")
    res = {r["month"]: r for r in quality.check_partitions(orders, "m", "2017-01", "2017-03").collect()}
    assert res["2017-01"]["order_rows"] == 2 and res["2017-01"]["passed"]
    assert res["2017-02"]["order_rows"] == 0 and not res["2017-02"]["passed"]
    assert not res["2018-01"]["in_range"] and not res[None]["passed"]


def test_row_counts_against_manifest(spark):
    observed = spark.createDataFrame([("orders", 5), ("stream", 2)], "column string, observed long")
    res = {r["column"]: r for r in quality.row_count_results(observed, {"orders": 5, "stream": 3}).collect()}
    assert res["orders"]["passed"] and not res["stream"]["passed"]
