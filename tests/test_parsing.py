"""Edge inputs of the export readers, the catalogue reader and the feed parser."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesyard.operators.landing import EXPORTS_BY_TABLE, land
from salesyard.schemas import FIXED_WIDTH_LAYOUT, FIXED_WIDTH_RECORD_LENGTH, ORDER_FIELDS
from salesyard.sources.catalog import parse_product_elements
from salesyard.sources.exports import cut_fixed_width, split_comma_delimited, split_tab_delimited
from salesyard.sources.feed import parse_documents, read_order_json
from salesyard.operators.feed_rows import feed_line_items, feed_orders


def _lines(spark, records, file_name="exports/2019.csv", header=None):
    rows = []
    if header is not None:
        rows.append((0, file_name, 1, header))
    for i, r in enumerate(records, start=1):
        rows.append((i, file_name, i + (1 if header is not None else 0), r))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, record string")


def _fixed_record(values: dict) -> str:
    out = ""
    for name, _, width in FIXED_WIDTH_LAYOUT:
        out += str(values.get(name, "")).rjust(width)[:width]
    return out


def test_layout_covers_the_record_without_gaps():
    pos = 1
    for _, start, width in FIXED_WIDTH_LAYOUT:
        assert start == pos
        pos += width
    assert pos - 1 == FIXED_WIDTH_RECORD_LENGTH
    assert [n for n, _, _ in FIXED_WIDTH_LAYOUT] == list(ORDER_FIELDS)


def test_fixed_width_fields_concatenate_to_the_record(spark):
    rec = _fixed_record({"submitted_at": "1513841947", "order_id": "o-1", "sales_rep_state": "CA", "product_sold_price": "9.99"})
    row = cut_fixed_width(_lines(spark, [rec])).first()
    assert "".join(row[n] for n in ORDER_FIELDS) == rec
    assert row["submitted_at"] == "     1513841947"


def test_fixed_width_short_line_gives_empty_then_null_fields(spark):
    rec = _fixed_record({"submitted_at": "1513841947", "order_id": "abc"})[:60]
    raw = cut_fixed_width(_lines(spark, [rec])).first()
    assert raw["customer_id"] == " " * 5  # positions 56-60 survive the cut
    assert raw["product_sold_price"] == ""
    landed = land(_lines(spark, [rec], "exports/2017.txt"), EXPORTS_BY_TABLE["fixed_width_orders"]).first()
    assert landed["order_id"] == "abc"
    assert landed["customer_id"] is None and landed["product_sold_price"] is None


def test_tab_null_rules(spark):
    header = "\t".join(ORDER_FIELDS)
    rec = "\t".join(["null", " null ", "NULL", "", " x "])
    lines = _lines(spark, [rec], "exports/2018.csv", header=header)
    raw = split_tab_delimited(lines.filter("line_no <> 1")).first()
    assert (raw["submitted_at"], raw["order_id"], raw["customer_id"], raw["sales_rep_id"]) == (None, " null ", "NULL", "")
    assert raw["sales_rep_ssn"] == " x "
    assert raw["product_sold_price"] is None  # missing trailing field
    landed = land(lines, EXPORTS_BY_TABLE["tab_orders"]).first()
    assert (landed["submitted_at"], landed["order_id"], landed["customer_id"], landed["sales_rep_id"]) == (None, None, "NULL", None)
    assert landed["sales_rep_ssn"] == "x"


def test_comma_quotes_and_empty_first_field(spark):
    rec = ',b,"Smith, ""Jr""",null,' + ",".join(["v"] * 16)
    raw = split_comma_delimited(_lines(spark, [rec])).first()
    assert raw["submitted_at"] == ""
    assert raw["order_id"] == "b"
    assert raw["customer_id"] == 'Smith, "Jr"'
    assert raw["sales_rep_id"] is None
    assert raw["product_sold_price"] == "v"


def test_comma_extra_fields_ignored_and_missing_are_null(spark):
    many = ",".join(str(i) for i in range(25))
    few = "1,2"
    rows = {r["line_id"]: r for r in split_comma_delimited(_lines(spark, [many, few])).collect()}
    assert rows[1]["product_sold_price"] == "18"
    assert rows[2]["order_id"] == "2" and rows[2]["customer_id"] is None


def test_header_lines_are_not_data(spark):
    header = ",".join(["submittedAt"] + ["x"] * 18)
    lines = _lines(spark, ["1,2"], header=header)
    landed = land(lines, EXPORTS_BY_TABLE["comma_orders"]).collect()
    assert len(landed) == 1 and landed[0]["submitted_at"] == "1"


def test_xml_elements(spark):
    xml = [
        (1, "c.xml", '<product product_id="p1"><color>Green</color><model_name>Tom &amp; Jerry &lt;2&gt;</model_name>'
         '<model_number>0012</model_number><size>small</size>'
         '<price base_price="10.00" color_adj="1.1" size_adj="0.9"><usd>9.90</usd></price></product>'),
        (2, "c.xml", '<product product_id="p2">\n  <color>red</color>\n  <model_name>Plain</model_name>\n'
         '  <model_number>000417</model_number>\n  <size>large</size>\n</product>'),
    ]
    df = spark.createDataFrame(xml, "element_id long, file_name string, xml string")
    rows = {r["element_id"]: r for r in parse_product_elements(df).collect()}
    assert rows[1]["color"] == "Green"
    assert rows[1]["model_name"] == "Tom & Jerry <2>"
    assert rows[1]["model_number"] == "0012"
    assert rows[1]["usd"] == "9.90" and rows[1]["color_adj"] == "1.1"
    assert rows[2]["model_number"] == "000417"
    assert rows[2]["usd"] is None and rows[2]["base_price"] is None


def _feed(spark, payloads):
    rows = [
        (f"feed/2020-01-0{i % 9 + 1}/order-{i}.json", dt.datetime(2020, 1, 1, 12, 0, i), p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, payload string")


# Made-up order documents for the test.
DOC_OK = (
    '{"orderId": "o1", "customerID": "c1", "salesRepId": "r1", "submittedAt": "2020-01-01T00:30:00+02:00",'
    ' "shippingAddress": {"address": "1 Main St", "city": "X", "state": "NC", "zip": 1234},'
    ' "products": [{"productId": "p1", "quantity": "3", "soldPrice": 1.005}, {"productId": "p2", "quantity": 2, "soldPrice": "123456789.00"}]}'
)
DOC_ALT_KEY = '{"orderId": "o2", "customerId": "c2", "submittedAt": "2020-03-01 12:00:00", "products": []}'
DOC_PRETTY = '{\n  "orderId": "o3",\n  "submittedAt": "2020-02-01T10:00:00.123Z",\n  "shippingAddress": {"zip": "01234", "state": "CA"},\n  "products": null\n}'
DOC_CUT = '{"orderId": "o4", "products": [{"productId": "p'
DOC_ARRAY = '[1, 2]'


def test_feed_documents(spark):
    feed = _feed(spark, [DOC_OK, DOC_ALT_KEY, DOC_PRETTY, DOC_CUT, DOC_ARRAY])
    summary = {r["file_name"]: r for r in read_order_json(feed).collect()}
    valid = {r["order_id"]: r for r in summary.values() if r["valid"]}
    assert set(valid) == {"o1", "o2", "o3"}
    assert sum(1 for r in summary.values() if not r["valid"]) == 2
    assert valid["o1"]["product_count"] == 2 and valid["o2"]["product_count"] == 0
    assert valid["o3"]["product_count"] is None
    assert valid["o2"]["customer_id"] is None  # key spelled customerId

    orders = {r["order_id"]: r for r in feed_orders(feed).collect()}
    assert set(orders) == {"o1", "o2", "o3"}
    assert orders["o1"]["submitted_at"] == dt.datetime(2019, 12, 31, 22, 30)
    assert orders["o1"]["submitted_yyyy_mm"] == "2019-12"
    assert orders["o2"]["submitted_at"] == dt.datetime(2020, 3, 1, 12, 0)
    assert orders["o1"]["shipping_address_zip"] == 1234
    assert orders["o3"]["shipping_address_zip"] == 1234
    assert orders["o1"]["shipping_address_attention"] is None

    items = sorted((r["product_id"], r["product_quantity"], r["product_sold_price"]) for r in feed_line_items(feed).collect())
    assert items == [("p1", 3, Decimal("1.01")), ("p2", 2, None)]


def test_invalid_payload_is_flagged_not_raised(spark):
    parsed = parse_documents(_feed(spark, ["", "not json", DOC_CUT])).select("valid").collect()
    assert [r["valid"] for r in parsed] == [False, False, False]
    assert parse_documents(_feed(spark, [DOC_OK])).select(F.col("valid")).first()[0] is True
