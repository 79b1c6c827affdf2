"""Layouts and table contracts of the sales-order warehouse.

Every stored table is flat and every field nullable. Column order is part of
each contract below, but appends compare names and types only.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of one exported line item, in file order.
ORDER_FIELDS = (
    "submitted_at",
    "order_id",
    "customer_id",
    "sales_rep_id",
    "sales_rep_ssn",
    "sales_rep_first_name",
    "sales_rep_last_name",
    "sales_rep_address",
    "sales_rep_city",
    "sales_rep_state",
    "sales_rep_zip",
    "shipping_address_attention",
    "shipping_address_address",
    "shipping_address_city",
    "shipping_address_state",
    "shipping_address_zip",
    "product_id",
    "product_quantity",
    "product_sold_price",
)

# The published fixed-width layout of the 2017 export: (field, 1-based start, width).
# A full record is 409 characters.
FIXED_WIDTH_LAYOUT = (
    ("submitted_at", 1, 15),
    ("order_id", 16, 40),
    ("customer_id", 56, 40),
    ("sales_rep_id", 96, 40),
    ("sales_rep_ssn", 136, 15),
    ("sales_rep_first_name", 151, 15),
    ("sales_rep_last_name", 166, 15),
    ("sales_rep_address", 181, 40),
    ("sales_rep_city", 221, 20),
    ("sales_rep_state", 241, 2),
    ("sales_rep_zip", 243, 5),
    ("shipping_address_attention", 248, 30),
    ("shipping_address_address", 278, 40),
    ("shipping_address_city", 318, 20),
    ("shipping_address_state", 338, 2),
    ("shipping_address_zip", 340, 5),
    ("product_id", 345, 40),
    ("product_quantity", 385, 5),
    ("product_sold_price", 390, 20),
)
FIXED_WIDTH_RECORD_LENGTH = 409

LINEAGE = (
    T.StructField("ingest_file_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
)


def _struct(fields) -> T.StructType:
    return T.StructType(list(fields))


def _strings(names) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


BATCHED_ORDERS = _struct([*_strings(ORDER_FIELDS), *LINEAGE])

SALES_REPS = _struct(
    [
        T.StructField("sales_rep_id", T.StringType()),
        T.StructField("sales_rep_ssn", T.LongType()),
        T.StructField("sales_rep_first_name", T.StringType()),
        T.StructField("sales_rep_last_name", T.StringType()),
        T.StructField("sales_rep_address", T.StringType()),
        T.StructField("sales_rep_city", T.StringType()),
        T.StructField("sales_rep_state", T.StringType()),
        T.StructField("sales_rep_zip", T.IntegerType()),
        T.StructField("_error_ssn_format", T.BooleanType()),
        *LINEAGE,
    ]
)

ORDERS = _struct(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("sales_rep_id", T.StringType()),
        T.StructField("shipping_address_attention", T.StringType()),
        T.StructField("shipping_address_address", T.StringType()),
        T.StructField("shipping_address_city", T.StringType()),
        T.StructField("shipping_address_state", T.StringType()),
        T.StructField("shipping_address_zip", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("submitted_yyyy_mm", T.StringType()),
        *LINEAGE,
    ]
)

PRICE = T.DecimalType(10, 2)

LINE_ITEMS = _struct(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("product_sold_price", PRICE),
        *LINEAGE,
    ]
)

PRODUCTS = _struct(
    [
        *_strings(["product_id", "color", "model_name", "model_number", "size"]),
        *[T.StructField(n, T.DoubleType()) for n in ["base_price", "color_adj", "size_adj", "price"]],
    ]
)

PRODUCT_LINE_ITEMS = _struct(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("product_sold_price", PRICE),
        *_strings(["color", "model_name", "model_number", "size"]),
        T.StructField("base_price", PRICE),
        T.StructField("color_adj", T.DecimalType(10, 1)),
        T.StructField("size_adj", PRICE),
        T.StructField("price", PRICE),
    ]
)

# One delivered feed file: the shape of the order feed table and of the stream source.
FEED_FILES = _struct(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The order document. Every leaf is read as text and typed afterwards, which accepts
# JSON numbers and strings alike. Keys are case-sensitive.
FEED_DOCUMENT = _struct(
    _strings(["orderId", "customerID", "salesRepId", "submittedAt", "shippingAddress", "products"])
)
FEED_ADDRESS = _struct(_strings(["address", "attention", "city", "state", "zip"]))
FEED_PRODUCT = _struct(_strings(["productId", "quantity", "soldPrice"]))

# One <product> element of the XML catalogue; attributes carry a leading underscore.
CATALOG_ELEMENT = _struct(
    [
        T.StructField("_product_id", T.StringType()),
        *_strings(["color", "model_name", "model_number", "size"]),
        T.StructField(
            "price",
            _struct(_strings(["_base_price", "_color_adj", "_size_adj", "usd"])),
        ),
    ]
)
