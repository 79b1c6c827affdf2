"""Feed documents as orders and line items.

The same projections serve the streaming appends and batch reads of the feed, so
the streamed rows equal the feed converted in batch. Invalid payloads yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.functions import (
    digits_to_int,
    parse_instant,
    price_to_decimal,
    utc_month_key,
    whole_number_to_int,
)
from salesyard.sources.feed import valid_documents


def orders_from_documents(docs: DataFrame, loaded_at=None, carry=()) -> DataFrame:
    """One orders row per valid document (columns of the orders table, then ``carry``)."""
    submitted = parse_instant(F.col("doc.submittedAt"))
    ship = "doc.shippingAddress"
    return docs.select(
        F.col("doc.orderId").alias("order_id"),
        F.col("doc.customerID").alias("customer_id"),
        F.col("doc.salesRepId").alias("sales_rep_id"),
        F.col(f"{ship}.attention").alias("shipping_address_attention"),
        F.col(f"{ship}.address").alias("shipping_address_address"),
        F.col(f"{ship}.city").alias("shipping_address_city"),
        F.col(f"{ship}.state").alias("shipping_address_state"),
        digits_to_int(F.trim(F.col(f"{ship}.zip"))).alias("shipping_address_zip"),
        submitted.alias("submitted_at"),
        utc_month_key(submitted).alias("submitted_yyyy_mm"),
        F.col("file_name").alias("ingest_file_name"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).cast("timestamp").alias("ingested_at"),
        *carry,
    )


def feed_orders(feed: DataFrame, loaded_at=None) -> DataFrame:
    """Orders rows of a feed table (batch or stream)."""
    return orders_from_documents(valid_documents(feed), loaded_at)


def exploded_products(docs: DataFrame, *carry) -> DataFrame:
    """One row per products element of each document; empty or NULL arrays give none."""
    return docs.select(*carry, F.explode("doc.products").alias("item"))


def typed_item_columns():
    return [
        F.col("item.productId").alias("product_id"),
        whole_number_to_int(F.trim(F.col("item.quantity"))).alias("product_quantity"),
        price_to_decimal(F.col("item.soldPrice")).alias("product_sold_price"),
    ]


def line_items_from_documents(docs: DataFrame, loaded_at=None, carry=()) -> DataFrame:
    """One line-items row per products element of each valid document, then ``carry``."""
    items = exploded_products(docs, F.col("doc.orderId").alias("order_id"), "file_name", *carry)
    return items.select(
        "order_id",
        *typed_item_columns(),
        F.col("file_name").alias("ingest_file_name"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).cast("timestamp").alias("ingested_at"),
        *carry,
    )


def feed_line_items(feed: DataFrame, loaded_at=None) -> DataFrame:
    """Line-items rows of a feed table (batch or stream)."""
    return line_items_from_documents(valid_documents(feed), loaded_at)


def feed_lines_with_header(feed: DataFrame) -> DataFrame:
    """Each products element with its document's order header (month, state, rep).

    Columns: order_id, sales_rep_id, shipping_address_state, submitted_yyyy_mm,
    product_id, product_quantity, product_sold_price.
    """
    docs = valid_documents(feed)
    submitted = parse_instant(F.col("doc.submittedAt"))
    items = exploded_products(
        docs,
        F.col("doc.orderId").alias("order_id"),
        F.col("doc.salesRepId").alias("sales_rep_id"),
        F.col("doc.shippingAddress.state").alias("shipping_address_state"),
        utc_month_key(submitted).alias("submitted_yyyy_mm"),
    )
    return items.select(
        "order_id", "sales_rep_id", "shipping_address_state", "submitted_yyyy_mm", *typed_item_columns()
    )
