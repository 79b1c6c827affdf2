"""The product catalogue as a flat table, and line items enriched with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.schemas import PRICE


def is_priced(parsed: DataFrame):
    """A product element counts as priced when its ``usd`` text is a finite number."""
    return F.col("usd").try_cast("decimal(38,18)").isNotNull()


def load_products(parsed: DataFrame) -> DataFrame:
    """Flat products from parsed elements, dropping those without a numeric price.

    Text fields are kept as written (case, leading zeros); prices and adjustments
    become doubles, an absent attribute NULL. An element listed twice gives two rows.
    """
    return parsed.filter(is_priced(parsed)).select(
        "product_id",
        "color",
        "model_name",
        "model_number",
        "size",
        F.col("base_price").try_cast("double").alias("base_price"),
        F.col("color_adj").try_cast("double").alias("color_adj"),
        F.col("size_adj").try_cast("double").alias("size_adj"),
        F.col("usd").try_cast("double").alias("price"),
    )


def product_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line items inner-joined to their products, catalogue prices as decimals.

    A line with an unknown or NULL product drops out; a product listed twice gives
    two rows. The catalogue is a dimension: Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    lines = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    dims = products.select(
        "product_id",
        "color",
        "model_name",
        "model_number",
        "size",
        F.col("base_price").try_cast(PRICE).alias("base_price"),
        F.col("color_adj").try_cast("decimal(10,1)").alias("color_adj"),
        F.col("size_adj").try_cast(PRICE).alias("size_adj"),
        F.col("price").try_cast(PRICE).alias("price"),
    )
    return lines.join(dims, "product_id").select(
        "order_id",
        "product_id",
        "product_quantity",
        "product_sold_price",
        "color",
        "model_name",
        "model_number",
        "size",
        "base_price",
        "color_adj",
        "size_adj",
        "price",
    )
