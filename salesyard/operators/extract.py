"""Fact and dimension extracts from the landing table.

``extract_sales_reps`` and ``extract_orders`` keep one row per distinct record,
ignoring lineage; ``extract_line_items`` keeps every line. Deduplication is one
hash-partitioned aggregate with map-side combine, so a hot key (the house-account
rep holds about a tenth of all lines) is collapsed inside each input partition
before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.functions import (
    contains_hyphen,
    digits_to_int,
    epoch_text_to_timestamp,
    price_to_decimal,
    ssn_to_long,
    utc_month_key,
    whole_number_to_int,
)

LINEAGE_COLUMNS = ("ingest_file_name", "ingested_at")


def dedup_ignoring(df: DataFrame, ignore: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """One row per distinct combination of the other columns, NULLs equal.

    Of the two ignored columns, the smallest first one is kept with its smallest second.
    All rows are reduced to one per key and first value, which needs no sorting, before
    the few that are left are compared.
    """
    first, second = ignore
    keys = [c for c in df.columns if c not in ignore]
    reduced = df.groupBy(*keys, first).agg(F.min(second).alias(second))
    kept = reduced.groupBy(*keys).agg(F.min(F.struct(first, second)).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in ignore])


def sales_rep_records(landed: DataFrame) -> DataFrame:
    """Typed rep columns of every landed row; the SSN format is flagged before cleaning."""
    ssn = F.col("sales_rep_ssn")
    return landed.select(
        "sales_rep_id",
        ssn_to_long(ssn).alias("sales_rep_ssn"),
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_address",
        "sales_rep_city",
        "sales_rep_state",
        digits_to_int(F.col("sales_rep_zip")).alias("sales_rep_zip"),
        contains_hyphen(ssn).alias("_error_ssn_format"),
        *LINEAGE_COLUMNS,
    )


def extract_sales_reps(landed: DataFrame) -> DataFrame:
    """The sales-rep dimension: one row per distinct typed rep record."""
    return dedup_ignoring(sales_rep_records(landed))


def order_records(landed: DataFrame) -> DataFrame:
    """Typed order-header columns of every landed row."""
    submitted = epoch_text_to_timestamp(F.col("submitted_at"))
    return landed.select(
        "order_id",
        "customer_id",
        "sales_rep_id",
        "shipping_address_attention",
        "shipping_address_address",
        "shipping_address_city",
        "shipping_address_state",
        digits_to_int(F.col("shipping_address_zip")).alias("shipping_address_zip"),
        submitted.alias("submitted_at"),
        utc_month_key(submitted).alias("submitted_yyyy_mm"),
        *LINEAGE_COLUMNS,
    )


def extract_orders(landed: DataFrame) -> DataFrame:
    """The orders fact: one row per distinct order record, with a UTC month key."""
    return dedup_ignoring(order_records(landed))


def extract_line_items(landed: DataFrame) -> DataFrame:
    """The line-items fact: every landed line, typed, repeats kept."""
    return landed.select(
        "order_id",
        "product_id",
        whole_number_to_int(F.col("product_quantity")).alias("product_quantity"),
        price_to_decimal(F.col("product_sold_price")).alias("product_sold_price"),
        *LINEAGE_COLUMNS,
    )
