"""Quarantine of export lines that cannot become typed rows.

Each data line is checked once, in the same projection that cleans it; a line
yields one row per reason that applies, so clean lines cost no output and the load
can proceed with the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.functions import clean_text, price_to_decimal, whole_number_to_int
from salesyard.operators.landing import EXPORTS, is_short_line, raw_fields
from salesyard.schemas import ORDER_FIELDS


def _reasons(fmt_is_fixed: bool) -> list:
    t = F.col("submitted_at")
    qty = F.col("product_quantity")
    price = F.col("product_sold_price")

    def bad_zip(c):
        return F.col(c).isNotNull() & ~F.col(c).rlike(r"^[0-9]{5}$")

    checks = [
        ("bad_time", t.isNull() | ~t.rlike(r"^[0-9]{10}$")),
        ("bad_quantity", qty.isNotNull() & whole_number_to_int(qty).isNull()),
        ("bad_price", price.isNotNull() & price_to_decimal(price).isNull()),
        ("bad_zip", bad_zip("sales_rep_zip") | bad_zip("shipping_address_zip")),
        ("no_order_id", F.col("order_id").isNull()),
    ]
    if fmt_is_fixed:
        checks.insert(0, ("short_line", is_short_line(F.col("record"))))
    return [F.when(cond, F.lit(name)) for name, cond in checks]


def bad_batch_lines(lines_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """(line_id, reason, file_name) for every reason that applies to a data line."""
    parts = []
    for fmt in EXPORTS:
        if fmt.table not in lines_by_table:
            continue
        raw = raw_fields(lines_by_table[fmt.table], fmt, keep=("line_id", "file_name", "record"))
        cleaned = raw.select("line_id", "file_name", "record", *[clean_text(F.col(c)).alias(c) for c in ORDER_FIELDS])
        reasons = F.filter(F.array(*_reasons(fmt.table == "fixed_width_orders")), lambda r: r.isNotNull())
        parts.append(cleaned.select("line_id", F.explode(reasons).alias("reason"), "file_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
