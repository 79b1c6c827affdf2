"""One complete record per order, out of all rows that describe it.

Every exported line and every feed document repeats its order's header. A value that is
missing, cut or mistyped on one of them gives the order a second record; here each column
takes the value that most rows agree on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions import utc_month_key

TEXTS = (
    "customer_id",
    "sales_rep_id",
    "shipping_address_attention",
    "shipping_address_address",
    "shipping_address_city",
    "shipping_address_state",
)
REPAIRED = (*TEXTS, "shipping_address_zip", "submitted_at")


def _value(name: str) -> Column:
    """A column's value as text or number, whichever it sorts by."""
    number = {"shipping_address_zip": F.col("shipping_address_zip").cast("long"), "submitted_at": F.unix_micros("submitted_at")}
    text = F.col(name) if name in TEXTS else F.lit(None).cast("string")
    return F.struct(F.lit(name).alias("name"), text.alias("text"), number.get(name, F.lit(None).cast("long")).alias("number"))


def repair_orders(rows: DataFrame) -> DataFrame:
    """One row per non-NULL order_id of ``rows``, which hold an order's header once per source row.

    Each column is repaired by itself: it takes the value that most rows hold, NULLs aside.
    Ties go to the longer text, as fixed-width values are cut, then to the smaller value.
    ``repaired`` counts the columns in which an order's rows differ, NULL being a value.

    Repeated headers are counted together before anything else. Most orders then have a
    single header and are done; only the others are taken apart by column.
    """
    headers = rows.filter(F.col("order_id").isNotNull()).groupBy("order_id", *REPAIRED).agg(F.count(F.lit(1)).alias("copies"))
    orders = headers.groupBy("order_id").agg(F.count(F.lit(1)).alias("headers"), F.min(F.struct(*REPAIRED)).alias("header"))
    whole = orders.filter("headers = 1").select("order_id", "header.*", F.lit(0).alias("repaired"))

    disputed = headers.join(orders.filter("headers > 1").select("order_id"), "order_id", "left_semi")
    values = disputed.select("order_id", "copies", F.inline(F.array(*map(_value, REPAIRED))))
    votes = values.groupBy("order_id", "name", "text", "number").agg(F.sum("copies").alias("votes"))
    given = F.coalesce(F.col("text"), F.col("number").cast("string")).isNotNull()
    # The least struct has the most votes, then the longest text, then the smallest value.
    best = F.min(F.when(given, F.struct(-F.col("votes"), -F.coalesce(F.length("text"), F.lit(0)), "number", "text")))
    chosen = votes.groupBy("order_id", "name").agg(best.alias("best"), (F.count(F.lit(1)) > 1).cast("int").alias("differs"))

    def taken(name: str) -> Column:
        best = F.max(F.when(F.col("name") == name, F.col("best")))
        if name in TEXTS:
            return best["text"].alias(name)
        return (F.timestamp_micros(best["number"]) if name == "submitted_at" else best["number"].cast("int")).alias(name)

    mended = chosen.groupBy("order_id").agg(*map(taken, REPAIRED), F.sum("differs").cast("int").alias("repaired"))
    return whole.unionByName(mended).select("order_id", *REPAIRED, utc_month_key(F.col("submitted_at")).alias("submitted_yyyy_mm"), "repaired")
