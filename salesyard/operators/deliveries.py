"""Line items of each order's latest delivery.

An order can be delivered more than once: exported again in the next year's file, sent
again unchanged, or sent again with other lines. Sales that count every delivery count
such orders double, so only the lines of the latest one are kept here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.operators.feed_rows import line_items_from_documents

LINE_COLUMNS = ("order_id", "product_id", "product_quantity", "product_sold_price", "ingest_file_name")


def latest_order_lines(exports: Sequence[DataFrame], documents: DataFrame) -> DataFrame:
    """The line items of every order's latest delivery; lines without an order id all stay.

    ``exports`` are the line items of the yearly exports, oldest year first, and
    ``documents`` the valid documents of the feed, which are later than any export. Among
    documents the latest arrival wins, and ties go to the larger file name. An order whose
    latest document has no products has no lines.
    """
    sources = [*exports, line_items_from_documents(documents)]
    aged = [rows.select(*LINE_COLUMNS, F.lit(age).alias("age")) for age, rows in enumerate(sources)]
    lines = reduce(DataFrame.unionByName, aged)
    exported = reduce(DataFrame.unionByName, aged[:-1]).select(
        "order_id", "age", F.lit(None).cast("timestamp").alias("arrived_at"), "ingest_file_name"
    )
    sent = documents.select(
        F.col("doc.orderId").alias("order_id"),
        F.lit(len(exports)).alias("age"),
        "arrived_at",
        F.col("file_name").alias("ingest_file_name"),
    )
    # Structs compare field by field. The maximum is combined before the shuffle, so an
    # order with very many lines is one row per input partition there.
    latest = (
        exported.unionByName(sent)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("age", "arrived_at", "ingest_file_name")).alias("latest"))
        .select("order_id", "latest.age", "latest.ingest_file_name")
    )
    kept = lines.join(latest, ["order_id", "age", "ingest_file_name"], "left_semi")
    return kept.unionByName(lines.filter(F.col("order_id").isNull())).select(*LINE_COLUMNS)
