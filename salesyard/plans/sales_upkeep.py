"""Sales per month, kept up to date while exports and order documents arrive.

Every load brings deliveries of orders. Of each order only the latest delivery counts (see
``salesyard.operators.deliveries``), so a load can also take back what earlier ones gave.
Three tables hold the state:

- ``sales_deliveries``: what each delivery of an order adds to each month
- ``sales_figures``: the figures of the months that a load touched
- ``sales_loads``: the loads that are complete

A load appends to the first two and is then recorded in the third by a single row. Rows of
loads that are not recorded are never read, so a stop leaves the figures as they were, and
running the load again completes them. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesyard.functions import (
    epoch_text_to_timestamp,
    line_amount,
    parse_instant,
    price_to_decimal,
    sum_exact,
    utc_month_key,
    whole_number_to_int,
)
from salesyard.operators.feed_rows import typed_item_columns
from salesyard.sources.tables import Warehouse

DELIVERIES, FIGURES, LOADS = "sales_deliveries", "sales_figures", "sales_loads"
_SCHEMAS = {
    DELIVERIES: "key string, order_id string, file_name string, age int, arrived_at timestamp, submitted_yyyy_mm string, "
    "lines long, priced long, revenue decimal(38,2), gone boolean, number int, load string",
    FIGURES: "submitted_yyyy_mm string, lines long, orders long, priced long, revenue decimal(38,2), number int, load string",
    LOADS: "load string",
}
_SUMS = ("lines", "orders", "priced", "revenue")


def export_deliveries(landed: DataFrame, age: int) -> DataFrame:
    """What the landed rows of one yearly export add to each month. ``age`` counts the years."""
    lines = landed.select(
        "order_id",
        F.col("ingest_file_name").alias("file_name"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        utc_month_key(epoch_text_to_timestamp(F.col("submitted_at"))).alias("submitted_yyyy_mm"),
        whole_number_to_int(F.col("product_quantity")).alias("product_quantity"),
        price_to_decimal(F.col("product_sold_price")).alias("product_sold_price"),
        F.lit(1).alias("line"),
    )
    return _summed(lines, age)


def document_deliveries(documents: DataFrame, age: int = 1_000_000) -> DataFrame:
    """What valid order documents add to each month; one without products adds nothing, but
    takes back earlier deliveries. Documents are younger than any export."""
    items = documents.select(
        F.col("doc.orderId").alias("order_id"),
        "file_name",
        "arrived_at",
        utc_month_key(parse_instant(F.col("doc.submittedAt"))).alias("submitted_yyyy_mm"),
        F.posexplode_outer("doc.products").alias("position", "item"),
    )
    line = F.when(F.col("position").isNotNull(), 1).otherwise(0).alias("line")
    return _summed(items.select("order_id", "file_name", "arrived_at", "submitted_yyyy_mm", *typed_item_columns(), line), age)


def _summed(lines: DataFrame, age: int) -> DataFrame:
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    # Lines without order id don't compete with other deliveries.
    key = F.coalesce(F.concat(F.lit("order "), "order_id"), F.concat(F.lit("file "), "file_name"))
    keys = [key.alias("key"), "order_id", "file_name", F.lit(age).alias("age"), "arrived_at", "submitted_yyyy_mm"]
    return lines.groupBy(*keys).agg(F.sum("line").alias("lines"), F.count(amount).alias("priced"), sum_exact(amount).alias("revenue"))


def _by_month(rows: DataFrame, sign: int) -> DataFrame:
    """Signed monthly sums over the latest delivery of each order."""
    # A file loaded again replaces what it gave before.
    of_file = Window.partitionBy("key", "file_name")
    current = rows.withColumn("newest", F.max("number").over(of_file)).filter("number = newest and not gone")
    delivery = F.struct("age", "arrived_at", "file_name")
    latest = current.withColumn("latest", F.max(delivery).over(Window.partitionBy("key"))).filter(F.col("latest") == delivery)
    sums = {
        "lines": F.sum("lines"),
        "orders": F.count_if(F.col("order_id").isNotNull() & (F.col("lines") > 0)),
        "priced": F.sum("priced"),
        "revenue": F.coalesce(F.sum("revenue"), F.lit(0)),
    }
    return latest.groupBy("submitted_yyyy_mm").agg(*[(x * sign).cast("decimal(38,2)" if n == "revenue" else "long").alias(n) for n, x in sums.items()])


class SalesByMonth:
    """The figures and their state in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        for table, schema in _SCHEMAS.items():
            if not warehouse.exists(table):
                warehouse.save(warehouse.spark.createDataFrame([], schema), table)

    def _recorded(self, table: str) -> DataFrame:
        self.wh.refresh(table)
        return self.wh.table(table).join(self.wh.table(LOADS), "load", "left_semi")

    def _figures(self) -> DataFrame:
        """The newest figures of every month."""
        newest = F.max(F.struct("number", *_SUMS)).alias("newest")
        return self._recorded(FIGURES).groupBy("submitted_yyyy_mm").agg(newest).select("submitted_yyyy_mm", *[f"newest.{x}" for x in _SUMS])

    def add(self, deliveries: DataFrame, files: DataFrame | None = None) -> None:
        """Take up a load. ``files`` (file_name) also names files that have no rows any more."""
        self.wh.refresh(LOADS)
        number, load = self.wh.table(LOADS).count() + 1, uuid.uuid4().hex
        tags = [F.lit(number).alias("number"), F.lit(load).alias("load")]
        known = self._recorded(DELIVERIES)
        loaded = (deliveries if files is None else files).select("file_name").distinct()
        # Orders that a file loaded again no longer holds are marked as gone.
        again = known.join(loaded, "file_name", "left_semi").select("key", "order_id", "file_name", "age", "arrived_at").distinct()
        gone = again.join(deliveries.select("key", "file_name"), ["key", "file_name"], "left_anti")
        rows = deliveries.withColumn("gone", F.lit(False)).unionByName(gone.withColumn("gone", F.lit(True)), allowMissingColumns=True)
        self.wh.append(rows.select("*", *tags), DELIVERIES)
        self.wh.refresh(DELIVERIES)

        new = self.wh.table(DELIVERIES).filter(F.col("load") == load)
        touched = self._recorded(DELIVERIES).join(new.select("key").distinct(), "key", "left_semi")
        change = _by_month(touched, -1).unionByName(_by_month(touched.unionByName(new), 1))
        months = change.select("submitted_yyyy_mm").distinct()
        old = self._figures().join(months.withColumnRenamed("submitted_yyyy_mm", "month"), F.col("submitted_yyyy_mm").eqNullSafe(F.col("month")), "left_semi")
        figures = old.unionByName(change).groupBy("submitted_yyyy_mm").agg(*[F.sum(x).alias(x) for x in _SUMS])
        figures = figures.withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
        self.wh.append(figures.select("*", *tags), FIGURES)
        self.wh.append(self.wh.spark.createDataFrame([(load,)], _SCHEMAS[LOADS]).coalesce(1), LOADS)

    def figures(self) -> DataFrame:
        """(submitted_yyyy_mm, line_count, order_count, revenue) over everything loaded so far."""
        self.wh.refresh(LOADS)
        return self._figures().filter("lines > 0").select(
            "submitted_yyyy_mm",
            F.col("lines").alias("line_count"),
            F.col("orders").alias("order_count"),
            F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"),
        )
