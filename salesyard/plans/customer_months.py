"""Numbers of customers in any period of months, from one stored sketch per month.

A HyperLogLog sketch takes up to 16 KB however many customers a month has, and sketches of
several months merge into that of the whole period. So a question about a period reads a few
kilobytes and no order. The standard error is under 1%; small numbers are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.plans.questions import SKETCH_SIZE
from salesyard.sources.tables import Warehouse

TABLE = "customer_months"


def add_orders(wh: Warehouse, orders: DataFrame) -> None:
    """Add orders to the sketches of their months; other months are not rewritten. Orders
    that were added before change nothing."""
    known = orders.dropna(subset=["customer_id", "submitted_yyyy_mm"])
    added = known.groupBy("submitted_yyyy_mm").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))
    added = added.select("customers", "submitted_yyyy_mm")
    if not wh.exists(TABLE):
        wh.save(added, TABLE, ("submitted_yyyy_mm",))
        return
    months = added.select("submitted_yyyy_mm")
    stored = wh.table(TABLE).join(months, "submitted_yyyy_mm", "left_semi")
    merged = added.unionByName(stored).groupBy("submitted_yyyy_mm").agg(F.hll_union_agg("customers").alias("customers"))
    wh.replace_partitions(merged, TABLE)
    wh.refresh(TABLE)


def customers_in_period(wh: Warehouse, periods: DataFrame) -> DataFrame:
    """Estimated customers of each (first_month, last_month), both ``yyyy-MM`` and included.
    Periods without orders give no row."""
    day = lambda c: F.to_date(F.concat(c, F.lit("-01")))
    months = F.sequence(day(F.col("first_month")), day(F.col("last_month")), F.expr("interval 1 month"))
    asked = periods.distinct().select("*", F.explode(months).alias("day")).withColumn("submitted_yyyy_mm", F.date_format("day", "yyyy-MM"))
    merged = asked.join(wh.table(TABLE), "submitted_yyyy_mm").groupBy("first_month", "last_month").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("customers").alias("approx_customers"))


def periods_ending_each_month(wh: Warehouse, length: int = 12) -> DataFrame:
    """For every month with orders, the period of ``length`` months that ends with it."""
    last = F.to_date(F.concat("submitted_yyyy_mm", F.lit("-01")))
    first = F.date_format(F.add_months(last, 1 - length), "yyyy-MM")
    return wh.table(TABLE).select(first.alias("first_month"), F.col("submitted_yyyy_mm").alias("last_month"))
