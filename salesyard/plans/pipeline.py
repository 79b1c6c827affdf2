"""The batch load: land the exports, build the star schema, load the catalogue.

Each stage writes its table into one named database and is followed by its data
checks; a failed blocking check stops the load with ``DataCheckError``. Every
write replaces what an earlier run wrote, so a rerun gives the same tables.

Stages communicate only through stored tables. Each extract scans just the columns it
needs of the landing table, which costs less than holding all of them in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.operators import quality
from salesyard.operators.extract import extract_line_items, extract_orders, extract_sales_reps
from salesyard.operators.landing import EXPORTS, EXPORTS_BY_TABLE, land
from salesyard.operators.products import is_priced, load_products, product_line_items
from salesyard.schemas import BATCHED_ORDERS
from salesyard.sources.catalog import parse_product_elements
from salesyard.sources.tables import BATCH_LOAD, LOAD_ID, Warehouse

LANDING = "batched_orders"
# Partition columns of each table. The landing table is replaced file by file and the
# facts carry the load that wrote each row, so that stream appends can be replayed.
PARTITIONING = {
    LANDING: ("ingest_file_name",),
    "orders": ("submitted_yyyy_mm", LOAD_ID),
    "line_items": (LOAD_ID,),
}
STAR_TABLES = (LANDING, "sales_reps", "orders", "line_items", "products")


class DataCheckError(RuntimeError):
    """A blocking data check failed after a load stage."""


def require(results: DataFrame, stage: str) -> None:
    """Stop the load when any check result did not pass."""
    bad = quality.failed(results).limit(20).collect()
    if bad:
        raise DataCheckError(f"{stage}: " + "; ".join(str(r.asDict()) for r in bad))


class BatchLoad:
    """The batch pipeline over one warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.wh = warehouse

    # ------------------------------------------------------------ landing

    def load_export(self, table: str, lines: DataFrame, loaded_at: Column | None = None) -> None:
        """Land one export into ``batched_orders``, replacing earlier rows of its files.

        The first load creates the table; later ones must match its names and types.
        """
        rows = land(lines, EXPORTS_BY_TABLE[table], loaded_at)
        if not self.wh.exists(LANDING):
            self.wh.save(rows.select(*[f.name for f in BATCHED_ORDERS.fields]), LANDING, PARTITIONING[LANDING])
        else:
            self.wh.replace_partitions(rows, LANDING)

    def ingest(self, lines_by_table: Mapping[str, DataFrame]) -> None:
        """Write ``batched_orders`` from the first export, then add the others in order.

        A rerun replaces the table instead of adding to it.
        """
        first = True
        for fmt in EXPORTS:
            if fmt.table not in lines_by_table:
                continue
            rows = land(lines_by_table[fmt.table], fmt)
            if first:
                cols = [f.name for f in BATCHED_ORDERS.fields]
                self.wh.save(rows.select(*cols), LANDING, PARTITIONING[LANDING])
                first = False
            else:
                self.wh.replace_partitions(rows, LANDING)
        self.check_landing()

    def landed(self) -> DataFrame:
        cols = [f.name for f in BATCHED_ORDERS.fields]
        return self.wh.table(LANDING).select(*cols)

    def check_landing(self) -> None:
        rules = quality.run_rules(self.landed(), lengths={})
        require(rules.withColumnRenamed("rule", "check"), "landing")

    # ------------------------------------------------------------ star schema

    def extract(self) -> None:
        """Build sales_reps, orders and line_items from the landing table."""
        landed = self.landed()
        self.wh.save(extract_sales_reps(landed), "sales_reps")
        orders = extract_orders(landed).withColumn(LOAD_ID, F.lit(BATCH_LOAD))
        # Rebalance by month so each month is written by few tasks; AQE splits a
        # large month into several, so no month lands whole on one task.
        orders = orders.hint("rebalance", "submitted_yyyy_mm")
        self.save_batch_rows(orders, "orders")
        items = extract_line_items(landed).withColumn(LOAD_ID, F.lit(BATCH_LOAD))
        self.save_batch_rows(items, "line_items")
        self.check_extracts()

    def save_batch_rows(self, rows: DataFrame, table: str) -> None:
        """Write a fact's batch rows, keeping rows that streams appended under other loads.

        The first run creates the table; a rerun replaces the ``batch`` partitions only.
        """
        if self.wh.exists(table):
            self.wh.replace_partitions(rows, table)
        else:
            self.wh.save(rows, table, PARTITIONING[table])

    def check_extracts(self) -> None:
        """Laws after extraction: batch line items = landed rows; orders and reps no more.

        One job: an aggregate per table, unioned.
        """
        batch_rows = F.count_if(F.col(LOAD_ID) == BATCH_LOAD)
        parts = [
            self.wh.table(LANDING).agg(F.count(F.lit(1)).alias("n")).select(F.lit(LANDING).alias("t"), "n"),
            self.wh.table("sales_reps").agg(F.count(F.lit(1)).alias("n")).select(F.lit("sales_reps").alias("t"), "n"),
            self.wh.table("orders", keep_load_id=True).agg(batch_rows.alias("n")).select(F.lit("orders").alias("t"), "n"),
            self.wh.table("line_items", keep_load_id=True).agg(batch_rows.alias("n")).select(F.lit("line_items").alias("t"), "n"),
        ]
        counts = {r["t"]: r["n"] for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}
        problems = []
        if counts["line_items"] != counts[LANDING]:
            problems.append(f"line_items has {counts['line_items']} batch rows, landing {counts[LANDING]}")
        for t in ("orders", "sales_reps"):
            if counts[t] > counts[LANDING]:
                problems.append(f"{t} has more rows than the landing table")
        if problems:
            raise DataCheckError("extract: " + "; ".join(problems))

    # ------------------------------------------------------------ products

    def load_catalog(self, elements: DataFrame) -> int:
        """Write the priced products; return how many elements were dropped."""
        return self.load_parsed_catalog(parse_product_elements(elements))

    def load_parsed_catalog(self, parsed: DataFrame) -> int:
        self.wh.save(load_products(parsed), "products")
        totals = parsed.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_priced(parsed)).alias("priced")).first()
        stored = self.wh.table("products").count()
        if stored != totals["priced"]:
            raise DataCheckError("products: stored rows differ from the priced elements of the catalogue")
        return totals["all"] - totals["priced"]

    def enrich(self) -> None:
        """Save line items joined to their products as ``product_line_items``."""
        self.wh.save(product_line_items(self.wh.table("line_items"), self.wh.table("products")), "product_line_items")

    # ------------------------------------------------------------ all

    def run(self, lines_by_table: Mapping[str, DataFrame], catalog: DataFrame) -> DataFrame:
        """Run every batch stage; return (table_name, row_count) of the written tables."""
        self.ingest(lines_by_table)
        self.extract()
        self.load_catalog(catalog)
        return self.table_sizes(STAR_TABLES)

    def table_sizes(self, tables: Sequence[str] = STAR_TABLES) -> DataFrame:
        return self.wh.row_counts(list(tables))


def stored_star(warehouse: Warehouse):
    """The four tables the business questions read, from a loaded warehouse.

    Questions over stored tables scan columnar Parquet with pruning and partition
    filters instead of re-parsing the delivered text.
    """
    from salesyard.plans.questions import Star

    return Star(
        orders=warehouse.table("orders"),
        line_items=warehouse.table("line_items"),
        sales_reps=warehouse.table("sales_reps"),
        products=warehouse.table("products"),
    )
