"""The batch load from a folder of files as the order systems deliver them."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions import line_amount, sum_exact
from salesyard.operators.landing import EXPORTS, land
from salesyard.operators.products import is_priced
from salesyard.plans.pipeline import LANDING, BatchLoad
from salesyard.schemas import BATCHED_ORDERS
from salesyard.session import new_run_location
from salesyard.sources.catalog import read_catalog_files
from salesyard.sources.files import file_names, read_lines, without_headers
from salesyard.sources.tables import Warehouse, read_dataset, write_dataset

# How the name of each export's files ends.
ENDINGS = {"fixed_width_orders": "2017.txt", "tab_orders": "2018.csv", "comma_orders": "2019.csv"}


def load_delivered_files(spark: SparkSession, folder: str, landing_path: str | None = None) -> DataFrame:
    """Load every export and catalogue file below a folder; return control totals per file.

    The landed rows are written as a dataset at ``landing_path``, which must be new, and all
    later stages read them there. The five tables of the star schema go to a fresh database.
    Columns: file_name, table_name, row_count, amount (quantity times price over the file's
    lines, NULL for catalogues). A file without rows counts 0; Spark
    does not list files of zero bytes, so they have no row.
    """
    database, location = new_run_location(spark, "delivered")
    landing_path = landing_path or f"{location}-landed"
    load = BatchLoad(spark, Warehouse(spark, database, location))

    landed = []
    for export in EXPORTS:
        lines = read_lines(spark, folder, f"*{ENDINGS[export.table]}")
        if export.header:
            path = f"{location}-{export.table}"
            write_dataset(lines, path)
            lines = without_headers(read_dataset(spark, path))
        landed.append(land(lines, replace(export, header=False)))
    write_dataset(reduce(DataFrame.unionByName, landed).select(*BATCHED_ORDERS.names), landing_path)
    load.wh.register(LANDING, landing_path)
    load.check_landing()
    load.extract()
    catalog = read_catalog_files(spark, folder)
    load.load_parsed_catalog(catalog)

    amount = sum_exact(line_amount(F.col("product_quantity"), F.col("product_sold_price")))
    lines = load.wh.table("line_items").groupBy(F.col("ingest_file_name").alias("file_name"))
    products = catalog.filter(is_priced(catalog)).groupBy("file_name")
    rows = F.count(F.lit(1)).alias("row_count")
    totals = lines.agg(rows, amount.alias("amount")).unionByName(
        products.agg(rows, F.lit(None).cast("decimal(38,2)").alias("amount"))
    )
    name = F.col("file_name")
    is_export = reduce(lambda a, b: a | b, [name.endswith(x) for x in ENDINGS.values()])
    table = F.when(is_export, LANDING).when(name.endswith(".xml"), "products").alias("table_name")
    files = file_names(spark, folder).select(name, table).filter(F.col("table_name").isNotNull())
    return files.join(totals, "file_name", "left").select(
        "file_name", "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"), "amount"
    )
