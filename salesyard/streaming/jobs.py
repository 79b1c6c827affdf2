"""Streaming job entry points.

Each takes a session, the folder of delivered batch inputs (for jobs that append to
tables already holding the batch history) and the feed folder the streams watch.
Every run uses a fresh database and checkpoints under the session's shared
checkpoint folder, runs its queries until the feed is drained, and returns the
stored result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions import line_amount, sum_exact
from salesyard.operators.diff import diff_tables
from salesyard.operators.feed_rows import feed_line_items
from salesyard.operators.landing import EXPORTS, land
from salesyard.plans import jobs as batch_jobs
from salesyard.plans.pipeline import PARTITIONING, STAR_TABLES, BatchLoad
from salesyard.plans.sales_upkeep import SalesByMonth, export_deliveries
from salesyard.schemas import LINE_ITEMS, ORDERS
from salesyard.sources import feed as feed_source
from salesyard.sources.tables import BATCH_LOAD, LOAD_ID, Warehouse
from salesyard.streaming import feed_streams as S
from salesyard.streaming.compaction import compact

FEED_FILES_PER_TRIGGER = S.FILES_PER_TRIGGER


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    from salesyard.session import new_run_location

    database, location = new_run_location(spark, name)
    return Warehouse(spark, database, location)


def _batch_star(spark: SparkSession, input_dir: str, name: str) -> tuple[BatchLoad, Warehouse]:
    wh = _warehouse(spark, name)
    load = BatchLoad(spark, wh)
    load.ingest(batch_jobs.all_export_lines(spark, input_dir))
    load.extract()
    return load, wh


def streamed_rows(wh: Warehouse, table: str, columns) -> DataFrame:
    """Rows a stream appended to a table that also holds the batch history."""
    return wh.table(table, keep_load_id=True).filter(F.col(LOAD_ID) != BATCH_LOAD).select(*columns)


def stream_orders(spark: SparkSession, input_dir: str, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Build the batch orders, stream the feed into them; return the streamed rows."""
    _, wh = _batch_star(spark, input_dir, "stream_orders")
    S.run_to_end(S.start_orders_stream(spark, wh, feed_path, files_per_trigger))
    wh.refresh("orders")
    return streamed_rows(wh, "orders", [f.name for f in ORDERS.fields])


def stream_line_items(spark: SparkSession, input_dir: str, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Build the batch line items, stream the feed's products into them; return the streamed rows."""
    _, wh = _batch_star(spark, input_dir, "stream_line_items")
    S.run_to_end(S.start_line_items_stream(spark, wh, feed_path, files_per_trigger))
    wh.refresh("line_items")
    return streamed_rows(wh, "line_items", [f.name for f in LINE_ITEMS.fields])


def audit_triggers(spark: SparkSession, input_dir: str, feed_path: str) -> DataFrame:
    """Stream orders one file per trigger and report what each micro-batch appended."""
    _, wh = _batch_star(spark, input_dir, "audit_triggers")
    S.run_to_end(S.start_orders_stream(spark, wh, feed_path, files_per_trigger=1))
    wh.refresh("orders")
    return S.audit_triggers(wh, "orders")


def full_load(
    spark: SparkSession,
    input_dir: str,
    feed_path: str,
    files_per_trigger: int = FEED_FILES_PER_TRIGGER,
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """The batch load, then both feed streams until the feed is drained.

    Given an existing warehouse, a rerun replaces the batch rows and the streams resume
    from their checkpoints, so the same feed adds nothing a second time.
    """
    wh = warehouse or _warehouse(spark, "full_load")
    load = BatchLoad(spark, wh)
    load.run(batch_jobs.all_export_lines(spark, input_dir), batch_jobs.catalog_elements(spark, input_dir))
    # Streams start only once the batch tables exist.
    for start in (S.start_orders_stream, S.start_line_items_stream):
        S.run_to_end(start(spark, wh, feed_path, files_per_trigger))
    wh.refresh("orders")
    wh.refresh("line_items")
    return wh


def full_load_with_stream(
    spark: SparkSession,
    input_dir: str,
    feed_path: str,
    files_per_trigger: int = FEED_FILES_PER_TRIGGER,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the batch load and both streams; report the final size of each table.

    Given a database and location, a second run over the same feed and checkpoints
    adds nothing, and stopped streams resume from their checkpoints.
    """
    wh = Warehouse(spark, database, location) if database and location else None
    wh = full_load(spark, input_dir, feed_path, files_per_trigger, warehouse=wh)
    return wh.row_counts(list(STAR_TABLES))


def stream_order_folder(
    spark: SparkSession,
    feed_path: str,
    files_per_trigger: int = FEED_FILES_PER_TRIGGER,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Stream a folder of ``.json`` files, one order each, into ``orders`` and ``line_items``.

    Returns what every file of the folder has given so far: file_name, order_rows,
    line_rows, amount. Broken files give no rows and are set aside in ``feed_quarantine``;
    files without any content are passed over, as Spark does not read them.
    Given a database and location, rows are added to its tables, a restart adds nothing
    twice, and the next run takes up files that came later.
    """
    wh = Warehouse(spark, database, location) if database and location else _warehouse(spark, "order_folder")
    for table, schema in (("orders", ORDERS), ("line_items", LINE_ITEMS)):
        if not wh.exists(table):
            wh.save(spark.createDataFrame([], schema).withColumn(LOAD_ID, F.lit("")), table, PARTITIONING[table])
    for start in (S.start_orders_stream, S.start_line_items_stream):
        S.run_to_end(start(spark, wh, feed_path, files_per_trigger, read=feed_source.stream_feed_json_files))
    wh.refresh("orders")
    wh.refresh("line_items")
    return file_totals(wh, feed_path)


def file_totals(wh: Warehouse, folder: str) -> DataFrame:
    """Rows and amount that each file of a folder gave the streamed tables."""
    found = wh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = found.select(feed_source.name_below(folder, F.col("_metadata.file_path")).alias("file_name"))
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    rows = [
        files.select("file_name", F.lit(1).alias("file"), F.lit(0).alias("order"), F.lit(0).alias("line"), F.lit(None).cast("decimal(17,2)").alias("amount")),
        streamed_rows(wh, "orders", [F.col("ingest_file_name"), F.lit(0), F.lit(1), F.lit(0), F.lit(None)]),
        streamed_rows(wh, "line_items", [F.col("ingest_file_name"), F.lit(0), F.lit(0), F.lit(1), amount]),
    ]
    totals = reduce(DataFrame.union, rows).groupBy("file_name").agg(
        F.max("file").alias("file"), F.sum("order").alias("order_rows"), F.sum("line").alias("line_rows"), sum_exact(F.col("amount")).alias("amount")
    )
    return totals.filter("file = 1").drop("file")


def refresh_sales_by_month(spark: SparkSession, input_dir: str, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Sales per month after each export and then the feed, as a stream, were taken up."""
    wh = _warehouse(spark, "sales_by_month")
    sales = SalesByMonth(wh)
    for age, export in enumerate(EXPORTS):
        lines = batch_jobs.export_lines(spark, input_dir, export.table)
        sales.add(export_deliveries(land(lines, export), age), lines.select("file_name"))
    S.run_to_end(S.start_sales_stream(spark, sales, feed_path, files_per_trigger))
    return sales.figures()


def compact_streamed_loads(spark: SparkSession, input_dir: str, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """The whole load, then the streamed loads of closed months folded into one per month."""
    return compact(full_load(spark, input_dir, feed_path, files_per_trigger))


def check_stream_totals(spark: SparkSession, input_dir: str, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """After both streams: orders and line items equal batch rows plus what the feed delivered."""
    wh = full_load(spark, input_dir, feed_path, files_per_trigger)
    feed = feed_source.valid_documents(feed_source.read_feed(spark, feed_path))
    is_batch = F.when(F.col(LOAD_ID) == BATCH_LOAD, 1).otherwise(0)
    # One aggregate over a union of (column, stored row, expected contribution) rows.
    parts = [
        wh.table(t, keep_load_id=True).select(F.lit(t).alias("column"), F.lit(1).alias("obs"), is_batch.alias("exp"))
        for t in ("orders", "line_items")
    ]
    parts.append(feed.select(F.lit("orders").alias("column"), F.lit(0).alias("obs"), F.lit(1).alias("exp")))
    items = F.coalesce(F.size(F.col("doc.products")), F.lit(0))
    parts.append(feed.select(F.lit("line_items").alias("column"), F.lit(0).alias("obs"), F.greatest(items, F.lit(0)).alias("exp")))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return (
        unioned.groupBy("column")
        .agg(F.sum("obs").cast("long").alias("observed"), F.sum("exp").cast("long").alias("expected"))
        .select(F.lit("stream_total").alias("check"), "column", "observed", "expected")
        .withColumn("passed", F.col("observed") == F.col("expected"))
    )


def diff_streamed_line_items(spark: SparkSession, input_dir: str, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Streamed line items against the same feed converted in batch, as multisets."""
    actual = stream_line_items(spark, input_dir, feed_path, files_per_trigger)
    expected = feed_line_items(feed_source.read_feed(spark, feed_path))
    cols = ["order_id", "product_id", "product_quantity", "product_sold_price"]
    return diff_tables(actual.select(*cols), expected.select(*cols))


def quarantine_bad_feed_files(spark: SparkSession, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the feed and set aside files whose payload is not a JSON object."""
    wh = _warehouse(spark, "feed_quarantine")
    S.run_to_end(S.start_quarantine_stream(spark, wh, feed_path, files_per_trigger))
    wh.refresh(S.QUARANTINE)
    return wh.table(S.QUARANTINE)


def upsert_streamed_orders(spark: SparkSession, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Merge the feed into a keyed orders table where the latest arrival wins."""
    wh = _warehouse(spark, "upsert")
    S.run_to_end(S.start_upsert_stream(spark, wh, feed_path, files_per_trigger=files_per_trigger))
    return S.latest_orders(wh).rows()


def dedupe_redelivered_orders(spark: SparkSession, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Keep the first delivery of each order from the feed."""
    wh = _warehouse(spark, "dedupe")
    S.run_to_end(S.start_dedupe_stream(spark, wh, feed_path, files_per_trigger=files_per_trigger))
    return S.first_deliveries(wh).rows()


def streaming_orders_by_state(spark: SparkSession, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Running count of streamed orders per shipping state, after the whole feed."""
    wh = _warehouse(spark, "state_counts")
    S.run_to_end(S.start_orders_by_state_stream(spark, wh, feed_path, files_per_trigger=files_per_trigger))
    return S.state_counts(wh).rows()


def streaming_monthly_sales(spark: SparkSession, feed_path: str, files_per_trigger: int = FEED_FILES_PER_TRIGGER) -> DataFrame:
    """Running line count and revenue per month over the feed, after the whole feed."""
    wh = _warehouse(spark, "monthly_sales")
    S.run_to_end(S.start_monthly_sales_stream(spark, wh, feed_path, files_per_trigger=files_per_trigger))
    return S.monthly_sales(wh).rows()
