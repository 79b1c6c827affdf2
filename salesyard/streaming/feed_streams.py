"""Structured Streaming jobs over the order feed.

Each job watches a feed folder (see ``salesyard.sources.feed``) with an explicit
schema, throttled to ``files_per_trigger`` files per micro-batch (one by default),
and writes through a replay-safe ``foreachBatch`` sink with its own checkpoint
under the warehouse location. ``available_now`` runs drain the files present and
stop; without it the query keeps watching for new files.

- ``start_orders_stream`` / ``start_line_items_stream`` append converted rows to the
  ``orders`` / ``line_items`` tables that already hold the batch history; each is a
  separate query named after its table. The orders query also sets aside files
  whose payload is not a JSON object in ``feed_quarantine``.
- ``start_upsert_stream`` keeps one row per order, the latest-arriving document
  winning, through a stateful aggregation whose updates are appended and read by key.
- ``start_dedupe_stream`` keeps only the first delivery of each order.
- ``start_orders_by_state_stream`` and ``start_monthly_sales_stream`` keep running
  aggregates; each micro-batch emits and appends only the groups it touched. There is
  no lateness cut-off: late orders update their own past month.

State of the stateful queries lives in the checkpoint, so counts survive restarts.
For very large key spaces configure the RocksDB state store provider on the session.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesyard.functions import line_amount, sum_exact, utc_month_key
from salesyard.operators.feed_rows import (
    feed_lines_with_header,
    line_items_from_documents,
    orders_from_documents,
)
from salesyard.plans.sales_upkeep import SalesByMonth, document_deliveries
from salesyard.schemas import ORDERS
from salesyard.sources.feed import parse_documents, stream_feed, valid_documents
from salesyard.sources.tables import LOAD_ID, Warehouse
from salesyard.streaming.sinks import ARRIVED, KeyedAppend, LoadTaggedAppend

FILES_PER_TRIGGER = 1
QUARANTINE = "feed_quarantine"
ORDER_COLUMNS = [f.name for f in ORDERS.fields if f.name != "ingested_at"]
_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def checkpoint_dir(wh: Warehouse, query: str) -> str:
    return f"{wh.location}/_checkpoints/{query}"


def _log_cheaply_if_local(session: SparkSession, checkpoint: str) -> None:
    """On a local disk, Spark's default way to store its logs starts several system commands
    for each log entry, which takes up to a fifth of a small micro-batch."""
    if re.match("file:|/", checkpoint) and session.conf.get(_FILE_MANAGER, None) is None:
        session.conf.set(_FILE_MANAGER, _LOCAL_FILE_MANAGER)


def start(
    source: DataFrame,
    name: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query over a source that has a session of its own, as feeds do."""
    _log_cheaply_if_local(source.sparkSession, checkpoint)
    writer = (
        source.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(sink)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``available_now`` query has drained its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def bad_feed_files(parsed: DataFrame) -> DataFrame:
    """Files whose payload is not a JSON object: (file_name, arrived_at, payload_chars)."""
    return parsed.filter(~F.col("valid")).select(
        "file_name", "arrived_at", F.length("payload").cast("int").alias("payload_chars")
    )


def ensure_quarantine(wh: Warehouse) -> None:
    if not wh.exists(QUARANTINE):
        empty = wh.spark.createDataFrame([], "file_name string, arrived_at timestamp, payload_chars int, load_id string")
        wh.save(empty, QUARANTINE, (LOAD_ID,))


def _arrival_month() -> Column:
    return utc_month_key(F.col("arrived_at")).alias(ARRIVED)


def _ingested_now(rows: DataFrame) -> DataFrame:
    """Stamp rows when they are stored. A time within the streaming query would differ in each
    micro-batch, and Spark would compile the conversion of documents anew for each."""
    return rows.withColumn("ingested_at", F.current_timestamp())


def _in_few_files(rows: DataFrame, files_per_trigger: int, *partition_by: str) -> DataFrame:
    """Gather rows before they are written: many small feed files are read by many tasks,
    each of which would write a file of its own into every partition."""
    return rows.hint("rebalance", *partition_by) if files_per_trigger > 1 else rows


def _orders_and_bad_files(feed: DataFrame) -> DataFrame:
    """One row per file: its order, and what ``feed_quarantine`` holds of it if it is broken."""
    quarantined = ("valid", "arrived_at", F.length("payload").cast("int").alias("payload_chars"))
    return orders_from_documents(parse_documents(feed), carry=(_arrival_month(), *quarantined)).drop("ingested_at")


def latest_orders(wh: Warehouse, table: str = "orders_by_id") -> KeyedAppend:
    return KeyedAppend(wh, table, ["order_id"])


def first_deliveries(wh: Warehouse, table: str = "first_deliveries") -> KeyedAppend:
    return KeyedAppend(wh, table, ["order_id"], first_by=["arrived_at", "file_name"])


def state_counts(wh: Warehouse, table: str = "streamed_orders_by_state") -> KeyedAppend:
    return KeyedAppend(wh, table, ["shipping_address_state"])


def monthly_sales(wh: Warehouse, table: str = "streamed_monthly_sales") -> KeyedAppend:
    return KeyedAppend(wh, table, ["submitted_yyyy_mm"])


def start_orders_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    read: Callable[[SparkSession, str, int], DataFrame] = stream_feed,
) -> StreamingQuery:
    """Append the feed's orders to ``orders``; set unparsable files aside."""
    ensure_quarantine(wh)
    columns = [f.name for f in ORDERS.fields]
    sink = LoadTaggedAppend(
        wh,
        {
            "orders": lambda rows: _in_few_files(_ingested_now(rows.filter("valid")).select(*columns, ARRIVED), files_per_trigger, "submitted_yyyy_mm"),
            QUARANTINE: lambda rows: rows.filter("not valid").selectExpr("ingest_file_name file_name", "arrived_at", "payload_chars"),
        },
        rare={QUARANTINE: "not valid"},
    )
    source = _orders_and_bad_files(read(spark, feed_path, files_per_trigger))
    return start(source, "orders", checkpoint_dir(wh, "orders"), sink, available_now=available_now)


def start_line_items_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    read: Callable[[SparkSession, str, int], DataFrame] = stream_feed,
) -> StreamingQuery:
    """Append one line-items row per ordered product to ``line_items``."""
    sink = LoadTaggedAppend(wh, {"line_items": lambda rows: _in_few_files(_ingested_now(rows), files_per_trigger)})
    documents = valid_documents(read(spark, feed_path, files_per_trigger)).withColumn(ARRIVED, _arrival_month())
    source = line_items_from_documents(documents, carry=(ARRIVED,)).drop("ingested_at")
    return start(source, "line_items", checkpoint_dir(wh, "line_items"), sink, available_now=available_now)


def start_quarantine_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Append files whose payload is not a JSON object to ``feed_quarantine``."""
    ensure_quarantine(wh)
    sink = LoadTaggedAppend(wh, {QUARANTINE: bad_feed_files}, prepare=parse_documents)
    source = stream_feed(spark, feed_path, files_per_trigger)
    return start(source, QUARANTINE, checkpoint_dir(wh, QUARANTINE), sink, available_now=available_now)


def start_upsert_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    table: str = "orders_by_id",
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one row per orderId: the document with the latest arrival (ties: larger file name).

    The winner and the number of versions are kept in streaming state, so the result
    does not depend on how files are split into micro-batches, and an earlier-arriving
    document never replaces a later one. Each update is appended to ``table``.
    """
    docs = valid_documents(stream_feed(spark, feed_path, files_per_trigger)).filter(F.col("doc.orderId").isNotNull())
    docs_rows = orders_from_documents(docs, carry=("arrived_at",)).drop("ingested_at")
    fields = [c for c in ORDER_COLUMNS if c != "order_id"]
    # Structs compare field by field: latest arrival first, then the larger file name.
    rest = [c for c in fields if c != "ingest_file_name"]
    winner = F.max(F.struct("arrived_at", "ingest_file_name", *rest)).alias("w")
    latest = docs_rows.groupBy("order_id").agg(winner, F.count(F.lit(1)).alias("versions"))
    out = latest.select("order_id", *[F.col(f"w.{c}").alias(c) for c in fields], "versions")
    sink = latest_orders(wh, table)
    sink.create(out.schema)
    return start(out, table, checkpoint_dir(wh, table), sink, output_mode="update", available_now=available_now)


def start_dedupe_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    table: str = "first_deliveries",
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the first delivery of each orderId: (order_id, file_name, arrived_at).

    The earliest arrival wins (ties: smaller file name), whatever the order in which
    files are picked up and however they are split into micro-batches.
    """
    docs = valid_documents(stream_feed(spark, feed_path, files_per_trigger)).filter(F.col("doc.orderId").isNotNull())
    deliveries = docs.select(F.col("doc.orderId").alias("order_id"), "file_name", "arrived_at")
    sink = first_deliveries(wh, table)
    sink.create(deliveries.schema)

    def first_in_batch(batch_df: DataFrame, batch_id: int) -> None:
        first = batch_df.groupBy("order_id").agg(F.min(F.struct("arrived_at", "file_name")).alias("f"))
        sink(first.select("order_id", "f.file_name", "f.arrived_at"), batch_id)

    return start(deliveries, table, checkpoint_dir(wh, table), first_in_batch, available_now=available_now)


def start_orders_by_state_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    table: str = "streamed_orders_by_state",
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of streamed order rows per shipping state."""
    orders = orders_from_documents(valid_documents(stream_feed(spark, feed_path, files_per_trigger)))
    counts = orders.groupBy("shipping_address_state").count()
    sink = state_counts(wh, table)
    sink.create(counts.schema)
    return start(counts, table, checkpoint_dir(wh, table), sink, output_mode="update", available_now=available_now)


def start_monthly_sales_stream(
    spark: SparkSession,
    wh: Warehouse,
    feed_path: str,
    table: str = "streamed_monthly_sales",
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Running line count and exact revenue per submission month, late orders included."""
    lines = feed_lines_with_header(stream_feed(spark, feed_path, files_per_trigger))
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    sales = lines.groupBy("submitted_yyyy_mm").agg(
        F.count(F.lit(1)).alias("line_count"), sum_exact(amount).alias("revenue")
    )
    sink = monthly_sales(wh, table)
    sink.create(sales.schema)
    return start(sales, table, checkpoint_dir(wh, table), sink, output_mode="update", available_now=available_now)


def start_sales_stream(
    spark: SparkSession,
    sales: SalesByMonth,
    feed_path: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Take up each micro-batch as a load of the monthly sales. A replayed one is a load of
    the same files, which changes nothing."""

    def add(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_documents(batch_df).persist()
        try:
            sales.add(document_deliveries(parsed.filter("valid")), parsed.select("file_name"))
        finally:
            parsed.unpersist()

    source = stream_feed(spark, feed_path, files_per_trigger)
    return start(source, "sales_by_month", checkpoint_dir(sales.wh, "sales_by_month"), add, available_now=available_now)


def audit_triggers(wh: Warehouse, table: str = "orders") -> DataFrame:
    """Per micro-batch that appended rows: distinct files and rows it delivered."""
    from salesyard.sources.tables import BATCH_LOAD

    return (
        wh.table(table, keep_load_id=True)
        .filter(F.col(LOAD_ID) != BATCH_LOAD)
        .groupBy(F.substring_index(LOAD_ID, ".", -1).alias(LOAD_ID))
        .agg(F.count_distinct("ingest_file_name").alias("files"), F.count(F.lit(1)).alias("order_rows"))
    )
