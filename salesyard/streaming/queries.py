"""Streaming jobs over a folder of input tables, each run until the feed is drained.

The delivered ``order_feed`` table is watched as it lies in the folder, on any file system
that Spark reads. Up to ``FILES_PER_TRIGGER`` files go into one micro-batch; the results
do not depend on how files are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesyard.streaming import jobs

FILES_PER_TRIGGER = 1000


def feed_path(folder: str) -> str:
    """The feed table, as a pattern: a stream accepts a single file only that way."""
    return f"{folder}/order_feed.parque[t]"


def full_load_with_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch load and both streams; the final size of each table."""
    return jobs.full_load_with_stream(spark, folder, feed_path(folder), FILES_PER_TRIGGER)


def refresh_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month, kept up to date over the exports and the feed."""
    return jobs.refresh_sales_by_month(spark, folder, feed_path(folder), FILES_PER_TRIGGER)


def compact_streamed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table and month of arrival, after folding the loads of closed months."""
    return jobs.compact_streamed_loads(spark, folder, feed_path(folder), FILES_PER_TRIGGER)


def check_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the loaded tables hold the batch rows plus what the feed delivered."""
    return jobs.check_stream_totals(spark, folder, feed_path(folder), FILES_PER_TRIGGER)


def diff_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed line items that differ from the same feed converted in batch."""
    return jobs.diff_streamed_line_items(spark, folder, feed_path(folder), FILES_PER_TRIGGER)


def quarantine_bad_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files that are not one JSON object."""
    return jobs.quarantine_bad_feed_files(spark, feed_path(folder), FILES_PER_TRIGGER)


def upsert_streamed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order, from its latest document."""
    return jobs.upsert_streamed_orders(spark, feed_path(folder), FILES_PER_TRIGGER)


def dedupe_redelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each order."""
    return jobs.dedupe_redelivered_orders(spark, feed_path(folder), FILES_PER_TRIGGER)


def streaming_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed orders per shipping state."""
    return jobs.streaming_orders_by_state(spark, feed_path(folder), FILES_PER_TRIGGER)


def streaming_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue of the feed per submission month."""
    return jobs.streaming_monthly_sales(spark, feed_path(folder), FILES_PER_TRIGGER)
