"""Job entry points: each takes a session and the folder of input tables.

The input folder holds the delivered tables as ``<name>.parquet``:
``fixed_width_orders``, ``tab_orders`` and ``comma_orders`` (export lines),
``order_feed`` (delivered feed files) and ``catalog_xml`` (catalogue elements).

Readers and reports build their answer as one lazy plan from the inputs, so Spark
sees the whole query and prunes, pushes down and pipelines across steps. Jobs whose
purpose is to write tables (landing, extracts, catalogue, the whole load) write
into a fresh database under the session's shared checkpoint folder and return the
stored rows. Streamed rows equal the feed converted in batch, so reports over
"batch plus streamed" rows read the feed table with the same conversion.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions import (
    digits_to_int,
    epoch_text_to_timestamp,
    parse_instant,
    price_to_decimal,
    ssn_to_long,
    utc_date,
    utc_month_key,
    whole_number_to_int,
)
from salesyard.operators import quality
from salesyard.operators.deliveries import latest_order_lines as _latest_order_lines
from salesyard.operators.extract import (
    extract_line_items as _extract_line_items,
    extract_orders as _extract_orders,
    extract_sales_reps as _extract_sales_reps,
    order_records,
)
from salesyard.operators.feed_rows import feed_line_items, feed_lines_with_header, feed_orders, orders_from_documents
from salesyard.operators.history import resolve_rep_identities
from salesyard.operators.landing import EXPORTS, EXPORTS_BY_TABLE, land, land_all, raw_fields
from salesyard.operators.levels import revenue_levels
from salesyard.operators.products import load_products as _load_products
from salesyard.operators.products import product_line_items as _product_line_items
from salesyard.operators.quarantine import bad_batch_lines
from salesyard.operators.repair import repair_orders as _repair_orders
from salesyard.operators.sessions import customer_sessions as _customer_sessions
from salesyard.plans import customer_months
from salesyard.plans import questions as Q
from salesyard.plans.pipeline import BatchLoad, stored_star
from salesyard.schemas import ORDERS
from salesyard.session import new_run_location
from salesyard.sources import feed as feed_source
from salesyard.sources.catalog import parse_product_elements
from salesyard.sources.exports import data_lines, read_export_lines
from salesyard.sources.tables import Warehouse, publish_view

log = logging.getLogger("salesyard")

EXPORT_TABLES = tuple(e.table for e in EXPORTS)
# The stage sizes a manifest states, in load order.
ROW_COUNT_NAMES = ("batch_2017", "batch_2018", "batch_2019", "sales_reps", "orders", "line_items", "products", "stream")


# ---------------------------------------------------------------- inputs


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def export_lines(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return read_export_lines(spark, table_path(input_dir, table))


def all_export_lines(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {t: export_lines(spark, input_dir, t) for t in EXPORT_TABLES}


def feed_table(spark: SparkSession, input_dir: str) -> DataFrame:
    return feed_source.read_feed(spark, table_path(input_dir, "order_feed"))


def catalog_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "catalog_xml"))


def landed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """The rows ``ingest_batches`` lands, as a lazy plan."""
    return land_all(all_export_lines(spark, input_dir))


def products_from(spark: SparkSession, input_dir: str) -> DataFrame:
    return _load_products(parse_product_elements(catalog_elements(spark, input_dir)))


def all_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Batch order records plus the feed's orders rows."""
    return _extract_orders(landed_rows(spark, input_dir)).unionByName(feed_orders(feed_table(spark, input_dir)))


def all_line_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every exported line plus every streamed products element."""
    return _extract_line_items(landed_rows(spark, input_dir)).unionByName(
        feed_line_items(feed_table(spark, input_dir))
    )


def star(spark: SparkSession, input_dir: str) -> Q.Star:
    landed = landed_rows(spark, input_dir)
    feed = feed_table(spark, input_dir)
    return Q.Star(
        orders=_extract_orders(landed).unionByName(feed_orders(feed)),
        line_items=_extract_line_items(landed).unionByName(feed_line_items(feed)),
        sales_reps=_extract_sales_reps(landed),
        products=products_from(spark, input_dir),
    )


def batch_lines_with_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every landed line, typed, with its own row's month, state and rep."""
    landed = landed_rows(spark, input_dir)
    submitted = epoch_text_to_timestamp(F.col("submitted_at"))
    return landed.select(
        "order_id",
        "sales_rep_id",
        "shipping_address_state",
        utc_month_key(submitted).alias("submitted_yyyy_mm"),
        "product_id",
        whole_number_to_int(F.col("product_quantity")).alias("product_quantity"),
        price_to_decimal(F.col("product_sold_price")).alias("product_sold_price"),
    )


def all_sales_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.sales_lines(batch_lines_with_header(spark, input_dir), feed_lines_with_header(feed_table(spark, input_dir)))


def _warehouse(spark: SparkSession, name: str, database: str | None = None, location: str | None = None) -> Warehouse:
    """The given database at the given location, or a fresh one under the checkpoint folder."""
    if database is None or location is None:
        fresh_db, fresh_location = new_run_location(spark, name)
        database, location = database or fresh_db, location or fresh_location
    return Warehouse(spark, database, location)


# ---------------------------------------------------------------- readers


def read_fixed_width(spark: SparkSession, input_dir: str) -> DataFrame:
    """2017 records cut into their 19 raw fields by the published layout."""
    return raw_fields(export_lines(spark, input_dir, "fixed_width_orders"), EXPORTS_BY_TABLE["fixed_width_orders"])


def read_tab_delimited(spark: SparkSession, input_dir: str) -> DataFrame:
    """2018 tab-separated data lines as 19 string columns; ``null`` means NULL."""
    return raw_fields(export_lines(spark, input_dir, "tab_orders"), EXPORTS_BY_TABLE["tab_orders"])


def read_comma_delimited(spark: SparkSession, input_dir: str) -> DataFrame:
    """2019 comma-separated data lines as the 19 canonical string columns."""
    return raw_fields(export_lines(spark, input_dir, "comma_orders"), EXPORTS_BY_TABLE["comma_orders"])


def read_product_xml(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every catalogue element as raw text fields."""
    return parse_product_elements(catalog_elements(spark, input_dir))


def read_order_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top-level fields and product count of every feed file."""
    return feed_source.read_order_json(feed_table(spark, input_dir))


# ---------------------------------------------------------------- batch load


def ingest_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land the three exports into ``batched_orders`` and return the stored rows."""
    load = BatchLoad(spark, _warehouse(spark, "landing"))
    load.ingest(all_export_lines(spark, input_dir))
    return load.landed()


def append_export_file(
    spark: SparkSession,
    input_dir: str,
    loads: Sequence[str] = ("tab_orders", "fixed_width_orders", "tab_orders", "comma_orders", "fixed_width_orders"),
) -> DataFrame:
    """Apply a sequence of export loads (repeats allowed); each file's rows appear once."""
    load = BatchLoad(spark, _warehouse(spark, "landing"))
    for table in loads:
        load.load_export(table, export_lines(spark, input_dir, table))
    return load.landed()


def _extracted(spark: SparkSession, input_dir: str, name: str) -> tuple[BatchLoad, Warehouse]:
    wh = _warehouse(spark, name)
    load = BatchLoad(spark, wh)
    load.ingest(all_export_lines(spark, input_dir))
    load.extract()
    return load, wh


def extract_sales_reps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and save ``sales_reps``; return its rows."""
    _, wh = _extracted(spark, input_dir, "star")
    return wh.table("sales_reps")


def extract_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and save ``orders`` (partitioned by month); return its rows."""
    _, wh = _extracted(spark, input_dir, "star")
    return wh.table("orders").select(*[f.name for f in ORDERS.fields])


def extract_line_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and save ``line_items``; return its rows."""
    _, wh = _extracted(spark, input_dir, "star")
    return wh.table("line_items")


def load_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the catalogue into ``products``; return its rows and log how many were dropped."""
    wh = _warehouse(spark, "catalog")
    dropped = BatchLoad(spark, wh).load_catalog(catalog_elements(spark, input_dir))
    log.info("products: %d catalogue elements without a numeric price were dropped", dropped)
    return wh.table("products")


def product_line_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Save batch and streamed line items joined to the catalogue; return the rows."""
    wh = _warehouse(spark, "enriched")
    enriched = _product_line_items(all_line_items(spark, input_dir), products_from(spark, input_dir))
    wh.save(enriched, "product_line_items")
    return wh.table("product_line_items")


def build_star_schema(
    spark: SparkSession, input_dir: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Run the whole batch load into one database; report each table's size.

    Without a database and location a fresh one is made under the checkpoint folder.
    Rerunning into the same database replaces the tables instead of adding to them.
    """
    load = BatchLoad(spark, _warehouse(spark, "star", database, location))
    return load.run(all_export_lines(spark, input_dir), catalog_elements(spark, input_dir))


# ---------------------------------------------------------------- questions


def orders_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders per shipping state, largest first; published as the view ``orders_by_state``."""
    return publish_view(Q.orders_by_state(all_orders(spark, input_dir)), "orders_by_state")


def sold_price_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sold-price average, minimum and maximum for green products shipped to NC by flagged reps."""
    return publish_view(Q.sold_price_stats(star(spark, input_dir)), "sold_price_stats")


def top_rep_by_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The rep with the largest total profit, grouped by id and name."""
    return publish_view(Q.top_rep_by_profit(star(spark, input_dir)), "top_rep_by_profit")


def top_rep_name_by_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The rep name with the largest total profit, namesakes merged."""
    return Q.top_rep_name_by_profit(star(spark, input_dir))


def profit_by_rep(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.profit_by_rep(star(spark, input_dir))


def state_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.state_profit(star(spark, input_dir))


def sold_price_stats_by_group(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.sold_price_stats_by_group(star(spark, input_dir))


def customer_order_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.customer_order_summary(all_orders(spark, input_dir))


def new_customers_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.new_customers_by_month(Q.customer_order_summary(all_orders(spark, input_dir)))


def customer_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.customer_retention(all_orders(spark, input_dir))


def orders_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.orders_by_month(all_orders(spark, input_dir))


def approx_distinct_customers_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.approx_distinct_customers_by_state(all_orders(spark, input_dir))


def approx_sold_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.approx_sold_price_quantiles(all_line_items(spark, input_dir))


def order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.order_totals(all_line_items(spark, input_dir))


def monthly_sales_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.monthly_sales_by_state(all_sales_lines(spark, input_dir))


def revenue_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Periods in which a product's monthly revenue kept its level, for every product."""
    return revenue_levels(Q.monthly_revenue_by_product(all_sales_lines(spark, input_dir)))


def rep_sales_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.rep_sales_by_month(all_sales_lines(spark, input_dir))


def sales_by_color_size(spark: SparkSession, input_dir: str) -> DataFrame:
    enriched = _product_line_items(all_line_items(spark, input_dir), products_from(spark, input_dir))
    return Q.sales_by_color_size(enriched)


def product_sales_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.product_sales_summary(all_line_items(spark, input_dir), products_from(spark, input_dir))


def top_products_by_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.top_products_by_revenue(all_line_items(spark, input_dir), k=10)


def frequently_bought_with(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.frequently_bought_with(all_line_items(spark, input_dir), k=10)


def latest_order_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Line items of each order's latest delivery, so repeated deliveries don't count double."""
    exports = [_extract_line_items(land(export_lines(spark, input_dir, e.table), e)) for e in EXPORTS]
    return _latest_order_lines(exports, feed_source.valid_documents(feed_table(spark, input_dir)))


def repair_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """One complete record per order, from all exported lines and feed documents."""
    rows = order_records(landed_rows(spark, input_dir)).unionByName(feed_orders(feed_table(spark, input_dir)))
    return _repair_orders(rows)


def customers_in_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers of the twelve months up to each month with orders, from monthly sketches.

    Exports and feed are added one after the other, as they would arrive.
    """
    wh = _warehouse(spark, "customer_months")
    for orders in (_extract_orders(landed_rows(spark, input_dir)), feed_orders(feed_table(spark, input_dir))):
        customer_months.add_orders(wh, orders)
    return customer_months.customers_in_period(wh, customer_months.periods_ending_each_month(wh))


def customer_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessions of every user, and which led from a view over a click to a purchase."""
    return _customer_sessions(spark.read.parquet(table_path(input_dir, "events")))


def answer_from_database(spark: SparkSession, database: str) -> DataFrame:
    """Answer the business questions from a loaded database; only its stored tables are read.

    Publishes the views ``orders_by_state``, ``sold_price_stats_by_group`` and
    ``profit_by_rep``. Returns one row per answer: its number of rows, and how many order
    rows or joined line items they count in all.
    """
    star = stored_star(Warehouse(spark, database))
    answers = {
        "orders_by_state": (Q.orders_by_state(star.orders), "count"),
        "sold_price_stats_by_group": (Q.sold_price_stats_by_group(star), "line_count"),
        "profit_by_rep": (Q.profit_by_rep(star), "line_count"),
    }
    totals = [
        publish_view(rows, name).agg(
            F.lit(name).alias("answer"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(counted), F.lit(0)).cast("long").alias("counted"),
        )
        for name, (rows, counted) in answers.items()
    ]
    return reduce(DataFrame.unionByName, totals)


# ---------------------------------------------------------------- integrity reports


def orphan_line_items(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.orphan_line_items(all_line_items(spark, input_dir), products_from(spark, input_dir))


def orders_unknown_rep(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.orders_unknown_rep(all_orders(spark, input_dir), _extract_sales_reps(landed_rows(spark, input_dir)))


def orders_without_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.orders_without_lines(all_orders(spark, input_dir), all_line_items(spark, input_dir))


def rep_ssn_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.rep_ssn_conflicts(_extract_sales_reps(landed_rows(spark, input_dir)))


def duplicate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.duplicate_lines(landed_rows(spark, input_dir))


def rep_identity_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    return resolve_rep_identities(_extract_sales_reps(landed_rows(spark, input_dir)))


def sales_rep_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the exports year by year into ``sales_rep_scd`` and return the history."""
    from salesyard.operators.history import RepHistoryTable

    wh = _warehouse(spark, "scd")
    table = RepHistoryTable(wh)
    for e in EXPORTS:
        table.merge(land(export_lines(spark, input_dir, e.table), e))
    return table.rows()


def orders_with_rep_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Batch and streamed orders with the rep's name and address as of each submission."""
    from salesyard.operators.history import rep_periods

    return Q.orders_with_rep_as_of(all_orders(spark, input_dir), rep_periods(landed_rows(spark, input_dir)))


def quarantine_bad_batch_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land the exports and set aside, beside the landing table, lines that cannot become typed rows."""
    lines = all_export_lines(spark, input_dir)
    load = BatchLoad(spark, _warehouse(spark, "landing"))
    load.ingest(lines)
    load.wh.save(bad_batch_lines(lines), "batched_orders_quarantine")
    return load.wh.table("batched_orders_quarantine")


def late_orders_by_month(spark: SparkSession, input_dir: str, feed_start: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Streamed orders submitted before the feed's period, per month, with the longest delay."""
    documents = feed_source.valid_documents(feed_table(spark, input_dir))
    orders = orders_from_documents(documents, carry=("arrived_at",))
    start = F.lit(feed_start).cast("timestamp")
    delay_days = F.floor((F.unix_micros("arrived_at") - F.unix_micros("submitted_at")) / F.lit(86_400_000_000))
    return (
        orders.filter(F.col("submitted_at") < start)
        .groupBy("submitted_yyyy_mm")
        .agg(F.count(F.lit(1)).alias("late_orders"), F.max(delay_days).cast("int").alias("max_delay_days"))
    )


def feed_arrival_lag(spark: SparkSession, input_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: files, the longest arrival lag and files later than an hour."""
    docs = feed_source.valid_documents(feed_table(spark, input_dir))
    submitted = parse_instant(F.col("doc.submittedAt"))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros(submitted)) / F.lit(1_000_000)).cast("long")
    return (
        docs.filter(submitted.isNotNull())
        .select(utc_date(F.col("arrived_at")).alias("arrival_date"), lag.alias("lag"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_files"),
        )
    )


# ---------------------------------------------------------------- checks


def check_trimmed(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_trimmed(landed_rows(spark, input_dir))


def check_no_empty(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_no_empty(landed_rows(spark, input_dir))


def check_no_null_text(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_no_null_text(landed_rows(spark, input_dir))


def check_field_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_lengths(landed_rows(spark, input_dir))


def check_lineage_file(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_lineage_file(landed_rows(spark, input_dir))


def run_landing_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.run_rules(landed_rows(spark, input_dir))


def check_ingest_date(spark: SparkSession, input_dir: str, day: str | None = None, expected: int | None = None) -> DataFrame:
    """Landed rows ingested on ``day`` (default: today, UTC) against ``expected``.

    Without an expected count, the number of data lines delivered is expected.
    """
    day = day or dt.datetime.now(dt.timezone.utc).date().isoformat()
    if expected is None:
        expected = data_line_count(spark, input_dir)
    return quality.check_ingest_date(ingest_batches(spark, input_dir), day, expected)


def data_line_count(spark: SparkSession, input_dir: str) -> int:
    """Lines of the three exports that are data, not headers."""
    return sum(data_lines(export_lines(spark, input_dir, e.table), e.header).count() for e in EXPORTS)


def check_failed_parses(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULLs left by typing in orders, line items (batch and streamed) and reps."""
    s = star(spark, input_dir)
    return (
        quality.check_not_null(s.orders, ["submitted_at", "submitted_yyyy_mm", "shipping_address_zip"], "orders")
        .unionByName(quality.check_not_null(s.line_items, ["product_quantity", "product_sold_price"], "line_items"))
        .unionByName(quality.check_not_null(s.sales_reps, ["sales_rep_ssn", "sales_rep_zip"], "sales_reps"))
    )


def check_ssn_flag_count(spark: SparkSession, input_dir: str, expected: int | None = None) -> DataFrame:
    """Flagged rep records against ``expected`` (default: the manifest's count)."""
    reps = _extract_sales_reps(landed_rows(spark, input_dir))
    if expected is None:
        expected = manifest(spark, input_dir, ["ssn_format"])["ssn_format"]
    return quality.check_flag_count(reps, "_error_ssn_format", expected)


def check_product_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.check_extremes(products_from(spark, input_dir), quality.ADJUSTMENT_RANGES)


def check_month_partitions(spark: SparkSession, input_dir: str, first: str = "2017-01", last: str = "2019-12") -> DataFrame:
    return quality.check_partitions(_extract_orders(landed_rows(spark, input_dir)), "submitted_yyyy_mm", first, last)


def check_row_counts(spark: SparkSession, input_dir: str, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Table sizes after each stage against a manifest of expected counts.

    Without a manifest argument, counts delivered beside the inputs (``manifest.json``)
    are used, and those it lacks are counted from the delivered files.
    """
    landed = landed_rows(spark, input_dir)
    per_file = landed.groupBy("ingest_file_name").count()

    def year_of(suffix: str):
        return F.sum(F.when(F.col("ingest_file_name").endswith(suffix), F.col("count")))

    cumulative = per_file.agg(
        year_of("2017.txt").alias("y17"), year_of("2018.csv").alias("y18"), year_of("2019.csv").alias("y19")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("batch_2017").alias("column"), F.coalesce("y17", F.lit(0)).alias("observed")),
                F.struct(F.lit("batch_2018").alias("column"), (F.coalesce("y17", F.lit(0)) + F.coalesce("y18", F.lit(0))).alias("observed")),
                F.struct(
                    F.lit("batch_2019").alias("column"),
                    (F.coalesce("y17", F.lit(0)) + F.coalesce("y18", F.lit(0)) + F.coalesce("y19", F.lit(0))).alias("observed"),
                ),
            )
        )
    )
    counts = [
        ("sales_reps", _extract_sales_reps(landed)),
        ("orders", _extract_orders(landed)),
        ("line_items", _extract_line_items(landed)),
        ("products", products_from(spark, input_dir)),
        ("stream", feed_source.valid_documents(feed_table(spark, input_dir))),
    ]
    observed = cumulative
    for name, df in counts:
        observed = observed.unionByName(df.agg(F.count(F.lit(1)).alias("observed")).select(F.lit(name).alias("column"), "observed"))
    wanted = expected or manifest(spark, input_dir, ROW_COUNT_NAMES)
    return quality.row_count_results(observed, {k: wanted[k] for k in ROW_COUNT_NAMES if k in wanted})


def delivered_manifest(spark: SparkSession, input_dir: str) -> dict[str, int] | None:
    """The one-record ``manifest.json`` delivered beside the inputs, if there is one."""
    from pyspark.errors import AnalysisException

    try:
        record = spark.read.option("multiLine", "true").json(f"{input_dir.rstrip('/')}/manifest.json").first()
    except AnalysisException:
        return None
    if record is None:
        return None
    return {k: int(v) for k, v in record.asDict().items() if v is not None and not k.startswith("_")}


def manifest(spark: SparkSession, input_dir: str, names: Sequence[str] = (*ROW_COUNT_NAMES, "ssn_format")) -> dict[str, int]:
    """Expected counts by name: those delivered with the inputs, the others counted.

    Counting never uses the extracts that the counts are to check: it takes data lines per
    export, distinct records of orders and reps among the delivered fields, catalogue
    elements with a ``usd`` amount, and feed payloads that are JSON objects.
    """
    delivered = delivered_manifest(spark, input_dir) or {}
    counts = {n: delivered[n] for n in names if n in delivered}
    missing = set(names) - set(counts)
    if missing & {"batch_2017", "batch_2018", "batch_2019", "line_items"}:
        y17, y18, y19 = (data_lines(export_lines(spark, input_dir, e.table), e.header).count() for e in EXPORTS)
        lines = {"batch_2017": y17, "batch_2018": y17 + y18, "batch_2019": y17 + y18 + y19, "line_items": y17 + y18 + y19}
        counts |= {n: lines[n] for n in missing & set(lines)}
    landed = landed_rows(spark, input_dir)
    if "orders" in missing:
        text = ["order_id", "customer_id", "sales_rep_id", *(f"shipping_address_{x}" for x in ("attention", "address", "city", "state"))]
        typed = [digits_to_int(F.col("shipping_address_zip")), epoch_text_to_timestamp(F.col("submitted_at"))]
        counts["orders"] = landed.select(*text, *typed).distinct().count()
    if missing & {"sales_reps", "ssn_format"}:
        text = ["sales_rep_id", *(f"sales_rep_{x}" for x in ("first_name", "last_name", "address", "city", "state"))]
        hyphen = F.coalesce(F.col("sales_rep_ssn").contains("-"), F.lit(False)).alias("hyphen")
        reps = landed.select(*text, digits_to_int(F.col("sales_rep_zip")), ssn_to_long(F.col("sales_rep_ssn")), hyphen).distinct()
        found = reps.agg(F.count("*").alias("sales_reps"), F.count_if("hyphen").alias("ssn_format")).first()
        counts |= {n: found[n] for n in missing & {"sales_reps", "ssn_format"}}
    if "products" in missing:
        amount = F.regexp_extract("xml", r"<usd>\s*([-+]?[0-9]*\.?[0-9]+)\s*</usd>", 1)
        counts["products"] = catalog_elements(spark, input_dir).filter(amount != "").count()
    if "stream" in missing:
        counts["stream"] = feed_table(spark, input_dir).filter(F.json_object_keys("payload").isNotNull()).count()
    return counts

