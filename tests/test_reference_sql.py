"""Each batch job against its DuckDB reference SQL, as multisets (and in order where ordered)."""

import pytest

from compare import differences, duckdb_rows, normalize
from salesyard.plans import jobs, reference_sql

BATCH = sorted(n for n in reference_sql.BY_QUERY if hasattr(jobs, n))
ORDERED = {"orders_by_state", "orders_by_month", "profit_by_rep", "top_products_by_revenue"}
ODD_SUBSET = [
    "read_comma_delimited",
    "read_order_json",
    "read_product_xml",
    "orders_by_state",
    "sold_price_stats_by_group",
    "profit_by_rep",
    "customer_retention",
    "frequently_bought_with",
    "latest_order_lines",
    "repair_orders",
    "customer_sessions",
    "product_sales_summary",
    "quarantine_bad_batch_lines",
    "run_landing_checks",
    "sales_rep_history",
    "orders_with_rep_as_of",
]


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folder, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    assert differences(got, want) == []
    if name in ORDERED:
        assert [tuple(normalize(v) for v in r) for r in got] == [tuple(normalize(v) for v in r) for r in want]


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, tiny, name):
    _check(spark, tiny, name)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    _check(spark, odd, name)


# Jobs whose rows carry the load time: every other column is compared.
WITH_LOAD_TIME = {
    "ingest_batches": "SELECT * EXCLUDE (line_id, fmt, record) FROM landed",
    "extract_sales_reps": "SELECT * FROM reps",
    "extract_orders": "SELECT * FROM batch_orders",
    "extract_line_items": "SELECT order_id, product_id, product_quantity, product_sold_price, ingest_file_name FROM batch_items",
}


@pytest.mark.parametrize("name", sorted(WITH_LOAD_TIME))
def test_loaded_tables_match_reference_sql_apart_from_load_time(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    assert df.columns[-1] == "ingested_at" and df.schema["ingested_at"].dataType.simpleString() == "timestamp"
    got = [tuple(r) for r in df.drop("ingested_at").collect()]
    cols, want = duckdb_rows(tiny, f"WITH {reference_sql.BASE_CTES.strip()}\n{WITH_LOAD_TIME[name]}")
    assert df.drop("ingested_at").columns == cols
    assert differences(got, want) == []
