"""The shape of the physical plans: pruning, pushdown, join strategies, top-k, parse once."""

from pyspark.sql import functions as F

from salesyard.plans import jobs
from salesyard.plans.pipeline import BatchLoad


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scans_read_only_needed_columns_and_push_header_filter(spark, tiny):
    plan = _plan(jobs.orders_by_state(spark, tiny))
    scans = [ln for ln in plan.split("\n") if "FileScan parquet" in ln]
    fixed = [ln for ln in scans if "fixed_width_orders" in ln]
    assert fixed and all("ReadSchema: struct<record:string>" in ln for ln in fixed)
    delimited = [ln for ln in scans if "tab_orders" in ln or "comma_orders" in ln]
    assert delimited and all("Not(EqualTo(line_no,1))" in ln for ln in delimited)
    # The feed is the only input with a payload column; it is read without its other columns.
    feed = [ln for ln in scans if "payload" in ln]
    assert feed and all("ReadSchema: struct<payload:string>" in ln for ln in feed)


def test_star_questions_have_no_cartesian_products(spark, tiny):
    for job in (jobs.sold_price_stats, jobs.profit_by_rep, jobs.state_profit, jobs.sold_price_stats_by_group):
        plan = _plan(job(spark, tiny))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_question_filters_reach_the_scans(spark, tiny):
    lines = _optimized(jobs.sold_price_stats(spark, tiny)).split("\n")

    def depth(ln):
        return len(ln) - len(ln.lstrip(" :+-"))

    top_join = min(depth(ln) for ln in lines if "Join Inner" in ln)
    colour = [ln for ln in lines if "Filter" in ln and "green" in ln]
    state = [ln for ln in lines if "Filter" in ln and "NC" in ln]
    assert colour and all(depth(ln) > top_join for ln in colour), "the colour filter runs before the joins"
    assert state and all(depth(ln) > top_join for ln in state), "the state filter runs before the joins"


def test_each_record_is_parsed_once(spark, tiny):
    plan = _optimized(jobs.sold_price_stats(spark, tiny))
    filters = [ln for ln in plan.split("\n") if "Filter" in ln]
    assert all(ln.count("regexp_extract_all") == 0 for ln in filters)
    assert all(ln.count("from_json") == 0 for ln in filters)


def test_top_k_does_not_sort_everything(spark, tiny):
    plan = _plan(jobs.top_products_by_revenue(spark, tiny))
    assert "TakeOrderedAndProject" in plan


def test_stored_orders_prune_month_partitions(spark, tiny, warehouse):
    load = BatchLoad(spark, warehouse)
    load.ingest(jobs.all_export_lines(spark, tiny))
    load.extract()
    df = warehouse.table("orders").filter(F.col("submitted_yyyy_mm") == "2018-03").select("order_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(submitted_yyyy_mm" in plan
    assert df.count() > 0
