"""The batch load: laws between tables, rerun safety, the append gate, file-by-file reloads."""

import pytest
from pyspark.sql import functions as F

from salesyard.operators.extract import dedup_ignoring, extract_line_items, extract_sales_reps
from salesyard.plans import jobs, pipeline
from salesyard.plans.pipeline import BatchLoad
from salesyard.schemas import BATCHED_ORDERS, ORDER_FIELDS
from salesyard.sources.tables import SchemaMismatchError


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_build_star_schema_laws_and_rerun(spark, tiny, warehouse):
    load = BatchLoad(spark, warehouse)
    lines = jobs.all_export_lines(spark, tiny)
    first = _counts(load.run(lines, jobs.catalog_elements(spark, tiny)))
    assert first["line_items"] == first["batched_orders"] == jobs.data_line_count(spark, tiny)
    assert first["orders"] <= first["batched_orders"] and first["sales_reps"] <= first["batched_orders"]
    second = _counts(load.run(lines, jobs.catalog_elements(spark, tiny)))
    assert second == first
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {warehouse.name('orders')}").collect()}
    months = {r[0] for r in warehouse.table("orders").select("submitted_yyyy_mm").distinct().collect()}
    assert len(parts) == len(months)


def test_extracts_do_not_hold_the_landing_table_in_memory(spark, tiny, warehouse, monkeypatch):
    load = BatchLoad(spark, warehouse)
    load.ingest(jobs.all_export_lines(spark, tiny))
    held = []
    save = warehouse.save
    monkeypatch.setattr(warehouse, "save", lambda *args: (held.append(spark.catalog.isCached(warehouse.name(pipeline.LANDING))), save(*args)))
    load.extract()
    assert held == [False] * 3
    assert warehouse.table("line_items").count() == load.landed().count()


def test_catalogue_drops_unpriced_elements(spark, tiny, warehouse):
    elements = jobs.catalog_elements(spark, tiny)
    dropped = BatchLoad(spark, warehouse).load_catalog(elements)
    assert dropped >= 1
    assert warehouse.table("products").count() == elements.count() - dropped


def test_append_refuses_other_names_or_types(spark, tiny, warehouse):
    load = BatchLoad(spark, warehouse)
    load.ingest(jobs.all_export_lines(spark, tiny))
    rows = load.landed()
    with pytest.raises(SchemaMismatchError):
        warehouse.replace_partitions(rows.drop("customer_id"), "batched_orders")
    with pytest.raises(SchemaMismatchError):
        warehouse.replace_partitions(rows.withColumn("extra", F.lit(1)), "batched_orders")
    with pytest.raises(SchemaMismatchError):
        warehouse.replace_partitions(rows.withColumn("ingested_at", F.lit("x")), "batched_orders")
    reordered = rows.select(*reversed(rows.columns)).limit(0)
    warehouse.replace_partitions(reordered, "batched_orders")
    assert warehouse.table("batched_orders").count() == rows.count()


def test_reloading_a_file_replaces_its_rows(spark, tiny):
    once = jobs.ingest_batches(spark, tiny)
    sequence = jobs.append_export_file(
        spark, tiny, ["comma_orders", "fixed_width_orders", "comma_orders", "tab_orders", "fixed_width_orders"]
    )
    cols = list(ORDER_FIELDS) + ["ingest_file_name"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=repr) == sorted(
        map(tuple, sequence.select(*cols).collect()), key=repr
    )
    assert [f.name for f in sequence.schema.fields] == [f.name for f in BATCHED_ORDERS.fields]


def _landed(spark, rows):
    schema = ", ".join(f"{n} string" for n in ORDER_FIELDS) + ", ingest_file_name string, ingested_at timestamp"
    full = []
    for r in rows:
        d = dict.fromkeys(ORDER_FIELDS)
        d.update(r)
        full.append(tuple(d[n] for n in ORDER_FIELDS) + (r["ingest_file_name"], r["ingested_at"]))
    return spark.createDataFrame(full, schema)


def test_a_failed_check_stops_the_load(spark, tiny, warehouse, monkeypatch):
    monkeypatch.setattr(pipeline, "extract_line_items", lambda landed: extract_line_items(landed).limit(3))
    with pytest.raises(pipeline.DataCheckError, match="line_items has 3 batch rows"):
        BatchLoad(spark, warehouse).run(jobs.all_export_lines(spark, tiny), jobs.catalog_elements(spark, tiny))
    assert warehouse.exists("orders") and not warehouse.exists("products")


def test_a_load_that_fails_halfway_leaves_the_table_as_it_was(spark, tiny, warehouse):
    load = BatchLoad(spark, warehouse)
    lines = jobs.export_lines(spark, tiny, "fixed_width_orders")
    load.load_export("fixed_width_orders", lines)
    before = sorted(map(repr, load.landed().collect()))
    record = F.when(F.col("line_no") == 100, F.raise_error(F.lit("unreadable line"))).otherwise(F.col("record"))
    with pytest.raises(Exception, match="unreadable line"):
        load.load_export("fixed_width_orders", lines.withColumn("record", record))
    warehouse.refresh("batched_orders")
    assert sorted(map(repr, load.landed().collect())) == before


def test_rep_dedup_keeps_smallest_lineage_and_splits_ssn_formats(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rep = {"sales_rep_id": "r1", "sales_rep_first_name": "Ann", "sales_rep_zip": "01234"}
    landed = _landed(
        spark,
        [
            {**rep, "sales_rep_ssn": "123456789", "ingest_file_name": "b/2018.csv", "ingested_at": t2},
            {**rep, "sales_rep_ssn": "123456789", "ingest_file_name": "a/2017.txt", "ingested_at": t1},
            {**rep, "sales_rep_ssn": "123-45-6789", "ingest_file_name": "a/2017.txt", "ingested_at": t1},
        ],
    )
    reps = {r["_error_ssn_format"]: r for r in extract_sales_reps(landed).collect()}
    assert len(reps) == 2
    assert reps[False]["ingest_file_name"] == "a/2017.txt" and reps[False]["sales_rep_zip"] == 1234
    assert reps[True]["sales_rep_ssn"] == 123456789


def test_identical_lines_are_both_kept(spark):
    import datetime as dt

    line = {"order_id": "o1", "product_id": "p1", "product_quantity": "2", "product_sold_price": "1.50",
            "ingest_file_name": "a/2017.txt", "ingested_at": dt.datetime(2020, 1, 1)}
    landed = _landed(spark, [line, line])
    assert extract_line_items(landed).count() == 2
    assert dedup_ignoring(landed).count() == 1


def test_questions_over_stored_tables_match_the_inputs(spark, tiny, warehouse):
    from salesyard.plans import questions as Q
    from salesyard.plans.pipeline import stored_star

    BatchLoad(spark, warehouse).run(jobs.all_export_lines(spark, tiny), jobs.catalog_elements(spark, tiny))
    stored = stored_star(warehouse)
    direct = jobs.star(spark, tiny)
    batch_only = Q.Star(
        orders=extract_orders_only(spark, tiny),
        line_items=extract_line_items(jobs.landed_rows(spark, tiny)),
        sales_reps=direct.sales_reps,
        products=direct.products,
    )
    got = sorted(map(tuple, Q.profit_by_rep(stored).collect()), key=repr)
    want = sorted(map(tuple, Q.profit_by_rep(batch_only).collect()), key=repr)
    assert got == want


def extract_orders_only(spark, tiny):
    from salesyard.operators.extract import extract_orders

    return extract_orders(jobs.landed_rows(spark, tiny))
