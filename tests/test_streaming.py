"""Feed streams: history survives, restarts and replays add nothing, new files are picked up,
and streamed rows equal the feed converted in batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_rows
from salesyard.operators.feed_rows import feed_line_items, feed_orders
from salesyard.plans import jobs, reference_sql
from salesyard.plans.pipeline import PARTITIONING, BatchLoad
from salesyard.schemas import LINE_ITEMS, ORDERS
from salesyard.sources.feed import read_feed
from salesyard.sources.tables import BATCH_LOAD, LOAD_ID
from salesyard.streaming import feed_streams as S
from salesyard.streaming import jobs as stream_jobs
from salesyard.streaming.queries import feed_path

def _doc(order, state="NC", products=None, submitted="2020-02-01T10:00:00Z", rep="r1"):
    """A made-up order document for the test."""
    items = products if products is not None else [("p1", 1, "10.00")]
    body = ", ".join(f'{{"productId": "{p}", "quantity": {q}, "soldPrice": {s}}}' for p, q, s in items)
    return (
        f'{{"orderId": "{order}", "customerID": "c-{order}", "salesRepId": "{rep}", "submittedAt": "{submitted}", '
        f'"shippingAddress": {{"state": "{state}", "zip": "01234"}}, "products": [{body}]}}'
    )


def write_feed_files(spark, folder, docs, start=0):
    """One Parquet file per delivered document, as the feed's landing process writes them."""
    rows = [
        (f"stream/2020-02-0{(start + i) % 9 + 1}/order-{start + i:04d}.json", dt.datetime(2020, 2, 1, 0, 0, 0) + dt.timedelta(minutes=start + i), d)
        for i, d in enumerate(docs)
    ]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, payload string")
    df.coalesce(1).sortWithinPartitions("arrived_at").write.mode("append").option("maxRecordsPerFile", 1).parquet(folder)
    return rows


@pytest.fixture()
def feed_folder(scratch):
    return os.path.join(scratch, "feed")


def test_orders_stream_keeps_history_and_is_restart_safe(spark, tiny, warehouse, feed_folder):
    load = BatchLoad(spark, warehouse)
    load.ingest(jobs.all_export_lines(spark, tiny))
    load.extract()
    history = warehouse.table("orders").count()
    write_feed_files(spark, feed_folder, [_doc("o1"), _doc("o2", state="CA"), '{"orderId": "cut'])
    S.run_to_end(S.start_orders_stream(spark, warehouse, feed_folder, files_per_trigger=1))
    warehouse.refresh("orders")
    tagged = warehouse.table("orders", keep_load_id=True)
    assert tagged.filter(F.col(LOAD_ID) == BATCH_LOAD).count() == history
    assert tagged.filter(F.col(LOAD_ID) != BATCH_LOAD).count() == 2
    assert warehouse.table(S.QUARANTINE).count() == 1
    audit = S.audit_triggers(warehouse).collect()
    assert len(audit) == 2 and all(r["files"] == 1 and r["order_rows"] == 1 for r in audit)

    # Restart over the same checkpoint: nothing new is appended.
    S.run_to_end(S.start_orders_stream(spark, warehouse, feed_folder, files_per_trigger=1))
    warehouse.refresh("orders")
    assert warehouse.table("orders").count() == history + 2

    # A new file is picked up by the restarted query.
    write_feed_files(spark, feed_folder, [_doc("o3", submitted="2019-06-01T00:00:00Z")], start=10)
    S.run_to_end(S.start_orders_stream(spark, warehouse, feed_folder, files_per_trigger=1))
    warehouse.refresh("orders")
    assert warehouse.table("orders").count() == history + 3
    late = warehouse.table("orders").filter(F.col("order_id") == "o3").first()
    assert late["submitted_yyyy_mm"] == "2019-06"


def _stages(spark, query):
    """The number of tasks of every stage of a query's jobs, by job."""
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup(str(query.runId))]
    return [[status.getStageInfo(stage).numTasks for stage in job.stageIds] for job in jobs]


@pytest.mark.parametrize("start", ["start_orders_stream", "start_line_items_stream"])
def test_a_file_takes_one_job(spark, tiny, warehouse, scratch, start):
    jobs.build_star_schema(spark, tiny, warehouse.database, warehouse.location)
    folder = f"{scratch}/feed"
    write_feed_files(spark, folder, [_doc(f"o{i}") for i in range(3)])
    query = getattr(S, start)(spark, warehouse, folder, files_per_trigger=1)
    S.run_to_end(query)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3
    # One more may look up files when the query starts.
    assert len(_stages(spark, query)) <= 4


@pytest.mark.parametrize("start, table", [("start_orders_stream", "orders"), ("start_line_items_stream", "line_items")])
def test_conversion_is_compiled_once_and_logs_need_no_system_commands(spark, warehouse, feed_folder, capsys, start, table):
    rows = spark.createDataFrame([], ORDERS if table == "orders" else LINE_ITEMS).withColumn(LOAD_ID, F.lit(""))
    warehouse.save(rows, table, PARTITIONING[table])
    write_feed_files(spark, feed_folder, [_doc("o1")])
    used = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(S, "start", lambda source, *args, start=S.start, **kwargs: (used.append(source.sparkSession), start(source, *args, **kwargs))[1])
        query = getattr(S, start)(spark, warehouse, feed_folder)
    S.run_to_end(query)
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    # A time in the plan would make the plan of every micro-batch another one.
    assert "ingest_file_name" in plan and "ingested_at" not in plan
    assert used[0].conf.get(S._FILE_MANAGER) == S._LOCAL_FILE_MANAGER and spark.conf.get(S._FILE_MANAGER, None) is None
    warehouse.refresh(table)
    assert warehouse.table(table).filter("ingested_at > current_timestamp() - interval 1 hour").count() == 1


def test_many_small_files_are_listed_in_few_tasks_and_stored_in_few_files(spark, scratch, warehouse):
    for i in range(60):
        _write_json(f"{scratch}/in", f"{i}.json", _doc(f"o{i}"))
    queries = []
    run_to_end = S.run_to_end
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(S, "run_to_end", lambda query: (queries.append(query), run_to_end(query)))
        totals = stream_jobs.stream_order_folder(spark, f"{scratch}/in", 1000, warehouse.database, warehouse.location)
    assert totals.filter("order_rows = 1 and line_rows = 1 and amount = 10").count() == 60
    assert max(tasks for query in queries for job in _stages(spark, query) for tasks in job) < 60
    for table in ("orders", "line_items"):
        assert len(warehouse.table(table).inputFiles()) == 1


def test_streamed_line_items_equal_batch_conversion(spark, tiny, warehouse, scratch):
    folder = os.path.join(scratch, "tinyfeed")
    feed = spark.read.parquet(f"{tiny}/order_feed.parquet")
    feed.coalesce(1).sortWithinPartitions("arrived_at").write.option("maxRecordsPerFile", 1).parquet(folder)
    load = BatchLoad(spark, warehouse)
    load.ingest(jobs.all_export_lines(spark, tiny))
    load.extract()
    S.run_to_end(S.start_line_items_stream(spark, warehouse, folder, files_per_trigger=5))
    S.run_to_end(S.start_orders_stream(spark, warehouse, folder, files_per_trigger=7))
    warehouse.refresh("line_items")
    warehouse.refresh("orders")
    cols = ["order_id", "product_id", "product_quantity", "product_sold_price", "ingest_file_name"]
    streamed = warehouse.table("line_items", keep_load_id=True).filter(F.col(LOAD_ID) != BATCH_LOAD).select(*cols)
    assert differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in feed_line_items(feed).select(*cols).collect()]) == []
    ocols = ["order_id", "customer_id", "shipping_address_state", "shipping_address_zip", "submitted_at", "submitted_yyyy_mm"]
    sorders = warehouse.table("orders", keep_load_id=True).filter(F.col(LOAD_ID) != BATCH_LOAD).select(*ocols)
    assert differences([tuple(r) for r in sorders.collect()], [tuple(r) for r in feed_orders(feed).select(*ocols).collect()]) == []


def test_upsert_latest_arrival_wins_whatever_the_batching(spark, warehouse, feed_folder):
    write_feed_files(spark, feed_folder, [_doc("o1", state="CA"), _doc("o2"), _doc("o1", state="TX"), _doc("o1", state="WA")])
    S.run_to_end(S.start_upsert_stream(spark, warehouse, feed_folder, table="one", files_per_trigger=1))
    S.run_to_end(S.start_upsert_stream(spark, warehouse, feed_folder, table="all", files_per_trigger=100))
    for t in ("one", "all"):
        rows = {r["order_id"]: r for r in S.latest_orders(warehouse, t).rows().collect()}
        assert rows["o1"]["shipping_address_state"] == "WA" and rows["o1"]["versions"] == 3
        assert rows["o2"]["versions"] == 1


@pytest.fixture()
def in_stream(spark):
    """Run sinks as a streaming query would."""
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "q1")
    yield
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)


def test_files_much_older_than_the_newest_are_read_after_a_restart(spark, warehouse, feed_folder):
    write_feed_files(spark, feed_folder, [_doc("new")])
    S.run_to_end(S.start_dedupe_stream(spark, warehouse, feed_folder))
    before = set(os.listdir(feed_folder))
    write_feed_files(spark, feed_folder, [_doc("old")], start=5)
    for name in set(os.listdir(feed_folder)) - before:
        long_ago = os.path.getmtime(os.path.join(feed_folder, name)) - 50 * 86_400
        os.utime(os.path.join(feed_folder, name), (long_ago, long_ago))
    S.run_to_end(S.start_dedupe_stream(spark, warehouse, feed_folder))
    assert {r["order_id"] for r in S.first_deliveries(warehouse).rows().collect()} == {"new", "old"}


def test_an_earlier_arrival_that_is_picked_up_later_wins(spark, warehouse, feed_folder):
    write_feed_files(spark, feed_folder, [_doc("o1")], start=9)
    S.run_to_end(S.start_dedupe_stream(spark, warehouse, feed_folder))
    earlier = write_feed_files(spark, feed_folder, [_doc("o1")], start=3)
    S.run_to_end(S.start_dedupe_stream(spark, warehouse, feed_folder))
    assert [r["file_name"] for r in S.first_deliveries(warehouse).rows().collect()] == [earlier[0][0]]


def test_dedupe_keeps_first_delivery(spark, warehouse, feed_folder):
    rows = write_feed_files(spark, feed_folder, [_doc("o1", state="CA"), _doc("o2"), _doc("o1", state="TX")])
    S.run_to_end(S.start_dedupe_stream(spark, warehouse, feed_folder, files_per_trigger=1))
    got = {r["order_id"]: r["file_name"] for r in S.first_deliveries(warehouse).rows().collect()}
    assert got == {"o1": rows[0][0], "o2": rows[1][0]}


def test_running_aggregates_match_batch(spark, tiny, scratch):
    folder = os.path.join(scratch, "tinyfeed")
    spark.read.parquet(f"{tiny}/order_feed.parquet").write.option("maxRecordsPerFile", 3).parquet(folder)
    from salesyard.streaming import jobs as stream_jobs

    for name, fn in (
        ("streaming_orders_by_state", stream_jobs.streaming_orders_by_state),
        ("streaming_monthly_sales", stream_jobs.streaming_monthly_sales),
        ("quarantine_bad_feed_files", stream_jobs.quarantine_bad_feed_files),
        ("upsert_streamed_orders", stream_jobs.upsert_streamed_orders),
        ("dedupe_redelivered_orders", stream_jobs.dedupe_redelivered_orders),
    ):
        got = fn(spark, folder, files_per_trigger=4)
        cols, want = duckdb_rows(tiny, reference_sql.BY_QUERY[name])
        assert got.columns == cols, name
        assert differences([tuple(r) for r in got.collect()], want) == [], name


def test_full_load_rerun_over_same_checkpoints_adds_nothing(spark, tiny, warehouse, scratch):
    from salesyard.streaming import jobs as stream_jobs

    folder = os.path.join(scratch, "tinyfeed")
    spark.read.parquet(f"{tiny}/order_feed.parquet").write.option("maxRecordsPerFile", 5).parquet(folder)
    wh = stream_jobs.full_load(spark, tiny, folder, files_per_trigger=3, warehouse=warehouse)
    first = {r["table_name"]: r["row_count"] for r in wh.row_counts(["orders", "line_items", "batched_orders"]).collect()}
    stream_jobs.full_load(spark, tiny, folder, files_per_trigger=3, warehouse=warehouse)
    warehouse.refresh("orders")
    warehouse.refresh("line_items")
    again = {r["table_name"]: r["row_count"] for r in wh.row_counts(["orders", "line_items", "batched_orders"]).collect()}
    assert again == first


def _write_json(folder, name, content):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(content)


def test_folder_of_json_files(spark, scratch):
    folder, place = f"{scratch}/raw +x", ("json_folder_test", f"{scratch}/wh")
    files = {"a/o 1+.json": _doc("o1").replace(", ", ",\n"), "a/cut.json": '{"orderId": "cut', "b/ö.json": _doc("o2", products=[]), "empty.json": "", "c.json": _doc("o1", products=[("p", 2, "1.50"), ("q", "null", "3")])}
    for name, content in files.items():
        _write_json(folder, name, content)
    expected = {"a/o 1+.json": (1, 1, 10), "a/cut.json": (0, 0, None), "b/ö.json": (1, 0, None), "c.json": (1, 2, 3)}
    run = lambda: {r[0]: tuple(r[1:]) for r in stream_jobs.stream_order_folder(spark, folder, 2, *place).collect()}
    assert run() == expected and run() == expected
    _write_json(folder, "later/d.json", _doc("o3"))
    assert run() == expected | {"later/d.json": (1, 1, 10)}
    stored = spark.table("json_folder_test.orders")
    assert {r["ingest_file_name"] for r in stored.collect()} == {"a/o 1+.json", "b/ö.json", "c.json", "later/d.json"}


def test_stored_tables_answer_the_questions(spark, tiny, warehouse):
    loaded = stream_jobs.full_load(spark, tiny, feed_path(tiny), 1000, warehouse=warehouse)
    answers = {r["answer"]: r for r in jobs.answer_from_database(spark, loaded.database).collect()}
    assert answers["orders_by_state"]["counted"] == loaded.table("orders").count()
    for name, row in answers.items():
        got = [tuple(r) for r in spark.table(name).collect()]
        assert len(got) == row["row_count"]
        assert differences(got, duckdb_rows(tiny, reference_sql.BY_QUERY[name])[1]) == []
    assert answers["profit_by_rep"]["counted"] == answers["sold_price_stats_by_group"]["counted"] > 0
