"""Folding streamed loads: no stop at any step loses or doubles a row. All orders are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesyard.schemas import LINE_ITEMS, ORDERS
from salesyard.sources.tables import BATCH_LOAD, LOAD_ID
from salesyard.streaming import compaction
from salesyard.streaming import feed_streams as S


def _deliver(spark, folder, days):
    rows = [
        (f"{day}-{i}", dt.datetime.fromisoformat(day), f'{{"orderId": "{day}-{i}", "submittedAt": {when}, "products": [{{"productId": "p", "quantity": 1}}, {{}}]}}')
        for day in days
        for i, when in enumerate(['"2019-12-01"', "null", '"2020-04-01"'])
    ]
    feed = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, payload string")
    feed.coalesce(1).write.mode("append").option("maxRecordsPerFile", 2).parquet(folder)


@pytest.fixture()
def loaded(spark, warehouse, scratch):
    """Tables with two batch rows each, and streams that have taken up two months of files."""
    for table, schema, partitions in (("orders", ORDERS, ("submitted_yyyy_mm", LOAD_ID)), ("line_items", LINE_ITEMS, (LOAD_ID,))):
        batch = spark.range(2).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], F.lit(BATCH_LOAD).alias(LOAD_ID))
        warehouse.save(batch, table, partitions)
    _deliver(spark, f"{scratch}/feed", ["2020-01-05", "2020-01-31", "2020-02-01"])
    _stream(spark, warehouse, scratch)
    return warehouse


def _stream(spark, warehouse, scratch):
    for start in (S.start_orders_stream, S.start_line_items_stream):
        S.run_to_end(start(spark, warehouse, f"{scratch}/feed", files_per_trigger=2))
    warehouse.refresh("orders")
    warehouse.refresh("line_items")


def _content(warehouse):
    return {t: sorted(map(repr, warehouse.table(t).collect())) for t in compaction.TABLES}


def _loads(warehouse, table="orders"):
    loads = warehouse.spark.table(warehouse.name(table)).select(LOAD_ID).distinct().collect()
    return sorted(x[LOAD_ID].partition(".")[0] for x in loads)


def test_no_stop_changes_what_is_read(spark, loaded, scratch, monkeypatch):
    before, loads = _content(loaded), _loads(loaded)
    assert len(loads) > 3

    # Micro-batches that may be written again are not folded.
    query, last = compaction.last_commit(spark, S.checkpoint_dir(loaded, "orders"))
    assert query and last >= 2
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "last_commit", lambda spark, checkpoint: (query, 0))
        compaction.compact(loaded)
    assert _loads(loaded) == loads

    def stop(*args):
        raise InterruptedError

    for owner, step in ((type(loaded), "append"), (compaction, "record"), (type(loaded), "drop_loads")):
        with monkeypatch.context() as patched:
            patched.setattr(owner, step, stop)
            with pytest.raises(InterruptedError):
                compaction.compact(loaded)
        assert _content(loaded) == before

    found = sorted(map(tuple, compaction.compact(loaded).collect()))
    assert found == [("line_items", "2020-01", 12, True), ("line_items", "2020-02", 6, False), ("orders", "2020-01", 6, True), ("orders", "2020-02", 3, False)]
    folded = _loads(loaded)
    assert folded.count("2020-01") == 1 and _loads(loaded, "line_items").count("2020-01") == 1
    assert _content(loaded) == before
    assert sorted(map(tuple, compaction.compact(loaded).collect())) == found and _loads(loaded) == folded

    # Restarted streams add only what is new; a late file of a closed month joins it next time.
    _deliver(spark, f"{scratch}/feed", ["2020-01-20", "2020-03-01"])
    _stream(spark, loaded, scratch)
    grown = _content(loaded)
    assert len(grown["orders"]) == len(before["orders"]) + 6 and len(grown["line_items"]) == len(before["line_items"]) + 12
    compaction.compact(loaded)
    assert _content(loaded) == grown and [_loads(loaded).count(m) for m in ("2020-01", "2020-02")] == [1, 1]
