"""Fold the loads that streams appended, so that their number stays bounded.

Every micro-batch is stored as a load of its own (see ``salesyard.streaming.sinks``). Once a
month is closed, its loads are folded into one per table:

1. The rows are written again under one new load, which readers don't see yet.
2. One row in ``folded_loads`` names the new load and those it replaces. From then on,
   ``Warehouse.table`` reads the new load and leaves out the others.
3. The replaced loads are taken out of the table.

A stop before step 2 changes nothing for readers, and a stop after it leaves only work that
the next run makes up for. A micro-batch whose commit the stream's checkpoint doesn't hold
may be written again after a restart, so it is never folded. Run one compaction at a time;
streams may go on meanwhile. Files of replaced loads stay in storage until its own clean-up
removes them, so don't let a partition repair add them to the table again.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.sources.tables import BATCH_LOAD, FOLDED, FOLDED_SCHEMA, LOAD_ID, Warehouse
from salesyard.streaming.feed_streams import checkpoint_dir

TABLES = ("orders", "line_items")


def last_commit(spark: SparkSession, checkpoint: str) -> tuple[str, int]:
    """Id and last committed micro-batch of the query that keeps this checkpoint; -1 for none."""
    try:
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]
        commits = spark.read.text(f"{checkpoint}/commits").select(F.col("_metadata.file_name").try_cast("int").alias("number"))
        last = commits.agg(F.max("number").alias("last")).first()["last"]
    except AnalysisException:
        return "", -1
    return query, -1 if last is None else last


def streamed_months(wh: Warehouse, table: str) -> DataFrame:
    """(arrived_yyyy_mm, load_id, row_count) of the streamed loads; NULL for undated files."""
    streamed = wh.table(table, keep_load_id=True).filter(F.col(LOAD_ID) != BATCH_LOAD)
    month = F.nullif(F.substring_index(LOAD_ID, ".", 1), F.lit("undated"))
    return streamed.groupBy(month.alias("arrived_yyyy_mm"), LOAD_ID).agg(F.count(F.lit(1)).alias("row_count"))


def fold(wh: Warehouse, table: str, open_month: str) -> None:
    """Fold the committed loads of each month before ``open_month`` into one."""
    drop_replaced(wh, table)
    query, last = last_commit(wh.spark, checkpoint_dir(wh, table))

    def committed(load: str) -> bool:
        tag, _, number = load.partition(".")[2].rpartition("-")
        return tag == "folded" or tag == query and int(number) <= last

    closed = streamed_months(wh, table).filter(F.col("arrived_yyyy_mm") < open_month).select("arrived_yyyy_mm", LOAD_ID).collect()
    closed = [(month, load) for month, load in closed if committed(load)]
    loads = Counter(month for month, _ in closed)
    replaced = [load for month, load in closed if loads[month] > 1]
    if not replaced:
        return
    folded = f"folded-{uuid.uuid4().hex}"
    rows = wh.table(table, keep_load_id=True).filter(F.col(LOAD_ID).isin(replaced))
    rows = rows.withColumn(LOAD_ID, F.concat(F.substring_index(LOAD_ID, ".", 1), F.lit(f".{folded}")))
    wh.append(rows.hint("rebalance", *[c for c in ("submitted_yyyy_mm", LOAD_ID) if c in rows.columns]), table)
    record(wh, table, folded, replaced)
    drop_replaced(wh, table)


def record(wh: Warehouse, table: str, folded: str, replaced: list[str]) -> None:
    """Make a folded load count in place of others. One row in one file: all or nothing."""
    number = wh.spark.table(wh.name(FOLDED)).count()
    wh.append(wh.spark.createDataFrame([(number, table, folded, replaced)], FOLDED_SCHEMA).coalesce(1), FOLDED)
    wh.refresh(FOLDED)


def drop_replaced(wh: Warehouse, table: str) -> None:
    """Take out loads that no reader sees: replaced ones and remains of stopped runs."""
    wh.refresh(table)
    stored = wh.spark.table(wh.name(table)).select(LOAD_ID).distinct()
    hidden = [x[LOAD_ID] for x in stored.exceptAll(wh.table(table, keep_load_id=True).select(LOAD_ID).distinct()).collect()]
    if hidden:
        wh.drop_loads(table, hidden)
        wh.refresh(table)


def compact(wh: Warehouse, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Fold the closed months of the streamed tables; what each month holds afterwards.

    A month is closed once the first table has a streamed row of a later one. Columns:
    table_name, arrived_yyyy_mm, row_count, folded (whether the month is closed).
    """
    if not wh.exists(FOLDED):
        wh.save(wh.spark.createDataFrame([], FOLDED_SCHEMA), FOLDED)
    open_month = streamed_months(wh, tables[0]).agg(F.max("arrived_yyyy_mm")).first()[0]
    if open_month:
        for table in tables:
            fold(wh, table, open_month)
    is_closed = F.coalesce(F.col("arrived_yyyy_mm") < F.lit(open_month), F.lit(False))
    parts = [
        streamed_months(wh, t).groupBy("arrived_yyyy_mm").agg(F.sum("row_count").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "arrived_yyyy_mm", "row_count", is_closed.alias("folded"))
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)
