"""Sessions of users in a table of events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = timedelta(hours=24)
# A user's events are first combined per slot of a 24th of the gap. No slot can hold two
# sessions, and a user with very many events is spread over many tasks.
_SLOTS = 24


def customer_sessions(events: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Each user's events, cut where ``gap`` or more passes between one and the next.

    ``converted`` tells whether a click lies after a view and before a purchase of the same
    session: that is so if one lies between the first view and the last purchase. Events
    without user or time are left out.
    """
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("ts"))
    slot = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(gap // timedelta(microseconds=1) // _SLOTS))
    slots = Window.partitionBy("user_id", "slot")
    clicked_between = at("click").between(F.min(at("view")).over(slots), F.max(at("purchase")).over(slots))
    not_at_once = (F.col("ts") != F.min(at("view")).over(slots)) & (F.col("ts") != F.max(at("purchase")).over(slots))
    parts = (
        events.select("user_id", "ts", "event_type", slot.alias("slot"))
        .dropna(subset=["user_id", "ts"])
        .withColumn("between", clicked_between & not_at_once)
        .groupBy("user_id", "slot")
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count(F.lit(1)).alias("events"),
            F.min(at("view")).alias("view"),
            F.max(at("purchase")).alias("purchase"),
            F.min(at("click")).alias("first_click"),
            F.max(at("click")).alias("last_click"),
            F.coalesce(F.bool_or("between"), F.lit(False)).alias("between"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = F.when(before.isNull() | (F.col("first") - before >= F.lit(gap)), F.col("first"))
    parts = parts.withColumn("start", F.last(starts, ignorenulls=True).over(in_order))

    session = Window.partitionBy("user_id", "start")
    view, purchase = F.min("view").over(session), F.max("purchase").over(session)
    both_here = (F.col("view") == view) & (F.col("purchase") == purchase)
    clicked = F.when(both_here, F.col("between")).otherwise((F.col("last_click") > view) & (F.col("first_click") < purchase))
    return (
        parts.withColumn("clicked", clicked & (view < purchase))
        .groupBy("user_id", F.col("start").alias("session_start"))
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.coalesce(F.bool_or("clicked"), F.lit(False)).alias("converted"),
        )
    )
