"""Landing: the three yearly exports as one cleaned string table with lineage.

Every field is stripped of spaces at both ends and becomes NULL when empty or the
text ``null`` (upper-case ``NULL`` is kept as text). Each row records the file it
came from (``ingest_file_name``) and when it was loaded (``ingested_at``). Repeated
lines stay repeated rows. Landing is a projection per format and a union: it never
shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions import clean_text
from salesyard.functions.once import project_once
from salesyard.schemas import FIXED_WIDTH_RECORD_LENGTH, ORDER_FIELDS
from salesyard.sources.exports import (
    cut_fixed_width,
    data_lines,
    split_comma_delimited,
    split_tab_delimited,
)


@dataclass(frozen=True)
class ExportFormat:
    """How one yearly export is delivered: its line table, reader and header."""

    table: str
    reader: Callable[..., DataFrame]
    header: bool


# The three yearly exports, in load order.
EXPORTS = (
    ExportFormat("fixed_width_orders", cut_fixed_width, header=False),
    ExportFormat("tab_orders", split_tab_delimited, header=True),
    ExportFormat("comma_orders", split_comma_delimited, header=True),
)
EXPORTS_BY_TABLE = {e.table: e for e in EXPORTS}


def raw_fields(lines: DataFrame, fmt: ExportFormat, keep=("line_id",)) -> DataFrame:
    """The 19 raw fields of every data line of one export, uncleaned."""
    return fmt.reader(data_lines(lines, fmt.header), keep=keep)


def clean_fields(df: DataFrame) -> list[Column]:
    return [clean_text(F.col(c)).alias(c) for c in ORDER_FIELDS]


def land(lines: DataFrame, fmt: ExportFormat, loaded_at: Column | None = None) -> DataFrame:
    """Clean one export's data lines into landing rows with lineage.

    ``loaded_at`` defaults to the time of the load (one value per query).
    """
    raw = raw_fields(lines, fmt, keep=("file_name",))
    when = loaded_at if loaded_at is not None else F.current_timestamp()
    cleaned = project_once(raw, [F.col("file_name").alias("ingest_file_name")], clean_fields(raw))
    return cleaned.select(*ORDER_FIELDS, "ingest_file_name", when.cast("timestamp").alias("ingested_at"))


def land_all(lines_by_table: dict[str, DataFrame], loaded_at: Column | None = None) -> DataFrame:
    """Bag union of the landed rows of every export given, in load order."""
    parts = [land(lines_by_table[e.table], e, loaded_at) for e in EXPORTS if e.table in lines_by_table]
    return reduce(lambda a, b: a.unionByName(b), parts)


def is_short_line(record: Column) -> Column:
    """True for a fixed-width record shorter than the full layout."""
    return F.length(record) < FIXED_WIDTH_RECORD_LENGTH
