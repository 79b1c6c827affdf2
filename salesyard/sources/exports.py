"""Readers of the yearly order exports.

An export arrives as lines of text: one row per physical line with its landing id
(``line_id``), the file it came from (``file_name``), its 1-based ``line_no`` and the
line itself (``record``). These readers cut or split the records into the 19 raw
string fields without cleaning them; ``salesyard.operators.landing`` cleans.

All three are single projections over the line scan, so they pipeline inside one
whole-stage-codegen stage with no shuffle, and scale with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.schemas import FIXED_WIDTH_LAYOUT, ORDER_FIELDS

# A separator and the field after it: double-quoted (inner quotes doubled) or anything up
# to the next comma. Records are prefixed with a comma, so every match consumes one
# separator and an empty field can never be an empty match.
_COMMA_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan an export's line table (line_id, file_name, line_no, record)."""
    return spark.read.parquet(path).select("line_id", "file_name", "line_no", "record")


def data_lines(lines: DataFrame, header: bool) -> DataFrame:
    """Drop line 1 of every file when the files carry a header."""
    return lines.filter(F.col("line_no") != 1) if header else lines


def cut_fixed_width(lines: DataFrame, layout=FIXED_WIDTH_LAYOUT, keep=("line_id",)) -> DataFrame:
    """Cut each record by 1-based (start, width) in characters; nothing is trimmed.

    A field starting past the end of a short record is the empty string, and one
    crossing the end is cut there.
    """
    record = F.col("record")
    fields = [F.substring(record, start, width).alias(name) for name, start, width in layout]
    return lines.select(*keep, *fields)


def _positional(parts: Column, names=ORDER_FIELDS) -> list[Column]:
    # get() is NULL past the end of the array: missing trailing fields are NULL
    # and fields past the last name are ignored.
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def split_tab_delimited(lines: DataFrame, keep=("line_id",), null_text: str = "null") -> DataFrame:
    """Split records on every tab (no quoting); a field that is exactly ``null`` is NULL.

    The split array is its own column, so the record is split once per row; Spark
    does not inline a non-trivial expression into each of the 19 fields.
    """
    split = lines.select(*keep, F.split(F.col("record"), "\t", -1).alias("_parts"))
    cols = [F.when(c != null_text, c).alias(name) for c, name in zip(_positional(F.col("_parts")), ORDER_FIELDS)]
    return split.select(*keep, *cols)


def unquote(c: Column) -> Column:
    """Remove the outer double quotes of a quoted field and undouble its inner quotes."""
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def split_comma_delimited(lines: DataFrame, keep=("line_id",), null_text: str = "null") -> DataFrame:
    """Split records on commas outside double quotes; fields map by position.

    A quoted field loses its outer quotes and each doubled inner quote becomes one.
    A field that is exactly ``null`` is NULL; everything else is kept verbatim.
    """
    record = F.col("record")
    # Only records holding a double quote need the quote-aware pattern; the rest split
    # on every comma, which is far cheaper. The optimizer may copy this expression into
    # filters it pushes below the projection, so it is kept cheap.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_COMMA_FIELD), 1)
    parts = F.when(record.contains('"'), quoted).otherwise(F.split(record, ",", -1))
    split = lines.select(*keep, parts.alias("_parts"))
    cols = []
    for raw, name in zip(_positional(F.col("_parts")), ORDER_FIELDS):
        cols.append(F.when(raw != null_text, unquote(raw)).alias(name))
    return split.select(*keep, *cols)
