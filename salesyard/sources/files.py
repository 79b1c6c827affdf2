"""Delivered files of a folder, as lines of text with the name of their file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def below(pattern: str) -> dict[str, str]:
    """Reader options for all files below a folder whose own name matches a pattern."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def relative_name(path: Column, folder: str) -> Column:
    """A file's name relative to the folder, from the encoded path that Spark gives."""
    start = re.sub(r"^[A-Za-z0-9]+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, F.instr(decoded, start) + len(start), F.length(decoded))


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name) of every file below a folder that has any bytes; no content is read."""
    files = spark.read.format("binaryFile").options(**below("*")).load(folder)
    return files.select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"))


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Every line of the matching files: (line_id, file_name, record, in_first_block).

    ``line_id`` rises within each block of a file. Lines end with a line feed.
    """
    lines = spark.read.options(lineSep="\n", **below(pattern)).text(folder)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("value").alias("record"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
    )


def without_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file. Needs stored lines, whose ids no longer change."""
    first = lines.filter("in_first_block").groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    return lines.join(first, ["file_name", "line_id"], "left_anti")
