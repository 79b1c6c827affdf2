"""Tables that operators write and read again, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesyard.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the session's shared checkpoint folder that nothing uses yet."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(data: DataFrame, name: str) -> DataFrame:
    """The rows after one trip through Parquet: later steps read them instead of
    computing them again, also when an executor is lost."""
    folder = new_folder(data.sparkSession, name)
    data.write.parquet(folder)
    return data.sparkSession.read.schema(data.schema).parquet(folder)


def with_columns(schema: StructType, added: str) -> StructType:
    """A schema with further columns, given as DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def remainder(column: Column, by: int) -> Column:
    """crc32 of a value's text modulo `by`; NULL counts as the empty text."""
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % by
