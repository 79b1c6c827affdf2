"""Managed tables in a named database, with a schema gate on every append.

Parquet tables do not enforce their schema on append (a path append accepts
unrelated columns, a table append silently casts), so every write into an
existing table goes through ``check_schema``: names and types must match exactly,
column order and nullability are ignored, and columns are reordered to the
table's order because ``insertInto`` binds by position.

Partitioned tables are created with the table option
``partitionOverwriteMode=dynamic``. An ``insertInto(overwrite=True)`` then replaces
only the partitions present in the written rows, which gives file-by-file
reloads of the landing table and replay-safe micro-batch appends, without
changing the caller's session configuration. Spark stages the new files and
swaps partitions at job commit, so a load that fails before committing leaves the
table as it was.

Tables partitioned by load are registered over their own folder: dropping a partition takes
it out of the table and leaves its files. Where loads were folded into one (see
``salesyard.streaming.compaction``), ``table`` reads either the folded load or the ones it
replaces, never both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition column that tags each row with the load that wrote it.
LOAD_ID = "load_id"
# load_id of rows written by the batch load.
BATCH_LOAD = "batch"
# Which loads were folded: one row for each time loads of a table were.
FOLDED = "folded_loads"
FOLDED_SCHEMA = "number int, table_name string, folded string, replaced array<string>"


class SchemaMismatchError(ValueError):
    """Raised when rows do not have the target table's column names and types."""


def schema_differences(actual: T.StructType, expected: T.StructType, strict: bool = False) -> list[str]:
    """Human-readable differences in names and types; if ``strict``, also in the columns'
    order and nullability."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    problems = [f"missing column {n}" for n in want if n not in have]
    problems += [f"unexpected column {n}" for n in have if n not in want]
    problems += [
        f"column {n} is {have[n].simpleString()}, expected {want[n].simpleString()}"
        for n in want
        if n in have and have[n] != want[n]
    ]
    if strict:
        if [n for n in have if n in want] != [n for n in want if n in have]:
            problems.append(f"columns are in the order {', '.join(have)}, expected {', '.join(want)}")
        nullable = {f.name: f.nullable for f in actual.fields}
        problems += [
            f"column {f.name} is {'nullable' if nullable[f.name] else 'not nullable'}, expected the opposite"
            for f in expected.fields
            if f.name in have and nullable[f.name] != f.nullable
        ]
    return problems


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Return ``df`` with columns in the expected order, or raise SchemaMismatchError."""
    problems = schema_differences(df.schema, expected)
    if problems:
        raise SchemaMismatchError("; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


class Warehouse:
    """A database of managed Parquet tables stored under one location.

    Without a location the database must exist already.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._schemas: dict[str, T.StructType] = {}
        if location is None:
            location = spark.catalog.getDatabase(database).locationUri
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        self.location = location

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{table}`")

    def save(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Create or replace a managed table with exactly these rows."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
        if LOAD_ID in partition_by:
            writer = writer.option("path", f"{self.location}/{table}")
        writer.saveAsTable(self.name(table))
        self._schemas.pop(table, None)

    def stored_schema(self, table: str) -> T.StructType:
        """The table's schema, looked up once; ``save`` is the only way it changes."""
        if table not in self._schemas:
            self._schemas[table] = self.spark.table(self.name(table)).schema
        return self._schemas[table]

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows after checking their names and types against the table."""
        rows = check_schema(df, self.stored_schema(table))
        rows.write.insertInto(self.name(table), overwrite=False)

    def replace_partitions(self, df: DataFrame, table: str) -> None:
        """Replace the partitions these rows fall in, keeping every other partition.

        Writing the same rows twice leaves the table as after the first write.
        """
        rows = check_schema(df, self.stored_schema(table))
        rows.write.insertInto(self.name(table), overwrite=True)

    def table(self, table: str, keep_load_id: bool = False) -> DataFrame:
        """Scan a table by name; the load tag is dropped unless asked for."""
        df = self.spark.table(self.name(table))
        if LOAD_ID not in df.columns:
            return df
        if self.exists(FOLDED):
            df = df.filter(self._is_current(table))
        return df if keep_load_id else df.drop(LOAD_ID)

    def _is_current(self, table: str) -> Column:
        """Not a load that a folded one has replaced, nor a folded one that was never recorded."""
        entries = self.spark.table(self.name(FOLDED)).filter(F.col("table_name") == table)
        known = entries.agg(F.collect_list("folded").alias("folded"), F.max_by("replaced", "number").alias("replaced")).first()
        unfolded = ~F.col(LOAD_ID).contains(".folded-")
        recorded = F.substring_index(LOAD_ID, ".", -1).isin(known["folded"])
        return (unfolded | recorded) & ~F.col(LOAD_ID).isin(known["replaced"] or [])

    def drop_loads(self, table: str, loads: Sequence[str]) -> None:
        """Take the partitions of these loads out of a table. Their files stay."""
        columns = [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]
        stored = self.spark.table(self.name(table)).filter(F.col(LOAD_ID).isin(list(loads))).select(*columns).distinct().collect()
        value = lambda x: "null" if x is None else "'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'"
        specs = ["PARTITION (" + ", ".join(f"`{c}` = {value(row[c])}" for c in columns) + ")" for row in stored]
        for at in range(0, len(specs), 500):
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS " + ", ".join(specs[at : at + 500]))

    def register(self, table: str, path: str) -> None:
        """Add a table over a Parquet dataset that lies outside the database's location."""
        self.spark.catalog.createTable(f"{self.database}.{table}", path=path, source="parquet")

    def refresh(self, table: str) -> None:
        self.spark.catalog.refreshTable(self.name(table))

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """One row per table: (table_name, row_count), from one aggregate per table."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose an answer to SQL under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet dataset to a path that holds nothing yet; existing data is never replaced."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Scan a path-addressed Parquet dataset."""
    return spark.read.parquet(path)
