"""Multiset comparison of two tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_tables(actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between two tables, NULLs equal.

    Each side is first reduced to (row, count) by an aggregation with map-side
    combine, so heavily repeated rows cost one row each in the shuffle. Output:
    ``side`` (``missing`` when expected has more copies, ``unexpected`` when actual
    has more), the compared columns, and ``copies``, the difference. Equal inputs
    give no rows.
    """
    cols = list(columns or expected.columns)
    a = actual.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    e = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("_e"))
    a = a.select(*[F.col(c).alias(f"_a_{c}") for c in cols], "_a")
    cond = reduce(lambda x, y: x & y, [F.col(f"_a_{c}").eqNullSafe(F.col(c)) for c in cols])
    joined = e.join(a, cond, "full_outer")
    diff = F.coalesce(F.col("_e"), F.lit(0)) - F.coalesce(F.col("_a"), F.lit(0))
    return (
        joined.select(*[F.coalesce(F.col(c), F.col(f"_a_{c}")).alias(c) for c in cols], diff.alias("_d"))
        .filter(F.col("_d") != 0)
        .select(
            F.when(F.col("_d") > 0, F.lit("missing")).otherwise(F.lit("unexpected")).alias("side"),
            *cols,
            F.abs(F.col("_d")).cast("long").alias("copies"),
        )
    )


def diff_keyed(actual: DataFrame, expected: DataFrame, keys: Sequence[str], tolerance: float = 0.01, keep_same: bool = False) -> DataFrame:
    """Compare two tables row by row on ``keys``: missing, unexpected and changed rows.

    Numeric columns may differ by up to ``tolerance``; other columns must be equal
    (NULLs equal). One full outer join on the keys; output ``side`` is ``missing``,
    ``unexpected`` or ``changed`` with the keys, the names of differing columns, and
    ``values``: the expected and actual value of those columns, of all columns where one
    side lacks the key. Keys without a difference come as ``same`` if ``keep_same`` is set.
    """
    from pyspark.sql import types as T

    values = [c for c in expected.columns if c not in keys]
    a = actual.select(*[F.col(c).alias(f"_a_{c}") for c in [*keys, *values]], F.lit(True).alias("_in_a"))
    e = expected.select(*[F.col(c).alias(f"_e_{c}") for c in [*keys, *values]], F.lit(True).alias("_in_e"))
    cond = reduce(lambda x, y: x & y, [F.col(f"_a_{k}").eqNullSafe(F.col(f"_e_{k}")) for k in keys])
    joined = e.join(a, cond, "full_outer")
    numeric = {f.name for f in expected.schema.fields if isinstance(f.dataType, T.NumericType)}

    def differs(c):
        x, y = F.col(f"_a_{c}"), F.col(f"_e_{c}")
        if c in numeric:
            near = F.abs(x.cast("double") - y.cast("double")) <= tolerance
            return ~(x.eqNullSafe(y) | F.coalesce(near, F.lit(False)))
        return ~x.eqNullSafe(y)

    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in values]), lambda v: v.isNotNull()) if values else F.array()
    side = (
        F.when(F.col("_in_a").isNull(), F.lit("missing"))
        .when(F.col("_in_e").isNull(), F.lit("unexpected"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    pair = lambda c: F.struct(F.lit(c).alias("column"), F.col(f"_e_{c}").cast("string").alias("expected"), F.col(f"_a_{c}").cast("string").alias("actual"))
    both = F.col("_in_a").isNotNull() & F.col("_in_e").isNotNull()
    pairs = F.array(*[F.when(~both | differs(c), pair(c)) for c in values])
    found = joined.select(
        side.alias("side"),
        *[F.coalesce(f"_e_{k}", f"_a_{k}").alias(k) for k in keys],
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("columns"),
        (F.filter(pairs, lambda v: v.isNotNull()) if values else pairs).alias("values"),
    )
    return found if keep_same else found.filter(F.col("side") != "same")
