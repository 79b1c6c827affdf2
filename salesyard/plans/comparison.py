"""Compare the business answers of two loaded databases key by key.

Shows what a reload, a correction or newly streamed orders changed: which keys of an
answer went, came or have other values, and whether the stored tables still look alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.operators.diff import diff_keyed
from salesyard.plans import questions as Q
from salesyard.plans.pipeline import STAR_TABLES, stored_star
from salesyard.session import new_run_location
from salesyard.sources.tables import Warehouse, schema_differences

KEYS = "compared_keys"
SCHEMAS = "schema_differences"
SIDES = ("missing", "unexpected", "changed", "same")

# The key columns of every answer.
ANSWER_KEYS = {
    "orders_by_state": ["shipping_address_state"],
    "sold_price_stats_by_group": ["color", "shipping_address_state", "_error_ssn_format"],
    "profit_by_rep": ["sales_rep_id", "sales_rep_first_name", "sales_rep_last_name"],
}


def _answers(warehouse: Warehouse) -> dict[str, DataFrame]:
    star = stored_star(warehouse)
    return {
        "orders_by_state": Q.orders_by_state(star.orders),
        "sold_price_stats_by_group": Q.sold_price_stats_by_group(star),
        "profit_by_rep": Q.profit_by_rep(star),
    }


def compare_databases(
    spark: SparkSession, first: str, second: str, tolerance: float = 0.01, strict_schemas: bool = False, results: Warehouse | None = None
) -> DataFrame:
    """Keys of each answer that are only in the first database (missing), only in the second
    (unexpected), in both with other values (changed) or in both with the same ones.

    Numbers may differ by up to ``tolerance``. Two tables are written to ``results``, by
    default a fresh database: ``compared_keys`` holds every key with the side it falls on and,
    unless both are the same, the values of both databases; ``schema_differences`` holds how
    the stored tables' columns differ, with their order and nullability if
    ``strict_schemas`` is set.
    """
    expected, actual = Warehouse(spark, first), Warehouse(spark, second)
    results = results or Warehouse(spark, *new_run_location(spark, "comparison"))
    schemas = [
        (table, problem)
        for table in STAR_TABLES
        for problem in schema_differences(actual.stored_schema(table), expected.stored_schema(table), strict_schemas)
    ]
    results.save(spark.createDataFrame(schemas, "table_name string, difference string"), SCHEMAS)

    before, after = _answers(expected), _answers(actual)
    compared = []
    for answer, keys in ANSWER_KEYS.items():
        rows = diff_keyed(after[answer], before[answer], keys, tolerance, keep_same=True)
        named = [x for k in keys for x in (F.lit(k), F.col(k).cast("string"))]
        compared.append(rows.select(F.lit(answer).alias("answer"), F.create_map(*named).alias("key"), "values", "side"))
    results.save(reduce(DataFrame.unionByName, compared), KEYS, ["side"])

    counts = results.table(KEYS).groupBy("answer").agg(*[F.count_if(F.col("side") == side).alias(side) for side in SIDES])
    names = spark.createDataFrame([(x,) for x in ANSWER_KEYS], "answer string")
    return names.join(counts, "answer", "left").select("answer", *[F.coalesce(side, F.lit(0)).cast("long").alias(side) for side in SIDES])
