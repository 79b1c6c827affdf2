"""Data-quality checks as DataFrames.

A check returns rows of ``(check, column, observed, expected, passed)`` instead of a
driver-side boolean, so many checks over many columns are evaluated by a single
aggregate over one scan of the table, and the result can be stored, joined or
compared like any other table. ``run_rules`` adds prerequisites between rules and
reports each as passed, failed or skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.functions import epoch_text_to_timestamp, utc_date, utc_year
from salesyard.schemas import ORDER_FIELDS

# Allowed lengths of landed fields, in characters.
FIELD_LENGTHS = {
    "submitted_at": (10,),
    "order_id": (36,),
    "customer_id": (36,),
    "sales_rep_id": (36,),
    "product_id": (36,),
    "sales_rep_ssn": (9, 11),
    "sales_rep_state": (2,),
    "sales_rep_zip": (5,),
    "shipping_address_zip": (5,),
}

# The export file each year's rows must come from, by file-name suffix.
FILE_SUFFIX_BY_YEAR = {2017: "2017.txt", 2018: "2018.csv", 2019: "2019.csv"}


def _violations(predicate: Column) -> Column:
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def untrimmed(c: Column) -> Column:
    return c != F.trim(c)


def empty_text(c: Column) -> Column:
    return F.trim(c) == ""


def null_text(c: Column) -> Column:
    return F.trim(c) == "null"


def bad_length(c: Column, allowed: Sequence[int]) -> Column:
    return ~F.length(c).isin(*allowed)


# Rule name -> predicate of a violating value (NULL values never violate).
HYGIENE_RULES = {"trimmed": untrimmed, "no_empty": empty_text, "no_null_text": null_text}


def results_from_counts(df: DataFrame, checks: Sequence[tuple[str, str, Column, Column]]) -> DataFrame:
    """Evaluate ``(check, column, observed aggregate, expected)`` in one aggregate.

    The aggregate produces one wide row, which ``inline`` turns into one row per check.
    """
    if not checks:
        raise ValueError("no checks given")
    aggs = [obs.alias(f"_o{i}") for i, (_, _, obs, _) in enumerate(checks)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(chk).alias("check"),
                F.lit(col).alias("column"),
                F.col(f"_o{i}").cast("long").alias("observed"),
                exp.cast("long").alias("expected"),
            )
            for i, (chk, col, _, exp) in enumerate(checks)
        ]
    )
    return wide.select(F.inline(rows)).withColumn(
        "passed", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False))
    )


def check_trimmed(df: DataFrame, columns: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Per column: non-NULL values with spaces at either end (expected 0)."""
    return results_from_counts(df, [("trimmed", c, _violations(untrimmed(F.col(c))), F.lit(0)) for c in columns])


def check_no_empty(df: DataFrame, columns: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Per column: non-NULL values that are empty once trimmed (expected 0)."""
    return results_from_counts(df, [("no_empty", c, _violations(empty_text(F.col(c))), F.lit(0)) for c in columns])


def check_no_null_text(df: DataFrame, columns: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Per column: values equal to lower-case ``null`` once trimmed (expected 0)."""
    return results_from_counts(
        df, [("no_null_text", c, _violations(null_text(F.col(c))), F.lit(0)) for c in columns]
    )


def check_lengths(df: DataFrame, allowed: Mapping[str, Sequence[int]] = FIELD_LENGTHS) -> DataFrame:
    """Per column: non-NULL values whose length is not allowed (expected 0)."""
    return results_from_counts(
        df, [("length", c, _violations(bad_length(F.col(c), lens)), F.lit(0)) for c, lens in allowed.items()]
    )


def check_lineage_file(df: DataFrame, suffix_by_year: Mapping[int, str] = FILE_SUFFIX_BY_YEAR) -> DataFrame:
    """Per year: rows dated in it (UTC, from Unix seconds) not from that year's file."""
    year = utc_year(epoch_text_to_timestamp(F.col("submitted_at")))
    name = F.col("ingest_file_name")
    checks = [
        ("lineage_file", str(y), _violations((year == y) & ~name.endswith(sfx)), F.lit(0))
        for y, sfx in suffix_by_year.items()
    ]
    return results_from_counts(df, checks)


def check_ingest_date(df: DataFrame, day: str, expected: int) -> DataFrame:
    """Rows whose ``ingested_at`` falls on ``day`` (UTC) against an expected count."""
    on_day = utc_date(F.col("ingested_at")) == F.lit(day).cast("date")
    return results_from_counts(df, [("ingest_date", day, _violations(on_day), F.lit(expected))])


def check_not_null(df: DataFrame, columns: Sequence[str], label: str | None = None) -> DataFrame:
    """Per column: NULL count (missing and unparsable alike), expected 0."""
    prefix = f"{label}." if label else ""
    return results_from_counts(
        df, [("not_null", prefix + c, F.count_if(F.col(c).isNull()), F.lit(0)) for c in columns]
    )


def check_flag_count(df: DataFrame, flag: str, expected: int, check: str = "ssn_format_flag") -> DataFrame:
    """Rows whose boolean ``flag`` is true against an expected count."""
    return results_from_counts(df, [(check, flag, _violations(F.col(flag)), F.lit(expected))])


def check_extremes(df: DataFrame, expected: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Minimum or maximum of columns over non-NULL values, which must equal exact values.

    ``expected`` holds ``(check, column, value)`` with check ``min`` or ``max``.
    """
    fn = {"min": F.min, "max": F.max}
    aggs = [fn[chk](F.col(col)).cast("double").alias(f"_o{i}") for i, (chk, col, _) in enumerate(expected)]
    rows = F.array(
        *[
            F.struct(
                F.lit(chk).alias("check"),
                F.lit(col).alias("column"),
                F.col(f"_o{i}").alias("observed"),
                F.lit(float(val)).alias("expected"),
            )
            for i, (chk, col, val) in enumerate(expected)
        ]
    )
    return (
        df.agg(*aggs)
        .select(F.inline(rows))
        .withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)))
    )


# The documented ranges of the catalogue's price adjustments.
ADJUSTMENT_RANGES = (
    ("min", "color_adj", 1.0),
    ("max", "color_adj", 1.1),
    ("min", "size_adj", 0.9),
    ("max", "size_adj", 1.0),
)


def month_keys(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Every ``yyyy-MM`` from first to last inclusive."""
    seq = F.sequence(F.to_date(F.lit(first), "yyyy-MM"), F.to_date(F.lit(last), "yyyy-MM"), F.expr("interval 1 month"))
    days = spark.range(1).select(F.explode(seq).alias("day"))
    return days.select(F.date_format("day", "yyyy-MM").alias("month"))


def check_partitions(df: DataFrame, column: str, first: str, last: str) -> DataFrame:
    """Every month from first to last has rows, and no other month (NULL included) does.

    One row per month of the range plus one per other value present:
    (month, order_rows, in_range, passed).
    """
    spark = df.sparkSession
    present = df.groupBy(F.col(column).alias("month")).agg(F.count(F.lit(1)).alias("order_rows"))
    wanted = month_keys(spark, first, last)
    joined = wanted.join(present, wanted.month.eqNullSafe(present.month), "full_outer").select(
        F.coalesce(wanted.month, present.month).alias("month"),
        F.coalesce(present.order_rows, F.lit(0)).cast("long").alias("order_rows"),
        wanted.month.isNotNull().alias("in_range"),
    )
    return joined.withColumn("passed", F.col("in_range") & (F.col("order_rows") > 0))


def row_count_results(observed: DataFrame, manifest: Mapping[str, int]) -> DataFrame:
    """Join observed ``(column, observed)`` counts to a manifest of expected counts."""
    spark = observed.sparkSession
    expected = spark.createDataFrame(list(manifest.items()), "column string, expected long")
    return (
        observed.join(expected, "column", "full_outer")
        .select(
            F.lit("row_count").alias("check"),
            "column",
            F.col("observed").cast("long").alias("observed"),
            "expected",
        )
        .withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)))
    )


def run_rules(df: DataFrame, columns: Sequence[str] = ORDER_FIELDS, lengths: Mapping[str, Sequence[int]] = FIELD_LENGTHS) -> DataFrame:
    """All hygiene and length rules in a single aggregate over one scan.

    Hygiene rules have no prerequisite. A length rule requires the three hygiene rules
    of its column: it is ``skipped`` (observed NULL) unless all three passed.
    Columns: rule, column, status, observed.
    """
    aggs: list[Column] = []
    entries = []
    for c in columns:
        for rule, pred in HYGIENE_RULES.items():
            entries.append((rule, c, None))
            aggs.append(_violations(pred(F.col(c))).alias(f"{rule}__{c}"))
    for c, lens in lengths.items():
        entries.append(("length", c, tuple(HYGIENE_RULES) if c in columns else ()))
        aggs.append(_violations(bad_length(F.col(c), lens)).alias(f"length__{c}"))
    wide = df.agg(*aggs)

    def status(rule: str, c: str, prereq) -> tuple[Column, Column]:
        count = F.col(f"{rule}__{c}").cast("long")
        own = F.when(count == 0, F.lit("passed")).otherwise(F.lit("failed"))
        if not prereq:
            return own, count
        ok = F.lit(True)
        for p in prereq:
            ok = ok & (F.col(f"{p}__{c}") == 0)
        return F.when(ok, own).otherwise(F.lit("skipped")), F.when(ok, count)

    structs = []
    for rule, c, prereq in entries:
        st, obs = status(rule, c, prereq)
        structs.append(
            F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column"), st.alias("status"), obs.alias("observed"))
        )
    return wide.select(F.inline(F.array(*structs)))


def failed(results: DataFrame) -> DataFrame:
    """The result rows that did not pass."""
    if "passed" in results.columns:
        return results.filter(~F.col("passed"))
    return results.filter(F.col("status") != "passed")
