"""Business questions and reports over the star schema.

Every function takes table DataFrames and returns a DataFrame; none of them
collects. The star join never forces a strategy: reps and products are dimensions
that Spark broadcasts when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-plans at run time), while the
two facts meet in a sort-merge join on ``order_id``. Profit questions sum line
profit per ``order_id`` before that join, so the line side is combined map-side and
its shuffle on ``order_id`` is the one the join reuses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesyard.functions import line_amount, line_profit, sum_exact, utc_month_key
from salesyard.schemas import PRICE

# List prices keep all their digits in profits.
EXACT_PRICE = "decimal(24,6)"
# A HyperLogLog sketch has 2 ** SKETCH_SIZE registers: a standard error of 0.8%.
SKETCH_SIZE = 14


@dataclass(frozen=True)
class Star:
    """The four tables the questions read."""

    orders: DataFrame
    line_items: DataFrame
    sales_reps: DataFrame
    products: DataFrame


# ---------------------------------------------------------------- counts


def orders_by_state(orders: DataFrame) -> DataFrame:
    """Order rows per shipping state, largest first, then state ascending (NULL first)."""
    return (
        orders.groupBy("shipping_address_state")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("shipping_address_state"))
    )


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Order rows and distinct orders per submission month, months ascending, NULL first."""
    return (
        orders.groupBy("submitted_yyyy_mm")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("orders"))
        .orderBy(F.asc_nulls_first("submitted_yyyy_mm"))
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order time, distinct shipping states."""
    known = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id", "shipping_address_state")
    return (
        known.agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min("first").alias("first_order_at"),
            F.max("last").alias("last_order_at"),
            F.count_distinct("shipping_address_state").alias("states"),
        )
    )


def new_customers_by_month(summary: DataFrame) -> DataFrame:
    """Customers per month of their first order (UTC)."""
    return (
        summary.filter(F.col("first_order_at").isNotNull())
        .groupBy(utc_month_key(F.col("first_order_at")).alias("first_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """For customers grouped by the month of their first order: how many order in each later month.

    Orders without a customer or a time are left out. Each customer is first reduced to
    the set of months with an order, so repeated orders change nothing.
    """
    months = (
        orders.filter(F.col("customer_id").isNotNull() & F.col("submitted_at").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("submitted_yyyy_mm").alias("months"))
    )
    active = months.select(F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    counts = active.groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    since = (_month_number(F.col("month")) - _month_number(F.col("first_month"))).cast("int")
    # Every customer is active in the first month, so its count is the group's size.
    size = F.max(F.when(F.col("month") == F.col("first_month"), F.col("active_customers")))
    return counts.select(
        "first_month",
        since.alias("months_since"),
        size.over(Window.partitionBy("first_month")).alias("customers"),
        "active_customers",
    )


def _month_number(yyyy_mm: Column) -> Column:
    return F.substring_index(yyyy_mm, "-", 1).cast("int") * 12 + F.substring_index(yyyy_mm, "-", -1).cast("int")


def approx_distinct_customers_by_state(orders: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct customers per shipping state.

    The standard error is under 1%, and small states are counted exactly. A sketch never
    takes more than 16 KB and is merged map-side before the shuffle.
    """
    return orders.groupBy("shipping_address_state").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_SIZE)), F.lit(0)).alias("approx_customers")
    )


def approx_sold_price_quantiles(line_items: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of sold price with rank error about 1/accuracy of n.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per partition and
    merges them, so no task ever sorts the whole column.
    """
    qs = [float(q) for q in quantiles]
    values = line_items.agg(
        F.percentile_approx(F.col("product_sold_price"), F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    rows = F.array(
        *[
            F.struct(F.lit(q).cast("double").alias("q"), F.get(F.col("v"), i).cast(PRICE).alias("value"))
            for i, q in enumerate(qs)
        ]
    )
    return values.select(F.inline(rows))


# ---------------------------------------------------------------- revenue


def order_totals(line_items: DataFrame) -> DataFrame:
    """Per order: line count (repeats included), units and exact amount."""
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    return (
        line_items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("product_quantity").cast("long").alias("units"),
            sum_exact(amount).alias("amount"),
        )
    )


def sales_lines(batch_lines: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every exported and streamed line with its order's month, state and rep."""
    cols = [
        "order_id",
        "sales_rep_id",
        "shipping_address_state",
        "submitted_yyyy_mm",
        "product_id",
        "product_quantity",
        "product_sold_price",
    ]
    return batch_lines.select(*cols).unionByName(feed_lines.select(*cols))


def monthly_sales_by_state(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and exact revenue per (month, shipping state)."""
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    return lines.groupBy("submitted_yyyy_mm", "shipping_address_state").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_exact(amount).alias("revenue"),
    )


def monthly_revenue_by_product(lines: DataFrame) -> DataFrame:
    """Exact revenue per (product, month)."""
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    return lines.groupBy("product_id", "submitted_yyyy_mm").agg(sum_exact(amount).alias("revenue"))


def rep_sales_by_month(lines: DataFrame) -> DataFrame:
    """Lines and exact revenue per (sales rep, month)."""
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    return lines.groupBy("sales_rep_id", "submitted_yyyy_mm").agg(
        F.count(F.lit(1)).alias("line_count"), sum_exact(amount).alias("revenue")
    )


def sales_by_color_size(enriched: DataFrame) -> DataFrame:
    """Lines, units and exact revenue per (colour, size) of enriched line items."""
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    return enriched.groupBy("color", "size").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("product_quantity").cast("long").alias("units"),
        sum_exact(amount).alias("revenue"),
    )


def product_revenue(line_items: DataFrame) -> DataFrame:
    """Per non-NULL product: lines, units and exact revenue."""
    amount = line_amount(F.col("product_quantity"), F.col("product_sold_price"))
    return (
        line_items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("product_quantity").cast("long").alias("units"),
            sum_exact(amount).alias("revenue"),
            F.sum(F.when(amount.isNotNull(), F.col("product_quantity"))).alias("_priced_units"),
        )
    )


def product_sales_summary(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines, units, revenue and profit against the catalogue's list price.

    The list price is the smallest catalogue price, rounded to the cent; the catalogue
    is reduced to one row per product before the join, so duplicates cannot multiply lines.
    """
    per_product = product_revenue(line_items)
    list_price = products.groupBy("product_id").agg(
        F.min(F.col("price").try_cast(PRICE)).alias("list_price")
    )
    joined = per_product.join(list_price, "product_id", "left")
    profit = F.col("revenue") - F.col("list_price") * F.col("_priced_units").cast("decimal(20,0)")
    return joined.select(
        "product_id",
        "line_count",
        "units",
        "revenue",
        "list_price",
        F.when(F.col("list_price").isNotNull(), profit).cast("decimal(38,2)").alias("profit"),
    )


def top_products_by_revenue(line_items: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest revenue (ties by product id), ranked from 1.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each partition
    keeps k rows, so no full sort is needed.
    """
    per_product = product_revenue(line_items).filter(F.col("revenue").isNotNull())
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "revenue")


def frequently_bought_with(line_items: DataFrame, k: int = 10) -> DataFrame:
    """Each product's k partners that share most orders with it, ranked from 1.

    An order counts once per product, however often its lines are repeated. Every pair is
    counted once, as (smaller id, larger id), and turned round afterwards. Ties go to the
    smaller partner id.
    """
    baskets = line_items.select("order_id", "product_id").dropna().distinct()
    other = baskets.select("order_id", F.col("product_id").alias("partner_id"))
    pairs = (
        baskets.join(other, "order_id")
        .filter(F.col("product_id") < F.col("partner_id"))
        .groupBy("product_id", "partner_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    turned = pairs.select(
        F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"), "orders_together"
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), F.asc("partner_id"))
    top = pairs.unionByName(turned).withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return top.join(orders, "product_id").select(
        "product_id", "partner_id", "orders_together", "product_orders", "position"
    )


# ---------------------------------------------------------------- star join


def _lines_with_products(star: Star) -> DataFrame:
    lines = star.line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    prods = star.products.select("product_id", "color", F.col("price").try_cast(EXACT_PRICE).alias("price"))
    return lines.join(prods, "product_id")


def profit_rows(star: Star) -> DataFrame:
    """Joined rows pre-summed per order: (order_id, line_count, total_profit)."""
    profit = line_profit(F.col("product_sold_price"), F.col("price"), F.col("product_quantity"))
    return _lines_with_products(star).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(profit).alias("profit")
    )


def _profit_by(star: Star, keys: list[str]) -> DataFrame:
    """Summed per rep id before the reps are joined, so that a rep with very many orders
    is one row there."""
    orders = star.orders.select("order_id", "sales_rep_id", "shipping_address_state")
    reps = star.sales_reps.select("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name")
    sums = [F.sum("line_count").alias("line_count"), F.sum("profit").alias("profit")]
    own = [k for k in keys if k == "shipping_address_state"]
    per_rep = profit_rows(star).join(orders, "order_id").groupBy("sales_rep_id", *own).agg(*sums)
    return per_rep.join(reps, "sales_rep_id").groupBy(*keys).agg(
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("profit").cast("double").alias("total_profit"),
    )


def profit_by_rep(star: Star) -> DataFrame:
    """Profit and joined lines per (rep id, first, last), ranked by profit (NULL last), then id."""
    keys = ["sales_rep_id", "sales_rep_first_name", "sales_rep_last_name"]
    return _profit_by(star, keys).orderBy(F.desc_nulls_last("total_profit"), F.asc("sales_rep_id"))


def state_profit(star: Star) -> DataFrame:
    """Joined lines and total profit per shipping state."""
    return _profit_by(star, ["shipping_address_state"])


def top_rep_by_profit(star: Star) -> DataFrame:
    """The rep (grouped by id and name) with the largest total profit; one row even on ties."""
    keys = ["sales_rep_id", "sales_rep_first_name", "sales_rep_last_name"]
    return (
        _profit_by(star, keys)
        .filter(F.col("total_profit").isNotNull())
        .orderBy(F.desc("total_profit"), F.asc("sales_rep_id"), F.asc("sales_rep_first_name"), F.asc("sales_rep_last_name"))
        .limit(1)
        .select("sales_rep_first_name", "sales_rep_last_name", F.col("total_profit").alias("sum(total_profit)"))
    )


def top_rep_name_by_profit(star: Star) -> DataFrame:
    """As ``top_rep_by_profit`` but grouped by name only, so namesakes merge."""
    keys = ["sales_rep_first_name", "sales_rep_last_name"]
    return (
        _profit_by(star, keys)
        .filter(F.col("total_profit").isNotNull())
        .orderBy(F.desc("total_profit"), F.asc("sales_rep_first_name"), F.asc("sales_rep_last_name"))
        .limit(1)
        .select("sales_rep_first_name", "sales_rep_last_name", F.col("total_profit").alias("sum(total_profit)"))
    )


def _prices_by_rep(star: Star, wanted: Column | None = None) -> DataFrame:
    """Sold prices summed up per rep id, colour and state, with the rep's SSN flag.

    Summing first leaves one row of a busy rep for the join with the reps.
    """
    orders = star.orders.select("order_id", "sales_rep_id", "shipping_address_state")
    lines = _lines_with_products(star).join(orders, "order_id")
    price = F.col("product_sold_price")
    sums = lines.where(F.lit(True) if wanted is None else wanted).groupBy("sales_rep_id", "color", "shipping_address_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(price).alias("prices"),
        F.sum(price).alias("total"),
        F.min(price).alias("least"),
        F.max(price).alias("most"),
    )
    return sums.join(star.sales_reps.select("sales_rep_id", "_error_ssn_format"), "sales_rep_id")


def _average_price() -> Column:
    average = F.sum("total").cast("decimal(38,2)") / F.sum("prices").cast("decimal(20,0)")
    return F.when(F.sum("prices") > 0, F.round(average, 6)).cast("decimal(14,6)")


def sold_price_stats_by_group(star: Star) -> DataFrame:
    """Average, minimum and maximum sold price per (colour, shipping state, SSN flag)."""
    return _prices_by_rep(star).groupBy("color", "shipping_address_state", "_error_ssn_format").agg(
        F.sum("lines").alias("line_count"),
        _average_price().alias("avg_price"),
        F.min("least").alias("min_price"),
        F.max("most").alias("max_price"),
    )


def sold_price_stats(star: Star, color: str = "green", state: str = "NC", flagged: bool = True) -> DataFrame:
    """Average, minimum and maximum sold price of one colour and state among flagged reps.

    Always one row; all NULL when nothing matches. The average is per line.
    """
    wanted = (F.col("color") == color) & (F.col("shipping_address_state") == state)
    return _prices_by_rep(star, wanted).where(F.col("_error_ssn_format") == flagged).agg(
        _average_price().alias("avg(product_sold_price)"),
        F.min("least").alias("min(product_sold_price)"),
        F.max("most").alias("max(product_sold_price)"),
    )


# ---------------------------------------------------------------- integrity


def orphan_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line items whose product is NULL or unknown to the catalogue (anti join)."""
    known = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return line_items.join(known, "product_id", "left_anti").select("order_id", "product_id", "ingest_file_name")


def orders_unknown_rep(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Order rows whose rep is NULL or absent from the rep dimension (anti join)."""
    known = reps.select("sales_rep_id").filter(F.col("sales_rep_id").isNotNull()).distinct()
    return orders.join(known, "sales_rep_id", "left_anti").select(
        "order_id", "sales_rep_id", "submitted_yyyy_mm", "ingest_file_name"
    )


def orders_without_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Distinct order ids with no line item, with their number of order rows."""
    ids = orders.select("order_id", F.lit(1).alias("order_row")).unionByName(line_items.select("order_id", F.lit(0).alias("order_row")))
    counted = ids.filter(F.col("order_id").isNotNull()).groupBy("order_id")
    return counted.agg(F.sum("order_row").alias("order_rows"), F.min("order_row").alias("least")).filter("least = 1").drop("least")


def rep_ssn_conflicts(reps: DataFrame) -> DataFrame:
    """Reps whose records disagree on SSN format or value."""
    return (
        reps.filter(F.col("sales_rep_id").isNotNull())
        .groupBy("sales_rep_id")
        .agg(
            F.count(F.lit(1)).alias("rep_rows"),
            F.count_distinct("sales_rep_ssn").alias("ssn_values"),
            (F.count_distinct("_error_ssn_format") > 1).alias("both_formats"),
        )
        .filter(F.col("both_formats") | (F.col("ssn_values") > 1))
    )


def duplicate_lines(landed: DataFrame) -> DataFrame:
    """Landed lines occurring more than once with identical fields, and across how many files."""
    from salesyard.schemas import ORDER_FIELDS

    return (
        landed.groupBy(*ORDER_FIELDS)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("ingest_file_name").alias("files"))
        .filter(F.col("occurrences") > 1)
        .select("order_id", "product_id", "product_quantity", "product_sold_price", "occurrences", "files")
    )


def orders_with_rep_as_of(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Each order row with the sales-rep version valid when it was submitted.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive,
    open when NULL). The join is an equi-join on the rep id with the time range as a
    condition; the rep history is a dimension (a few versions per rep), so it is
    broadcast when its measured size allows and otherwise both sides shuffle on the
    rep id, where AQE splits the house-account rep's skewed partition. Orders without
    a rep, a time, or a version valid at that time keep NULL rep attributes.
    """
    o = orders.select("order_id", "sales_rep_id", "submitted_at", "ingest_file_name")
    h = periods.select(
        F.col("sales_rep_id").alias("_rep"),
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_city",
        "sales_rep_state",
        "valid_from",
        "valid_to",
    )
    during = (
        (o.sales_rep_id == h._rep)
        & (h.valid_from <= o.submitted_at)
        & (h.valid_to.isNull() | (o.submitted_at < h.valid_to))
    )
    return o.join(h, during, "left").select(
        "order_id",
        "sales_rep_id",
        "submitted_at",
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_city",
        "sales_rep_state",
        "valid_from",
        "ingest_file_name",
    )
