"""Sales marts over validated order data.

All marts come from one star join of order lines to their order, the
product's category and the store's region.  Money is summed exactly as
decimal and rounded half away from zero only at the end; every aggregate is
a `groupBy`, so Spark combines partial sums on the map side and a hot
product or store never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import line_amount, round_money, rounded_mean
from . import keys as K

# Order statuses that count as revenue.
REVENUE_STATUSES = ("paid", "shipped")

# Columns the revenue marts read.
REVENUE_COLUMNS = ["order_id", "order_date", "channel", "store_id", "region", "product_id", "category",
                   "quantity", "unit_price"]

LINE_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_revenue",
    "customer_id", "store_id", "channel", "order_status", "order_date", "category", "region",
]


def line_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    cached: list | None = None,
) -> DataFrame:
    """Every order line with its order (inner), the product's category and
    the store's region (left: a missing dimension row leaves NULL).
    The dimension tables are appended to `cached`, for the caller
    to free.

    The order join shuffles both sides on order_id, which is not skewed.
    Adaptive execution broadcasts products and stores while they are small by
    their real size, and splits the skewed online store otherwise.
    """
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    heads = orders.select("order_id", "customer_id", "store_id", "channel", "order_status", "order_date")
    cats, regions = K.measured([products.select("product_id", "category"), stores.select("store_id", "region")],
                               cached if cached is not None else [])
    joined = (
        lines.join(heads, "order_id", "inner")
        .join(cats, "product_id", "left")
        .join(regions, "store_id", "left")
    )
    return joined.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        (F.col("quantity").cast("double") * F.col("unit_price")).alias("line_revenue"),
        "customer_id", "store_id", "channel", "order_status", "order_date", "category", "region",
    )


def revenue_items(lines: DataFrame, statuses: tuple[str, ...] = REVENUE_STATUSES) -> DataFrame:
    """Lines whose order status counts as revenue.  The filter is pushed
    below the order join by the optimizer."""
    return lines.where(F.col("order_status").isin(*statuses))


def _amount() -> F.Column:
    return line_amount(F.col("quantity"), F.col("unit_price"))


def revenue_by(lines: DataFrame, keys: list[str], scale: int = 2) -> DataFrame:
    return lines.groupBy(*keys).agg(round_money(F.sum(_amount()), scale).alias("revenue"))


def revenue_by_day(lines: DataFrame, scale: int = 2) -> DataFrame:
    return revenue_by(lines, ["order_date"], scale).orderBy("order_date")


def revenue_by_channel(lines: DataFrame, scale: int = 2) -> DataFrame:
    return revenue_by(lines, ["channel"], scale).orderBy(F.desc("revenue"), F.asc("channel"))


def revenue_by_store(lines: DataFrame, scale: int = 2) -> DataFrame:
    return revenue_by(lines, ["store_id", "region"], scale).orderBy(F.desc("revenue"), F.asc("store_id"))


def revenue_by_category(lines: DataFrame, scale: int = 2) -> DataFrame:
    """Revenue per product category (NULL when the product has no silver
    row), highest first."""
    return revenue_by(lines, ["category"], scale).orderBy(F.desc("revenue"), F.asc("category"))


def customer_retention(lines: DataFrame, scale: int = 2) -> DataFrame:
    """How many customers of each starting month buy again in later months, and
    what they spend.  A customer starts in the month of their first line.

    Lines are first summed by customer and month, so an account that many orders
    share is a few rows afterwards.  Lines without a customer count as one
    customer, so that revenue adds up to that of all lines.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = lines.groupBy("customer_id", month).agg(F.sum(_amount()).alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("amount"))
    # all customers of a cohort are there in its first month
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", since.cast("int").alias("months_since"), "cohort_customers", "customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"), round_money(F.col("amount"), scale).alias("revenue"))


def order_count_by_day(orders: DataFrame) -> DataFrame:
    """Orders per order date in every status, with or without lines."""
    return orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count")).orderBy("order_date")


def order_totals(lines: DataFrame, scale: int = 2) -> DataFrame:
    """Exact, unrounded revenue per order."""
    return lines.groupBy("order_id").agg(F.sum(_amount()).cast("double").alias("order_revenue"))


def average_order_value(lines: DataFrame, scale: int = 2) -> DataFrame:
    """One row: mean order revenue rounded half away from zero, and the number
    of orders; 0.0 and 0 when there are none."""
    per_order = lines.groupBy("order_id").agg(F.sum(_amount()).alias("order_revenue"))
    agg = per_order.agg(F.sum("order_revenue").alias("total"), F.count(F.lit(1)).alias("order_count"))
    value = F.when(F.col("order_count") > 0, rounded_mean(F.col("total"), F.col("order_count"), scale))
    return agg.select(
        F.lit("average_order_value").alias("metric"),
        F.coalesce(value, F.lit(0.0)).alias("value"),
        F.col("order_count").cast("long").alias("order_count"),
    )


def top_products_by_revenue(lines: DataFrame, k: int = 10, scale: int = 2) -> DataFrame:
    """The k products with the highest rounded revenue; ties by product id."""
    per_product = revenue_by(lines, ["product_id", "category"], scale)
    return per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)


def top_products_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units sold; ties by product id."""
    per_product = lines.groupBy("product_id", "category").agg(F.sum("quantity").cast("long").alias("quantity"))
    return per_product.orderBy(F.desc("quantity"), F.asc("product_id")).limit(k)


def revenue_anomalies(days: DataFrame, threshold: float) -> DataFrame:
    """Days whose revenue z-score (sample standard deviation) is above
    `threshold`; nothing for fewer than three days or no spread.

    The mean, deviation and day count are scalar subqueries, so each day is
    compared with one-row statistics without a join.
    """
    mean = days.agg(F.avg("revenue")).scalar()
    sd = days.agg(F.stddev_samp("revenue")).scalar()
    n = days.agg(F.count(F.lit(1))).scalar()
    z = (F.col("revenue") - mean) / sd
    return (
        days.where((n >= 3) & (sd > 0) & (z > F.lit(float(threshold))))
        .select("order_date", "revenue", z.alias("zscore"))
        .orderBy("order_date")
    )


def approx_customers_by_day(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Orders and an estimate of distinct customers per order date
    (HyperLogLog++, so a day's sketch is merged map-side and never holds the
    customer list)."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("customers_estimate"),
    )
