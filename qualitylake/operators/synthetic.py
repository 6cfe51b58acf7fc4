"""Seeded synthetic retail tables and planted defects.

Every value is a function of (seed, purpose, row key) through a 64-bit hash,
so the tables are generated in parallel by `spark.range`, agree on their keys
and do not depend on the number of partitions.  No row is drawn on the
driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRIME = 1_000_000_007

# Distributions of the generated tables.
SEGMENTS = ["consumer", "corporate", "home_office"]
REGIONS = ["north", "central", "south"]
CATEGORIES = ["electronics", "grocery", "apparel", "home", "sports", "beauty"]
STORE_TYPES = ["flagship", "outlet", "fulfillment"]
CHANNEL_WEIGHTS = [("web", 0.34), ("mobile", 0.28), ("marketplace", 0.18), ("store", 0.20)]
STATUS_WEIGHTS = [("created", 0.08), ("paid", 0.45), ("shipped", 0.32), ("cancelled", 0.10), ("refunded", 0.05)]
CHANNEL_TEXT = {
    "web": "Browser storefront",
    "mobile": "Phone app orders",
    "marketplace": "Partner marketplace listings",
    "store": "Counter sales in shops",
}
ONLINE_STORE = "STORE-999"


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A uniform number in [0, 1) determined by seed, purpose and key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), key), F.lit(PRIME)).cast("double") / F.lit(float(PRIME))


def pick(u: Column, values: list[str]) -> Column:
    """One of `values`, uniformly by u."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def weighted(u: Column, weights: list[tuple[str, float]]) -> Column:
    """One of `weights`' values with the given probabilities, by u."""
    out: Column = F.lit(weights[-1][0])
    cumulative = 0.0
    expr = None
    for value, w in weights:
        cumulative += w
        expr = F.when(u < cumulative, F.lit(value)) if expr is None else expr.when(u < cumulative, F.lit(value))
    return expr.otherwise(out) if expr is not None else out


def key_text(prefix: str, index: Column, width: int) -> Column:
    return F.format_string(f"{prefix}-%0{width}d", index)


def generate_tables(
    spark: SparkSession,
    orders: int,
    *,
    seed: int = 42,
    days: int = 14,
    as_of: date,
    stores: int = 5,
    customers: int | None = None,
    products: int | None = None,
) -> dict[str, DataFrame]:
    """Six clean tables: channels, customers, products, stores (plus the
    online store), shop_orders and 1–4 order_items per order."""
    n_customers = customers or max(1, orders // 10)
    n_products = products or max(1, orders * 12 // 100)
    today = F.lit(as_of)

    channels = spark.createDataFrame(list(CHANNEL_TEXT.items()), "channel string, description string")

    c = spark.range(1, n_customers + 1).withColumnRenamed("id", "i")
    customers_df = c.select(
        key_text("CUST", F.col("i"), 8).alias("customer_id"),
        pick(uniform(seed, "segment", F.col("i")), SEGMENTS).alias("segment"),
        pick(uniform(seed, "region", F.col("i")), REGIONS).alias("region"),
        F.date_sub(today, (30 + F.floor(uniform(seed, "created", F.col("i")) * 871)).cast("int")).alias("created_at"),
        (uniform(seed, "active", F.col("i")) < 0.95).alias("is_active"),
    )

    p = spark.range(1, n_products + 1).withColumnRenamed("id", "i")
    products_df = p.select(
        key_text("SKU", F.col("i"), 7).alias("product_id"),
        pick(uniform(seed, "category", F.col("i")), CATEGORIES).alias("category"),
        base_price(seed, F.col("i")).alias("base_price"),
        (uniform(seed, "p_active", F.col("i")) < 0.92).alias("is_active"),
    )

    s = spark.range(1, stores + 1).withColumnRenamed("id", "i")
    stores_df = s.select(
        key_text("STORE", F.col("i"), 3).alias("store_id"),
        pick(uniform(seed, "s_region", F.col("i")), REGIONS).alias("region"),
        pick(uniform(seed, "s_type", F.col("i")), STORE_TYPES).alias("store_type"),
    ).unionByName(spark.createDataFrame([(ONLINE_STORE, "online", "online")], "store_id string, region string, store_type string"))

    o = spark.range(1, orders + 1).withColumnRenamed("id", "i")
    channel = weighted(uniform(seed, "channel", F.col("i")), CHANNEL_WEIGHTS)
    order_date = F.date_sub(today, (1 + F.floor(uniform(seed, "day", F.col("i")) * days)).cast("int"))
    seconds = F.floor(uniform(seed, "second", F.col("i")) * 86400).cast("long")
    orders_df = o.select(
        key_text("ORD", F.col("i"), 10).alias("order_id"),
        key_text("CUST", (1 + F.floor(uniform(seed, "customer", F.col("i")) * n_customers)).cast("long"), 8).alias("customer_id"),
        F.when(channel == "store",
               key_text("STORE", (1 + F.floor(uniform(seed, "store", F.col("i")) * stores)).cast("long"), 3))
        .otherwise(F.lit(ONLINE_STORE)).alias("store_id"),
        channel.alias("channel"),
        weighted(uniform(seed, "status", F.col("i")), STATUS_WEIGHTS).alias("order_status"),
        order_date.alias("order_date"),
        (F.to_timestamp_ntz(F.date_format(order_date, "yyyy-MM-dd")) + F.make_dt_interval(secs=seconds)).alias("created_at"),
    )

    lines = o.select(
        F.col("i"), F.explode(F.sequence(F.lit(1), (1 + F.floor(uniform(seed, "lines", F.col("i")) * 4)).cast("int"))).alias("n")
    )
    item_key = F.col("i") * 4 + F.col("n") - 1
    product_index = (1 + F.floor(uniform(seed, "product", item_key) * n_products)).cast("long")
    factor = 0.85 + uniform(seed, "factor", item_key) * 0.30
    items_df = lines.select(
        key_text("ITEM", item_key, 10).alias("order_item_id"),
        key_text("ORD", F.col("i"), 10).alias("order_id"),
        key_text("SKU", product_index, 7).alias("product_id"),
        (1 + F.floor(uniform(seed, "quantity", item_key) * 6)).cast("long").alias("quantity"),
        F.round(base_price(seed, product_index) * factor, 2).alias("unit_price"),
    )
    return {
        "channels": channels,
        "customers": customers_df,
        "products": products_df,
        "stores": stores_df,
        "shop_orders": orders_df,
        "order_items": items_df,
    }


def base_price(seed: int, product_index: Column) -> Column:
    """A product's catalogue price, 5 to 750, from its index alone, so order
    lines price themselves without a join to products."""
    return F.round(5 + uniform(seed, "price", product_index) * 745, 2)


# Defect kinds per table: (name, table, how the row is changed).
DEFECTS = [
    ("duplicate_order", "shop_orders"),
    ("unknown_customer", "shop_orders"),
    ("unknown_status", "shop_orders"),
    ("unknown_channel", "shop_orders"),
    ("future_order_date", "shop_orders"),
    ("null_customer", "shop_orders"),
    ("unknown_product", "order_items"),
    ("zero_quantity", "order_items"),
    ("negative_price", "order_items"),
    ("unknown_order", "order_items"),
    ("null_product", "order_items"),
    ("negative_base_price", "products"),
    ("unknown_store_region", "stores"),
]

# The rule that must catch each defect kind.
CATCHING_RULE = {
    "duplicate_order": "shop_orders_order_id_unique",
    "unknown_customer": "shop_orders_customer_id_fk",
    "unknown_status": "shop_orders_order_status_accepted_values",
    "unknown_channel": "shop_orders_channel_accepted_values",
    "future_order_date": "shop_orders_order_date_not_future",
    "null_customer": "shop_orders_customer_id_not_null",
    "unknown_product": "order_items_product_id_fk",
    "zero_quantity": "order_items_quantity_min_value",
    "negative_price": "order_items_unit_price_min_value",
    "unknown_order": "order_items_order_id_fk",
    "null_product": "order_items_product_id_not_null",
    "negative_base_price": "products_base_price_min_value",
    "unknown_store_region": "stores_region_accepted_values",
}

KEYS = {"shop_orders": "order_id", "order_items": "order_item_id", "products": "product_id", "stores": "store_id",
        "customers": "customer_id", "channels": "channel"}


def inject_defects(tables: dict[str, DataFrame], share: float, *, seed: int = 7, as_of: date,
                   marker: str = "defect") -> dict[str, DataFrame]:
    """Plant defects into clean tables.

    In each table, a `share` of the rows (chosen by a hash of the row key) is
    split evenly among that table's defect kinds and changed accordingly;
    duplicated rows are added as exact copies.  A `marker` column names the
    kind planted on each row (NULL elsewhere), so the quality checks can be
    scored against what was planted.
    """
    out = {}
    for table, df in tables.items():
        kinds = [k for k, t in DEFECTS if t == table]
        df = df.withColumn(marker, F.lit(None).cast("string"))
        if not kinds:
            out[table] = df
            continue
        u = uniform(seed, f"defect:{table}", F.col(KEYS[table]))
        step = share / len(kinds)
        kind: Column = F.lit(None).cast("string")
        for i, k in reversed(list(enumerate(kinds))):
            kind = F.when((u >= i * step) & (u < (i + 1) * step), F.lit(k)).otherwise(kind)
        tagged = df.withColumn(marker, kind)
        changed = tagged.select(*[_defect_value(c, F.col(marker), as_of).alias(c) if c != marker else F.col(c)
                                  for c in tagged.columns])
        if "duplicate_order" in kinds:
            copies = changed.where(F.col(marker) == "duplicate_order")
            changed = changed.unionByName(copies)
        out[table] = changed
    return out


def _defect_value(column: str, kind: Column, as_of: date) -> Column:
    c = F.col(column)
    rules = {
        "customer_id": [("unknown_customer", F.lit("CUST-00000000")), ("null_customer", F.lit(None))],
        "order_status": [("unknown_status", F.lit("on_hold"))],
        "channel": [("unknown_channel", F.lit("fax"))],
        "order_date": [("future_order_date", F.date_add(F.lit(as_of), 7))],
        "product_id": [("unknown_product", F.lit("SKU-0000000")), ("null_product", F.lit(None))],
        "quantity": [("zero_quantity", F.lit(0))],
        "unit_price": [("negative_price", F.lit(-3.5))],
        "order_id": [("unknown_order", F.lit("ORD-0000000000"))],
        "base_price": [("negative_base_price", F.lit(-1.0))],
        "region": [("unknown_store_region", F.lit("west"))],
    }
    expr = c
    for k, value in rules.get(column, []):
        expr = F.when(kind == k, value).otherwise(expr)
    return expr
