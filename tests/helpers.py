"""Small contracts and tables for the unit tests.  Every row here is made up
for the tests."""

from __future__ import annotations

from datetime import date, datetime

from qualitylake.contracts import contracts_from_rows

AS_OF = date(2026, 7, 1)


def col(entity, name, position, data_type, *, nullable=False, accepted=None, lo=None, hi=None, pk=False,
        ref=None):
    return {
        "entity": entity, "column_name": name, "position": position, "data_type": data_type,
        "nullable": nullable, "accepted_values": accepted, "min_value": lo, "max_value": hi,
        "pattern": None, "is_primary_key": pk,
        "references_entity": ref[0] if ref else None, "references_column": ref[1] if ref else None,
    }


def shop_contracts():
    """stores <- orders <- items, and products <- items."""
    rows = [
        col("stores", "store_id", 1, "string", pk=True),
        col("stores", "region", 2, "string", accepted=["north", "south"]),
        col("products", "product_id", 1, "string", pk=True),
        col("products", "base_price", 2, "float", lo=0.01, hi=5000.0),
        col("orders", "order_id", 1, "string", pk=True),
        col("orders", "store_id", 2, "string", ref=("stores", "store_id")),
        col("orders", "status", 3, "string", accepted=["paid", "shipped", "created"]),
        col("orders", "order_date", 4, "date"),
        col("orders", "created_at", 5, "datetime"),
        col("items", "item_id", 1, "string", pk=True),
        col("items", "order_id", 2, "string", ref=("orders", "order_id")),
        col("items", "product_id", 3, "string", ref=("products", "product_id")),
        col("items", "quantity", 4, "integer", lo=1, hi=100),
        col("items", "unit_price", 5, "float", lo=0.01, hi=5000.0),
    ]
    return contracts_from_rows(rows, ["stores", "products", "orders", "items"])


STORES_SCHEMA = "store_id string, region string"
PRODUCTS_SCHEMA = "product_id string, base_price double"
ORDERS_SCHEMA = "order_id string, store_id string, status string, order_date date, created_at timestamp_ntz"
ITEMS_SCHEMA = "item_id string, order_id string, product_id string, quantity bigint, unit_price double"

D = date(2026, 6, 30)
T = datetime(2026, 6, 30, 12, 0, 0)


def shop_tables(spark, stores=None, products=None, orders=None, items=None):
    return {
        "stores": spark.createDataFrame(stores if stores is not None else [("S1", "north")], STORES_SCHEMA),
        "products": spark.createDataFrame(products if products is not None else [("P1", 10.0)], PRODUCTS_SCHEMA),
        "orders": spark.createDataFrame(
            orders if orders is not None else [("O1", "S1", "paid", D, T)], ORDERS_SCHEMA),
        "items": spark.createDataFrame(
            items if items is not None else [("I1", "O1", "P1", 1, 10.0)], ITEMS_SCHEMA),
    }


def left_joins(df):
    """The outer joins of a DataFrame's plan, one line each, without those of cached tables."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Join LeftOuter" in line]
