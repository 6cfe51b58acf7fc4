"""The retail model: six entities, their defaults and how to load them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..contracts import BatchContract, load_contracts
from ..sources.tables import read_table, read_tables

# Entity tables, parents before children.
ENTITIES = ["channels", "customers", "products", "stores", "shop_orders", "order_items"]
ORDERS = "shop_orders"
ITEMS = "order_items"
CONTRACT_TABLE = "column_contracts"
LEDGER_TABLE = "run_log"

# Day the quality checks are judged against unless a run says otherwise.
DEFAULT_AS_OF = date(2026, 7, 1)
DEFAULT_RUN_ID = "run-0001"

# Freshness is judged on the latest order date.
FRESHNESS_TARGET = (ORDERS, "order_date")

# Foreign keys the single-pass cascade follows; the channel reference is not cascaded.
SINGLE_PASS_EDGES = {
    (ORDERS, "customer_id"),
    (ORDERS, "store_id"),
    (ITEMS, "order_id"),
    (ITEMS, "product_id"),
}

# Names of the ten marts a run writes.
MART_NAMES = [
    "revenue_by_day",
    "revenue_by_channel",
    "revenue_by_store",
    "order_count_by_day",
    "average_order_value",
    "top_products_by_revenue",
    "top_products_by_quantity",
    "invalid_record_counts",
    "data_quality_pass_fail_summary",
    "pipeline_run_metadata",
]


def load_batch(spark: SparkSession, folder: str, with_position: bool = False,
               with_file: bool = False) -> tuple[dict[str, DataFrame], BatchContract]:
    """The six raw entity tables of `folder` and the contracts of its
    column-contract table.  With `with_position`, each row carries its
    position in its file for the quarantine, and with `with_file` that file."""
    tables = read_tables(spark, folder, ENTITIES, with_position, with_file)
    contracts = load_contracts(read_table(spark, folder, CONTRACT_TABLE), ENTITIES)
    return tables, contracts
