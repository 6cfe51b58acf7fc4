"""Contracts, presence, profiles and generated data.  Rows are made up for
the tests."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from qualitylake.contracts import contracts_from_rows
from qualitylake.operators import quality as Q
from qualitylake.operators import synthetic as SYN
from qualitylake.operators.profile import column_profile
from qualitylake.plans.silver import build_silver

from .helpers import AS_OF, col, shop_contracts, shop_tables


def test_entities_are_ordered_parents_first_and_cycles_refused():
    order = shop_contracts().names
    assert order.index("stores") < order.index("orders") < order.index("items")
    assert order.index("products") < order.index("items")
    rows = [col("a", "id", 1, "string", pk=True), col("a", "b_id", 2, "string", ref=("b", "id")),
            col("b", "id", 1, "string", pk=True), col("b", "a_id", 2, "string", ref=("a", "id"))]
    with pytest.raises(ValueError):
        contracts_from_rows(rows)


def test_missing_column_fails_presence_and_skips_its_rules(spark):
    tables = shop_tables(spark, stores=[("S1", "north"), ("S2", None)])
    tables["stores"] = tables["stores"].drop("region")
    contracts = shop_contracts()
    presence = {r.rule_id: (r.present, r.failed_records, r.status)
                for r in Q.check_schema_present(spark, tables, list(contracts.entities)).collect()}
    assert presence["stores_region_schema_present"] == (False, 2, "fail")
    assert presence["stores_store_id_schema_present"] == (True, 0, "pass")
    result = build_silver(tables, contracts, run_id="r", as_of=AS_OF)
    assert result.quarantine().where(F.col("entity") == "stores").count() == 0
    summary = {r.rule_id: r.failed_records for r in result.rule_summary().collect()}
    assert summary["stores_region_schema_present"] == 2
    assert "stores_region_not_null" not in summary
    result.release()


def test_gate_passes_at_the_limit_and_on_empty_batches(spark):
    counts = spark.createDataFrame([("a", 100, 12)], "entity string, raw_records bigint, invalid_records bigint")
    row = Q.quality_gate(counts, 0.12, None).collect()[0]
    assert (row.status, row.passed, row.invalid_rate) == ("pass", True, 0.12)
    empty = spark.createDataFrame([], "entity string, raw_records bigint, invalid_records bigint")
    row = Q.quality_gate(empty, 0.12, None).collect()[0]
    assert (row.passed, row.invalid_rate, row.total_records) == (True, 0.0, 0)


def test_freshness_warns_without_dropping(spark):
    df = spark.createDataFrame([(date(2026, 6, 28),), (None,)], "order_date date")
    assert Q.check_freshness(df, "orders", "order_date", AS_OF, 3).collect()[0].status == "pass"
    df = spark.createDataFrame([(date(2026, 6, 27),)], "order_date date")
    row = Q.check_freshness(df, "orders", "order_date", AS_OF, 3).collect()[0]
    assert (row.status, row.failed_records, row.severity) == ("fail", 1, "warning")
    empty = spark.createDataFrame([], "order_date date")
    assert Q.check_freshness(empty, "orders", "order_date", AS_OF, 3).count() == 0


def test_profile_counts_text_exactly_and_nan_once(spark):
    df = spark.createDataFrame([("north", float("nan")), ("North", float("nan")), (" north", 1.0), (None, None)],
                               "region string, price double")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count)
           for r in column_profile({"t": df}).collect()}
    assert got == {"region": (4, 1, 3), "price": (4, 1, 2)}


def test_generated_tables_do_not_depend_on_partitioning(spark):
    a = SYN.generate_tables(spark, 300, seed=3, as_of=AS_OF)
    b = {k: v.repartition(7) for k, v in SYN.generate_tables(spark, 300, seed=3, as_of=AS_OF).items()}
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0
    items = a["order_items"]
    assert items.groupBy("order_item_id").count().where("count > 1").count() == 0
    assert items.join(a["shop_orders"], "order_id", "left_anti").count() == 0
    assert items.join(a["products"], "product_id", "left_anti").count() == 0


def test_every_planted_defect_is_caught(spark):
    contracts_rows = [
        col("channels", "channel", 1, "string", pk=True, accepted=["web", "mobile", "marketplace", "store"]),
        col("channels", "description", 2, "string"),
        col("customers", "customer_id", 1, "string", pk=True),
        col("products", "product_id", 1, "string", pk=True),
        col("products", "base_price", 2, "float", lo=0.01, hi=5000.0),
        col("stores", "store_id", 1, "string", pk=True),
        col("stores", "region", 2, "string", accepted=["north", "central", "south", "online"]),
        col("shop_orders", "order_id", 1, "string", pk=True),
        col("shop_orders", "customer_id", 2, "string", ref=("customers", "customer_id")),
        col("shop_orders", "store_id", 3, "string", ref=("stores", "store_id")),
        col("shop_orders", "channel", 4, "string", accepted=["web", "mobile", "marketplace", "store"]),
        col("shop_orders", "order_status", 5, "string",
            accepted=["created", "paid", "shipped", "cancelled", "refunded"]),
        col("shop_orders", "order_date", 6, "date"),
        col("order_items", "order_item_id", 1, "string", pk=True),
        col("order_items", "order_id", 2, "string", ref=("shop_orders", "order_id")),
        col("order_items", "product_id", 3, "string", ref=("products", "product_id")),
        col("order_items", "quantity", 4, "integer", lo=1, hi=100),
        col("order_items", "unit_price", 5, "float", lo=0.01, hi=5000.0),
    ]
    contracts = contracts_from_rows(contracts_rows)
    # Enough stores that a 30% share plants at least one bad store.
    clean = SYN.generate_tables(spark, 400, seed=5, as_of=AS_OF, stores=40)
    before = build_silver(clean, contracts, run_id="r", as_of=AS_OF)
    assert before.quarantine().count() == 0
    before.release()
    dirty = SYN.inject_defects(clean, 0.3, seed=5, as_of=AS_OF)
    planted = {r.defect for t in dirty.values() for r in t.where(F.col("defect").isNotNull()).select("defect").collect()}
    assert planted == {k for k, _ in SYN.DEFECTS}
    result = build_silver(dirty, contracts, run_id="r", as_of=AS_OF)
    caught = set()
    for v in result.entities.values():
        for r in v.flagged.where(F.col("defect").isNotNull()).select(
                "defect", F.explode("__ql_violations.rule_id").alias("rule_id")).collect():
            if SYN.CATCHING_RULE[r.defect] == r.rule_id:
                caught.add(r.defect)
    assert caught == {k for k, _ in SYN.DEFECTS}
    result.release()
