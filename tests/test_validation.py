"""Rule semantics on small made-up tables with odd rows."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

from pyspark.sql import functions as F

from qualitylake.functions import rules as R
from qualitylake.operators.coerce import coerce_types
from qualitylake.plans.silver import SINGLE_PASS, TRANSITIVE, build_silver, first_pass

from .helpers import AS_OF, D, T, left_joins, shop_contracts, shop_tables


def violations_by_record(v):
    out = {}
    for r in v.violations().collect():
        out.setdefault(r.record_id, []).append(r.rule_id)
    return {k: sorted(x) for k, x in out.items()}


def test_range_bounds_null_and_nan(spark):
    items = [
        ("I0", "O1", "P1", 0, 10.0),
        ("I1", "O1", "P1", 1, 0.01),
        ("I2", "O1", "P1", 100, 5000.0),
        ("I3", "O1", "P1", 101, 5000.01),
        ("I4", "O1", "P1", None, float("nan")),
        ("I5", "O1", "P1", 5, 0.0),
    ]
    tables = shop_tables(spark, items=items)
    v = first_pass(tables, shop_contracts(), "items", run_id=None, as_of=AS_OF, kinds=R.ROW_KINDS)
    got = violations_by_record(v)
    assert got == {
        "I0": ["items_quantity_min_value"],
        "I3": ["items_quantity_max_value", "items_unit_price_max_value"],
        "I4": ["items_quantity_not_null", "items_unit_price_max_value"],
        "I5": ["items_unit_price_min_value"],
    }


def test_messages_and_bounds_text(spark):
    items = [("I0", "O1", "P1", 0, -3.5), ("I1", "O1", "P1", 250, 9999.99)]
    v = first_pass(shop_tables(spark, items=items), shop_contracts(), "items", run_id=None, as_of=AS_OF,
                   kinds=R.ROW_KINDS)
    reasons = {(r.rule_id, r.rejection_reason) for r in v.violations().collect()}
    assert ("items_quantity_min_value", "quantity must be >= 1") in reasons
    assert ("items_unit_price_min_value", "unit_price must be >= 0.01") in reasons
    assert ("items_quantity_max_value", "quantity must be <= 100") in reasons
    assert ("items_unit_price_max_value", "unit_price must be <= 5000.0") in reasons


def test_accepted_values_are_exact(spark):
    orders = [
        ("O1", "S1", "Paid", D, T),
        ("O2", "S1", " shipped", D, T),
        ("O3", "S1", "", D, T),
        ("O4", "S1", None, D, T),
        ("O5", "S1", "paid", D, T),
    ]
    v = first_pass(shop_tables(spark, orders=orders), shop_contracts(), "orders", run_id=None, as_of=AS_OF,
                   kinds=(R.ACCEPTED, R.NOT_NULL))
    got = violations_by_record(v)
    assert got == {
        "O1": ["orders_status_accepted_values"],
        "O2": ["orders_status_accepted_values"],
        "O3": ["orders_status_accepted_values"],
        "O4": ["orders_status_not_null"],
    }
    reason = [r.rejection_reason for r in v.violations().collect() if r.record_id == "O1"][0]
    assert reason == "status must be one of ['paid', 'shipped', 'created']"


def test_future_dates_end_of_day(spark):
    orders = [
        ("O1", "S1", "paid", date(2026, 7, 1), datetime(2026, 7, 1, 23, 59, 59, 999999)),
        ("O2", "S1", "paid", date(2026, 7, 2), datetime(2026, 7, 2, 0, 0, 0)),
        ("O3", "S1", "paid", None, None),
    ]
    v = first_pass(shop_tables(spark, orders=orders), shop_contracts(), "orders", run_id=None, as_of=AS_OF,
                   kinds=(R.NOT_FUTURE,))
    assert violations_by_record(v) == {"O2": ["orders_created_at_not_future", "orders_order_date_not_future"]}


def test_primary_key_flags_every_copy_and_never_null(spark):
    items = [
        ("I1", "O1", "P1", 1, 10.0),
        ("I1", "O1", "P1", 1, 10.0),
        ("I1", "O1", "P1", 2, 10.0),
        (None, "O1", "P1", 1, 10.0),
        (None, "O1", "P1", 1, 10.0),
        ("I2", "O1", "P1", 1, 10.0),
        ("I2 ", "O1", "P1", 1, 10.0),
    ]
    v = first_pass(shop_tables(spark, items=items), shop_contracts(), "items", run_id=None, as_of=AS_OF,
                   kinds=(R.UNIQUE, R.NOT_NULL))
    rows = v.violations().collect()
    unique = [r.record_id for r in rows if r.rule_id.endswith("_unique")]
    assert sorted(unique) == ["I1", "I1", "I1"]
    nulls = [r for r in rows if r.rule_id == "items_item_id_not_null"]
    assert len(nulls) == 2 and all(r.record_id is None for r in nulls)


def test_foreign_key_against_unvalidated_parent(spark):
    # O2's store is itself invalid (unknown region) but still a known key.
    stores = [("S1", "north"), ("S2", "west"), (None, "north")]
    orders = [("O1", "S1", "paid", D, T), ("O2", "S2", "paid", D, T), ("O3", "S9", "paid", D, T),
              ("O4", None, "paid", D, T)]
    v = first_pass(shop_tables(spark, stores=stores, orders=orders), shop_contracts(), "orders", run_id=None,
                   as_of=AS_OF, kinds=(R.FOREIGN_KEY,))
    rows = v.violations().collect()
    assert [(r.record_id, r.rule_id, r.rejection_reason) for r in rows] == [
        ("O3", "orders_store_id_fk", "store_id must exist in stores.store_id")
    ]


def _cascade(spark, mode):
    stores = [("S1", "north"), ("S2", "west")]
    orders = [("O1", "S1", "paid", D, T), ("O2", "S2", "paid", D, T)]
    items = [("I1", "O1", "P1", 1, 10.0), ("I2", "O2", "P1", 1, 10.0)]
    contracts = shop_contracts()
    edges = None if mode == TRANSITIVE else {("orders", "store_id"), ("items", "order_id"), ("items", "product_id")}
    return build_silver(shop_tables(spark, stores=stores, orders=orders, items=items), contracts,
                        run_id="r1", as_of=AS_OF, cascade=mode, cascade_edges=edges)


def test_cascade_transitive_carries_down(spark):
    result = _cascade(spark, TRANSITIVE)
    q = result.quarantine().where(F.col("source_layer") == "silver").collect()
    assert sorted((r.entity, r.record_id, r.rule_id) for r in q) == [
        ("items", "I2", "items_order_id_silver_fk"),
        ("orders", "O2", "orders_store_id_silver_fk"),
    ]
    assert [r.item_id for r in result.silver("items").collect()] == ["I1"]
    counts = {r.entity: (r.raw_records, r.invalid_records) for r in result.counts().collect()}
    assert counts == {"stores": (2, 1), "products": (1, 0), "orders": (2, 1), "items": (2, 1)}
    result.release()


def test_cascade_single_pass_keeps_grandchildren(spark):
    result = _cascade(spark, SINGLE_PASS)
    q = result.quarantine().where(F.col("source_layer") == "silver").collect()
    assert [(r.entity, r.record_id) for r in q] == [("orders", "O2")]
    assert sorted(r.item_id for r in result.silver("items").collect()) == ["I1", "I2"]
    result.release()


def test_orphan_and_range_rows_count_as_two_invalid_rows(spark):
    stores = [("S1", "north"), ("S2", "west")]
    orders = [("O1", "S1", "paid", D, T), ("O2", "S2", "paid", D, T)]
    items = [("I0", "O1", "P1", 0, 10.0), ("I1", "O2", "P1", 1, 10.0)]
    result = build_silver(shop_tables(spark, stores=stores, orders=orders, items=items), shop_contracts(),
                          run_id="r1", as_of=AS_OF)
    counts = {r.entity: r.invalid_records for r in result.counts().collect()}
    assert counts["items"] == 2
    result.release()


def test_payload_keeps_nulls_and_iso_text(spark):
    orders = [("O1", None, "paid", date(2026, 6, 1), datetime(2026, 6, 1, 8, 30, 0, 250000))]
    result = build_silver(shop_tables(spark, orders=orders), shop_contracts(), run_id="r1", as_of=AS_OF)
    row = [r for r in result.quarantine().collect() if r.entity == "orders"][0]
    payload = json.loads(row.original_payload)
    assert payload == {"order_id": "O1", "store_id": None, "status": "paid", "order_date": "2026-06-01",
                       "created_at": "2026-06-01T08:30:00.250000", "run_id": "r1"}
    assert row.run_id == "r1" and row.source_layer == "raw"
    result.release()


def test_coerce_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("I1", "O1", "P1", "abc", "1.5"), ("I2", "O1", "P1", "7", "2")],
                               "item_id string, order_id string, product_id string, quantity string, unit_price string")
    out = coerce_types(df, shop_contracts()["items"], "run-1")
    assert out.schema["quantity"].dataType.simpleString() == "bigint"
    rows = {r.item_id: r for r in out.collect()}
    assert rows["I1"].quantity is None and rows["I2"].quantity == 7
    assert rows["I1"].unit_price == 1.5 and rows["I1"].run_id == "run-1"


def test_silver_has_no_violations_left(spark):
    stores = [("S1", "north"), ("S2", "west")]
    orders = [("O1", "S1", "paid", D, T), ("O2", "S2", "bad", D, T), ("O1", "S1", "paid", D, T)]
    items = [("I1", "O1", "P1", 1, 10.0), ("I2", "O2", "P1", 1, float("nan")), ("I3", "O3", "P1", 1, 1.0)]
    contracts = shop_contracts()
    result = build_silver(shop_tables(spark, stores=stores, orders=orders, items=items), contracts,
                          run_id="r1", as_of=AS_OF)
    silver = {n: result.silver(n).drop("run_id") for n in contracts.names}
    again = build_silver(silver, contracts, run_id="r2", as_of=AS_OF)
    assert again.quarantine().count() == 0
    raw_total = sum(r.raw_records for r in result.counts().collect())
    silver_total = sum(df.count() for df in silver.values())
    invalid = sum(r.invalid_records for r in result.counts().collect())
    assert raw_total == silver_total + invalid
    assert not math.isnan(raw_total)
    result.release()
    again.release()


def test_rows_stay_in_place_while_their_keys_are_checked(spark):
    tables = shop_tables(spark, orders=[("O1", "S9", "paid", D, T)])
    items = build_silver(tables, shop_contracts(), run_id="r", as_of=AS_OF).entities["items"]
    joins = left_joins(items.tagged)
    assert len(joins) == 3 and all("rightHint=(strategy=broadcast)" in j for j in joins)
    assert [v.rule_id for v in items.violations().collect()] == ["items_order_id_silver_fk"]
