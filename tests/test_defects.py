"""Tracing, drift, formats, repair, impact and current tables, on small made-up
rows with odd ones and by laws that hold on any table."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from qualitylake.contracts import contracts_from_rows
from qualitylake.functions.expressions import ROW_INDEX, SOURCE_FILE
from qualitylake.operators.drift import MissingColumnsError, schema_drift
from qualitylake.operators.patterns import check_pattern
from qualitylake.plans.current import fold_runs, validate_runs
from qualitylake.plans.impact import moved_rows
from qualitylake.plans.repair import repair_batch
from qualitylake.plans.silver import build_silver
from qualitylake.retail import jobs
from qualitylake.sources.lake import Lake
from qualitylake.sources.tables import read_table

from .conftest import data_dir
from .helpers import AS_OF, D, T, col, left_joins, shop_contracts, shop_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejected_rows_add_up_to_gate_and_quarantine(spark, scale):
    folder = data_dir(scale)
    got = jobs.trace_rejected_rows(spark, folder)
    totals = got.agg(F.count("*"), F.sum(F.size("rule_ids")), F.count_distinct("source_file", "row_index")).first()
    invalid = jobs.quality_gate(spark, folder).first().invalid_records
    assert tuple(totals) == (invalid, jobs.quarantine_records(spark, folder).count(), invalid)
    raw = jobs.row_identity(spark, folder).select("source_file", "row_index", F.col("order_item_id").alias("found"))
    items = got.where("entity = 'order_items'")
    assert items.join(raw, ["source_file", "row_index"]).where("found <=> record_id").count() == items.count() > 0


def test_rejected_rows_are_found_again_in_a_table_of_many_files(spark):
    folder = tempfile.mkdtemp(prefix="many-files-")
    rows = [(f"I{i}", "O1", "P1", i % 5, 1.0) for i in range(40)] + [("I7", "O1", "P1", 1, 1.0)] * 2
    shop_tables(spark, items=rows)["items"].repartition(6).write.parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items").select(
        "*", F.col("_metadata.row_index").alias(ROW_INDEX), F.col("_metadata.file_path").alias(SOURCE_FILE))
    tables = shop_tables(spark)
    v = build_silver({**tables, "items": stored}, shop_contracts(), run_id="r", as_of=AS_OF).entities["items"]
    got = {(r.source_file, r.row_index): r for r in v.rejected_rows().collect()}
    by_place = {(r[SOURCE_FILE], r[ROW_INDEX]): r.item_id for r in stored.collect()}
    assert len(by_place) == 42 and len({f for f, _ in by_place}) > 1
    assert all(by_place[place] == r.record_id for place, r in got.items())
    assert sorted(r.record_id for r in got.values()) == sorted([f"I{i}" for i in range(0, 40, 5)] + ["I7"] * 3)


def test_schema_drift_counts_lost_values_and_strict_mode_names_columns(spark):
    tables = shop_tables(spark)
    tables["items"] = spark.createDataFrame([("I1", "O1", "3", "x", 1), ("I2", "O1", "3 pcs", "", 2), ("I3", None, None, None, 3)],
                                            "item_id string, order_id string, quantity string, unit_price string, `a.b` int")
    got = {(r.entity, r.column_name): (r.declared_type, r.found_type, r.status, r.lost_values)
           for r in schema_drift(tables, shop_contracts()).collect()}
    assert got["items", "quantity"] == ("bigint", "string", "type changed", 1)
    assert got["items", "unit_price"] == ("double", "string", "type changed", 2)
    assert got["items", "product_id"] == ("string", None, "missing", 0)
    assert got["items", "a.b"] == (None, "int", "extra", 0)
    assert sum(v[2] == "ok" for v in got.values()) == len(got) - 4 == 11
    tables["stores"] = tables["stores"].drop("region")
    with pytest.raises(MissingColumnsError, match=r"stores\.region, items\.product_id"):
        schema_drift(tables, shop_contracts(), strict=True)


def test_formats_match_whole_values_and_reach_references(spark):
    rows = [col("parents", "id", 1, "string", pk=True) | {"pattern": "^P-[0-9]+$"}, col("children", "id", 1, "string", pk=True),
            col("children", "parent", 2, "string", ref=("parents", "id"))]
    parents = spark.createDataFrame([("P-1",), ("P-1 ",), ("P-1\n",), ("p-1",), ("P-١",), ("",), (None,)], "id string")
    children = spark.createDataFrame([("C1", "P-1"), (None, "P-x"), ("C3", None)], "id string, parent string")
    got = check_pattern({"parents": parents, "children": children}, contracts_from_rows(rows))
    assert sorted((r.entity, r.record_id or "-") for r in got.collect()) == sorted(
        [("parents", v) for v in ("P-1 ", "P-1\n", "p-1", "P-١")] + [("parents", "-"), ("children", "-")])


def repaired(spark, tables):
    done = repair_batch(tables, shop_contracts())
    return {n: r.rows for n, r in done.items()}, {n: sorted(map(tuple, r.changes.collect())) for n, r in done.items()}


def test_repair_mends_only_what_has_one_meaning(spark):
    stores = [("S1", "NORTH "), ("s2", "nörth"), ("S2", "north"), ("S3", None), (" S3", "east")]
    orders = [("O1", "s1 ", "Paid", D, T), ("O1", "S1", "paid", D, T), ("O2", "S2 ", "paid", D, T), ("o2", "S3", " shipped", D, T), ("O4", "X", "", D, T)]
    items = [("I1", "o1", "P1", 1, float("nan")), ("I1", "O1", "P1", 1, float("nan")), ("I2", "O2 ", "p1", 1, None)]
    rows, changes = repaired(spark, shop_tables(spark, stores=stores, orders=orders, items=items))
    assert changes["stores"] == [("stores", "S1", "region", "NORTH ", "north")]
    # "S2 " could mean s2 or S2, and "O2 " either of O2 and o2
    assert changes["orders"] == [("orders", "O1", "status", "Paid", "paid"), ("orders", "O1", "store_id", "s1 ", "S1"),
                                 ("orders", "o2", "status", " shipped", "shipped")]
    assert changes["items"] == [("items", "I1", "order_id", "o1", "O1"), ("items", "I2", "product_id", "p1", "P1")]
    assert {n: df.count() for n, df in rows.items()} == {"stores": 5, "products": 1, "orders": 4, "items": 2}
    again, none = repaired(spark, rows)
    assert not any(none.values()) and all(again[n].exceptAll(rows[n]).isEmpty() and again[n].count() == rows[n].count() for n in rows)


def test_repaired_batch_never_has_fewer_valid_rows(spark):
    for r in jobs.repair_batch(spark, data_dir("odd")).collect():
        assert r.silver_after >= r.silver_before and r.raw_records - r.dropped_copies >= r.silver_after


def test_unchanged_contracts_move_no_row(spark):
    folder = data_dir("sf0.001")
    one, other = (jobs.silver_result(spark, folder, with_file=True) for _ in range(2))
    assert moved_rows(one, other).isEmpty()


def test_moved_rows_are_found_without_exchanging_rejected_rows(spark):
    # prices made up so that each contract rejects rows on both sides of a bitmap's border
    price = F.when(F.col("id") % 7 == 0, 6000.0).when(F.col("id") % 5 == 0, 800.0).when(F.col("id") % 3 == 0, 0.05).otherwise(10.0)
    folder = tempfile.mkdtemp(prefix="moved-")
    spark.range(0, 70000, 1, 2).select(F.format_string("P%d", "id").alias("product_id"), price.alias("base_price")).write.parquet(f"{folder}/products.parquet")
    tables = {"products": read_table(spark, folder, "products", with_position=True, with_file=True)}
    one, other = (build_silver(tables, contracts_from_rows([col("products", "product_id", 1, "string", pk=True), col("products", "base_price", 2, "float", lo=lo, hi=hi)],
                                                           ["products"]), run_id="r", as_of=AS_OF) for lo, hi in ((0.1, 5000.0), (0.01, 700.0)))
    moved = moved_rows(one, other)
    got = {(r.change, int(r.record_id[1:])) for r in moved.select("change", "record_id").collect()}
    ids = [i for i in range(70000) if i % 7]
    assert got == {("newly_invalid", i) for i in ids if i % 5 == 0} | {("newly_valid", i) for i in ids if i % 5 and i % 3 == 0}
    assert moved.count() == len(got)
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Left" in line]
    assert joins and all("rightHint=(strategy=broadcast)" in j for j in joins)


def test_every_orphan_has_a_cause(spark):
    folder = data_dir("odd")
    orphans = jobs.orphan_cascade(spark, folder).select("entity", "record_id").distinct().count()
    impact = jobs.defect_impact(spark, folder)
    assert impact.agg(F.sum("orphaned_records")).first()[0] >= orphans > 0
    failed = jobs.rule_summary(spark, folder).where("failed_records > 0 and severity = 'error'").select("entity", "rule_id", "failed_records")
    assert sorted(map(tuple, impact.select("entity", "rule_id", "failed_records").collect())) == sorted(map(tuple, failed.collect()))


def test_current_table_is_the_same_in_any_order_of_runs(spark):
    second = datetime(2026, 6, 30, 13)
    rows = [("r1", "O1", "S1", "created", D, T), ("r1", "O2", "S1", "paid", D, T), ("r1", "O3", "S1", "paid", D, T), ("r1", "O3", "S1", "paid", D, T),
            ("r2", "O1", "S1", "paid", D, second), ("r2", "O2", "S9", "paid", D, second), ("r3", "O1", "S1", "lost", D, T), ("r3", "O3", "S1", "paid", date(2026, 6, 1), T)]
    runs = spark.createDataFrame(rows, "run string, order_id string, store_id string, status string, order_date date, created_at timestamp_ntz")
    expected = [("O1", "r2"), ("O2", "r1"), ("O3", "r3")]
    for order in (["r1", "r2", "r3"], ["r3", "r1", "r2", "r1"]):
        lake = Lake(spark, tempfile.mkdtemp(prefix="current-"))
        for run in order:
            tables = shop_tables(spark) | {"orders": runs.where(F.col("run") == run)}
            now = fold_runs(lake, validate_runs(tables, shop_contracts(), "orders", "run", as_of=AS_OF), "orders", "order_id")
        assert sorted((r.order_id, r.run_id) for r in now.collect()) == expected
    together = validate_runs(shop_tables(spark) | {"orders": runs}, shop_contracts(), "orders", "run", as_of=AS_OF)
    lake = Lake(spark, tempfile.mkdtemp(prefix="current-"))
    assert lake.read_current("orders") is None
    assert sorted((r.order_id, r.run_id) for r in fold_runs(lake, together, "orders", "order_id").collect()) == expected


def test_repair_compares_only_rows_with_repeated_or_missing_keys(spark):
    stores = [("S1", "north"), ("S1", "North"), ("S1", "south"), (None, "north"), (None, "north"), ("S2", "north")]
    orders = [("O1", "s1 ", "paid", D, T), ("O2", "S2", "paid", D, T)]
    tables = shop_tables(spark, stores=stores, orders=orders)
    mended = repair_batch(tables, shop_contracts())
    got = sorted(((r.store_id or "", r.region) for r in mended["stores"].rows.collect()))
    assert got == [("", "north"), ("S1", "north"), ("S1", "south"), ("S2", "north")]
    assert sorted((r.order_id, r.store_id) for r in mended["orders"].rows.collect()) == [("O1", "S1"), ("O2", "S2")]
    joins = left_joins(mended["orders"].rows)
    assert joins and all("rightHint=(strategy=broadcast)" in j for j in joins)
