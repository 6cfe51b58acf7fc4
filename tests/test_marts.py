"""Marts, rounding, top-k ties and anomalies on made-up rows."""

from __future__ import annotations

from datetime import date

import pytest

from qualitylake.operators import marts as M

LINES = "order_id string, order_date date, channel string, store_id string, region string, " \
        "product_id string, category string, quantity bigint, unit_price double, order_status string"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_revenue_is_exact_and_rounded_half_away_from_zero(spark):
    d = date(2026, 6, 1)
    rows = [("O1", d, "web", "S1", "north", "P1", "home", 3, 0.1, "paid")] * 10
    df = lines(spark, rows)
    got = M.revenue_by_day(df).collect()
    assert got[0].revenue == 3.0


def test_average_order_value_rounds_exact_mean(spark):
    d = date(2026, 6, 1)
    # Orders of 0.01, 0.01 and 0.02: exact mean 0.01333..., and 0.005 cases round up.
    rows = [("O1", d, "web", "S1", None, "P1", None, 1, 0.01, "paid"),
            ("O2", d, "web", "S1", None, "P1", None, 1, 0.01, "paid"),
            ("O3", d, "web", "S1", None, "P1", None, 1, 0.02, "paid")]
    got = M.average_order_value(lines(spark, rows)).collect()[0]
    assert (got.metric, got.value, got.order_count) == ("average_order_value", 0.01, 3)
    half = [("O1", d, "web", "S1", None, "P1", None, 1, 0.01, "paid"),
            ("O2", d, "web", "S1", None, "P1", None, 1, 0.02, "paid")]
    assert M.average_order_value(lines(spark, half)).collect()[0].value == 0.02


def test_average_order_value_of_nothing_is_zero(spark):
    got = M.average_order_value(lines(spark, [])).collect()
    assert [(r.value, r.order_count) for r in got] == [(0.0, 0)]


def test_top_products_ties_break_on_id(spark):
    d = date(2026, 6, 1)
    rows = [(f"O{i}", d, "web", "S1", "north", f"P{i:02d}", "home", 2, 5.0, "paid") for i in range(11, 0, -1)]
    top = M.top_products_by_quantity(lines(spark, rows), 10).collect()
    assert [r.product_id for r in top] == [f"P{i:02d}" for i in range(1, 11)]
    top = M.top_products_by_revenue(lines(spark, rows), 10).collect()
    assert [r.product_id for r in top] == [f"P{i:02d}" for i in range(1, 11)]


def test_anomaly_uses_sample_deviation(spark):
    days = spark.createDataFrame(
        [(date(2026, 6, i + 1), v) for i, v in enumerate([100.0, 105.0, 98.0, 102.0, 99.0, 10000.0])],
        "order_date date, revenue double")
    got = M.revenue_anomalies(days, 1.5).collect()
    assert len(got) == 1 and got[0].order_date == date(2026, 6, 6)
    assert got[0].zscore == pytest.approx(2.0412, abs=1e-4)


@pytest.mark.parametrize("values", [[100.0, 100.0, 100.0], [1.0, 1000.0]])
def test_no_anomaly_without_spread_or_days(spark, values):
    days = spark.createDataFrame([(date(2026, 6, i + 1), v) for i, v in enumerate(values)],
                                 "order_date date, revenue double")
    assert M.revenue_anomalies(days, 0.5).count() == 0


def test_star_join_keeps_lines_without_dimension_rows(spark):
    items = spark.createDataFrame([("I1", "O1", "P9", 2, 1.5)],
                                  "order_item_id string, order_id string, product_id string, quantity bigint, unit_price double")
    orders = spark.createDataFrame([("O1", "C1", "S9", "web", "paid", date(2026, 6, 1))],
                                   "order_id string, customer_id string, store_id string, channel string, order_status string, order_date date")
    products = spark.createDataFrame([("P1", "home")], "product_id string, category string")
    stores = spark.createDataFrame([("S1", "north")], "store_id string, region string")
    row = M.line_items(items, orders, products, stores).collect()[0]
    assert (row.category, row.region, row.line_revenue) == (None, None, 3.0)
    by_store = M.revenue_by_store(M.revenue_items(M.line_items(items, orders, products, stores))).collect()
    assert [(r.store_id, r.region, r.revenue) for r in by_store] == [("S9", None, 3.0)]


def test_customer_estimate_within_five_percent(spark):
    d = date(2026, 6, 1)
    rows = [(f"O{i}", f"C{i % 700}", d) for i in range(3000)] + [(f"G{i}", "C0", d) for i in range(1000)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date")
    got = M.approx_customers_by_day(orders).collect()[0]
    assert got.order_count == 4000
    assert abs(got.customers_estimate - 700) <= 0.05 * 700
