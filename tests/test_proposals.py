"""Contracts proposed from data, and customers who come back, on made-up rows."""

from __future__ import annotations

import random
from datetime import date

import pytest

from qualitylake.operators.marts import customer_retention


def test_customers_who_come_back(spark):
    rows = [("a", date(2025, 12, 31), 1, 1.005), ("a", date(2026, 2, 1), 2, 1.0), ("b", date(2025, 12, 1), 1, 2.0),
            ("b", date(2025, 12, 2), 1, 2.0), ("c", date(2026, 2, 28), 3, 1.0), (None, date(2026, 2, 3), 1, 0.5)]
    got = customer_retention(spark.createDataFrame(rows, "customer_id string, order_date date, quantity long, unit_price double"))
    assert sorted(map(tuple, got.collect())) == [
        (date(2025, 12, 1), 0, 2, 2, 1.0, 5.01), (date(2025, 12, 1), 2, 2, 1, 0.5, 2.0), (date(2026, 2, 1), 0, 2, 2, 1.0, 3.5)]
