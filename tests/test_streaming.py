"""Streams end equal to the batch result and survive restarts.  Rows are
made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date


from qualitylake.streaming.revenue_stream import eligible_lines, read_revenue, start_revenue_stream
from qualitylake.streaming.validate_stream import read_stream_quarantine, read_stream_silver, start_validation_stream

from .helpers import AS_OF, D, ITEMS_SCHEMA, ORDERS_SCHEMA, T, shop_contracts


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_validation_stream_restarts_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    source, out, ck = f"{base}/source", f"{base}/out", f"{base}/ck"
    contract = shop_contracts()["orders"]
    first = [("O1", "S1", "paid", D, T), ("O2", "S1", "Paid", D, T)]
    second = [("O3", None, "paid", date(2026, 7, 2), T), ("O1", "S1", "paid", D, T)]
    schema = spark.createDataFrame([], ORDERS_SCHEMA).schema
    _append(spark, first, ORDERS_SCHEMA, source)
    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        start_validation_stream(stream, contract, as_of=AS_OF, output=out, checkpoint=ck).awaitTermination()
        if _ == 0:
            _append(spark, second, ORDERS_SCHEMA, source)
    got = sorted((r.record_id, r.rule_id) for r in read_stream_quarantine(spark, out).collect())
    assert got == [("O2", "orders_status_accepted_values"), ("O3", "orders_order_date_not_future"),
                   ("O3", "orders_store_id_not_null")]
    assert sorted(r.order_id for r in read_stream_silver(spark, out).collect()) == ["O1", "O1"]


def test_revenue_stream_withdraws_ids_repeated_across_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-rev-")
    source, out, ck = f"{base}/source", f"{base}/out", f"{base}/ck"
    contract = shop_contracts()["items"]
    orders = spark.createDataFrame([("O1", date(2026, 6, 1), "paid"), ("O2", date(2026, 6, 2), "created")],
                                   "order_id string, order_date date, order_status string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    schema = spark.createDataFrame([], ITEMS_SCHEMA).schema
    batches = [
        [("I1", "O1", "P1", 2, 1.25), ("I2", "O1", "P1", 1, 10.0), ("I3", "O2", "P1", 1, 5.0)],
        [("I2", "O1", "P1", 1, 10.0), ("I4", "O1", "P9", 1, 3.0), ("I5", "O1", "P1", 0, 3.0)],
        [("I6", "O1", "P1", 1, 0.1), ("I2", "O1", "P1", 1, 10.0), (None, "O1", "P1", 1, 1.0)],
        [("I7", "O1", "P1", 4, 0.125), ("I8", "O9", "P1", 1, 1.0), ("I9", "O1", "P1", 1, 7.0), ("I9", "O1", "P1", 0, 7.0)],
    ]
    for rows in batches:
        _append(spark, rows, ITEMS_SCHEMA, source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        lines = eligible_lines(stream, contract, orders, products, as_of=AS_OF)
        start_revenue_stream(lines, output=out, checkpoint=ck).awaitTermination()
    got = [(r.order_date, r.revenue) for r in read_revenue(spark, out).collect()]
    assert got == [(date(2026, 6, 1), 3.1)]  # 2 x 1.25, 0.1 and 4 x 0.125


def test_revenue_stream_keeps_earlier_lines_in_files_only(spark):
    base = tempfile.mkdtemp(prefix="stream-files-")
    orders = spark.createDataFrame([("O1", date(2026, 6, 1), "paid")], "order_id string, order_date date, order_status string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    schema = spark.createDataFrame([], ITEMS_SCHEMA).schema
    for i in range(3):
        _append(spark, [(f"I{i}", "O1", "P1", 1, 2.0), ("I0", "O1", "P1", 1, 2.0)], ITEMS_SCHEMA, f"{base}/source")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/source")
    lines = eligible_lines(stream, shop_contracts()["items"], orders, products, as_of=AS_OF)
    start_revenue_stream(lines, output=f"{base}/out", checkpoint=f"{base}/ck").awaitTermination()
    assert [r.revenue for r in read_revenue(spark, f"{base}/out").collect()] == [4.0]
    assert "state" not in os.listdir(f"{base}/ck")
