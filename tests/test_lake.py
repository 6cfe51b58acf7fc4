"""Sinks and run folders: round trips, reruns, isolation and the catalog.
Rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from qualitylake.operators.validate import QUARANTINE_SCHEMA
from qualitylake.sources.lake import Lake, MissingRunError


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))


def quarantine_rows():
    at = datetime(2026, 7, 1, 12, 0, 0, 123456)
    return [
        ("run-1", "orders", "O1", 0, "r1", "null check", "error", "a, \"quoted\" reason", at,
         '{"a": "x,y", "b": "line1\nline2", "c": "größe 東京"}', "raw"),
        ("run-1", "orders", None, None, "r2", "null check", "error", "", None, "", "raw"),
        ("run-1", "orders", "", 3, "r3", "x", "error", None, at, None, "silver"),
    ]


def test_csv_round_trip_keeps_text_nulls_and_empty_strings(spark, lake):
    df = spark.createDataFrame(quarantine_rows(), QUARANTINE_SCHEMA)
    lake.write_csv(df, "quarantine", "csv", run_id="run-1")
    back = lake.read_csv(QUARANTINE_SCHEMA, "quarantine", "csv", run_id="run-1")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_empty_outputs_still_write_files(spark, lake):
    empty = spark.createDataFrame([], QUARANTINE_SCHEMA)
    lake.write_parquet(empty, "quarantine", "parquet", run_id="run-1")
    lake.write_csv(empty, "quarantine", "csv", run_id="run-1")
    assert lake.read_parquet("quarantine", "parquet", run_id="run-1").count() == 0
    assert lake.read_csv(QUARANTINE_SCHEMA, "quarantine", "csv", run_id="run-1").count() == 0


def test_rerun_replaces_only_its_run_and_ids_stay_text(spark, lake):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v bigint")
    lake.land_raw({"t": rows}, "007")
    lake.land_raw({"t": rows}, "run-1")
    lake.land_raw({"t": rows.where(F.col("k") == "b")}, "run-1")
    assert lake.scan_raw("t", "run-1").count() == 1
    again = lake.scan_raw("t", "007")
    assert again.count() == 3 and {r.run_id for r in again.collect()} == {"007"}
    every = lake.scan_all_runs("raw", "t", rows.schema)
    assert dict(every.groupBy("run_id").count().collect()) == {"007": 3, "run-1": 1}


def test_missing_run_is_an_error(spark, lake):
    with pytest.raises(MissingRunError):
        lake.scan_raw("t", "never")


def test_stored_tables_are_compact(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="compact-"))
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    parquet, csv = lake.write_parquet(rows, "t", run_id="1"), lake.write_csv(rows, "c", run_id="1", compression="gzip")
    assert [f for f in os.listdir(parquet) if f.endswith(".zstd.parquet")]
    assert [f for f in os.listdir(csv) if f.endswith(".csv.gz")]
    assert [tuple(r) for r in lake.read_csv(rows.schema, "c", run_id="1").collect()] == [("a", 1)]
