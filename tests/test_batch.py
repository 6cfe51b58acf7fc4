"""Whole runs on generated retail tables: outputs, reruns, replays and the gate."""

from __future__ import annotations

import dataclasses
import tempfile

import pytest
from pyspark.sql import functions as F

from qualitylake.contracts import load_contracts
from qualitylake.operators import synthetic as SYN
from qualitylake.operators.validate import QUARANTINE_SCHEMA
from qualitylake.plans import batch as B
from qualitylake.retail import jobs, model
from qualitylake.sources.lake import Lake, MissingRunError
from qualitylake.sources.tables import read_table

from .conftest import data_dir
from .helpers import AS_OF


@pytest.fixture(scope="module")
def setup(spark):
    contracts = load_contracts(read_table(spark, data_dir("sf0.001"), model.CONTRACT_TABLE), model.ENTITIES)
    clean = SYN.generate_tables(spark, 300, seed=11, as_of=AS_OF, stores=8)
    dirty = {k: v.drop("defect") for k, v in SYN.inject_defects(clean, 0.1, seed=11, as_of=AS_OF).items()}
    lake = Lake(spark, tempfile.mkdtemp(prefix="batch-test-"))
    return contracts, dirty, lake


def options(run_id, **kw):
    return dataclasses.replace(jobs.run_options(run_id, enforce_gate=False), **kw)


def test_run_writes_every_output(spark, setup):
    contracts, dirty, lake = setup
    meta = B.run_batch(spark, lake, dirty, contracts, options("run-a")).collect()[0]
    assert meta.raw_records == meta.silver_records + meta.invalid_records
    raw_total = sum(df.count() for df in dirty.values())
    assert meta.raw_records == raw_total
    silver_total = sum(lake.read_parquet("silver", n, run_id="run-a").count() for n in model.ENTITIES)
    assert silver_total == meta.silver_records
    pq = lake.read_parquet("quarantine", "parquet", run_id="run-a")
    csv = lake.read_csv(QUARANTINE_SCHEMA, "quarantine", "csv", run_id="run-a")
    assert pq.count() > 0 and pq.exceptAll(csv).count() == 0 and csv.exceptAll(pq).count() == 0
    counts = lake.read_mart("invalid_record_counts", "run-a")
    assert counts.agg(F.sum("invalid_records")).first()[0] == pq.count()
    for m in model.MART_NAMES:
        parquet = lake.read_mart(m, "run-a")
        back = lake.read_mart_csv(m, "run-a", parquet.schema)
        assert parquet.exceptAll(back).count() == 0 and back.exceptAll(parquet).count() == 0
    gate = lake.read_mart("data_quality_pass_fail_summary", "run-a")
    gate_json = lake.read_json(gate.schema, "json", "data_quality_pass_fail_summary", run_id="run-a")
    assert gate_json.collect() == gate.collect()
    assert lake.read_parquet("lineage", run_id="run-a").count() == 26
    assert lake.read_parquet("quality", "rule_summary", run_id="run-a").count() == 81
    days = lake.read_mart("revenue_by_day", "run-a").agg(F.sum("revenue")).first()[0]
    channels = lake.read_mart("revenue_by_channel", "run-a").agg(F.sum("revenue")).first()[0]
    assert abs(days - channels) < 0.01 * 100
    assert spark.table("gold.revenue_by_day").count() == lake.read_mart("revenue_by_day", "run-a").count()


def test_failed_rerun_leaves_published_tables(spark, setup):
    contracts, dirty, lake = setup
    B.run_batch(spark, lake, dirty, contracts, options("run-d"))
    before = {n: spark.table(n).collect() for n in ("silver.stores", "gold.revenue_by_day")}
    fewer = {**dirty, "shop_orders": dirty["shop_orders"].limit(20)}
    strict = options("run-d", enforce_gate=True,
                     settings=dataclasses.replace(jobs.run_options().settings, max_invalid_rate=0.0))
    with pytest.raises(B.QualityGateError):
        B.run_batch(spark, lake, fewer, contracts, strict)
    assert lake.read_mart("revenue_by_day", "run-d").count() < len(before["gold.revenue_by_day"])
    for name, rows in before.items():
        spark.catalog.refreshTable(name)
        assert sorted(spark.table(name).collect()) == sorted(rows)


def test_replaying_a_run_that_never_landed_fails(spark, setup):
    contracts, _, lake = setup
    with pytest.raises(MissingRunError):
        B.revalidate_run(spark, lake, contracts, options("never"))
