"""Retail stream jobs: order headers validated as they arrive, and daily
revenue kept current while order lines arrive.

`source` is a folder that receives Parquet files over time; each micro-batch
takes up to `files_per_batch` new files.  `output` holds the results and the
checkpoint, so running a job again on the same `output` resumes where the
last run stopped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..contracts import BatchContract, load_contracts
from ..plans.silver import build_silver
from ..sources.tables import read_table, read_tables
from ..streaming.revenue_stream import eligible_lines, read_revenue, start_revenue_stream
from ..streaming.validate_stream import read_stream_quarantine, start_validation_stream
from . import model


def _stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def validate_orders_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str,
    *,
    as_of: date = model.DEFAULT_AS_OF,
    files_per_batch: int = 1,
) -> DataFrame:
    """Validate order headers arriving in `source` by their row rules; return
    every violation written so far.  Passing rows are appended to silver."""
    contracts = load_contracts(read_table(spark, folder, model.CONTRACT_TABLE), model.ENTITIES)
    query = start_validation_stream(
        _stream(spark, source, files_per_batch), contracts[model.ORDERS], as_of=as_of,
        output=f"{output}/data", checkpoint=f"{output}/checkpoint",
    )
    query.awaitTermination()
    return read_stream_quarantine(spark, f"{output}/data").select(
        "record_id", "rule_id", "rule_name", "severity", "rejection_reason"
    )


def revenue_by_day_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str,
    *,
    as_of: date = model.DEFAULT_AS_OF,
    files_per_batch: int = 1,
) -> DataFrame:
    """Daily revenue of order lines arriving in `source`, judged against the
    validated orders and products of `folder`; returns the current result."""
    others = [e for e in model.ENTITIES if e != model.ITEMS]
    tables = read_tables(spark, folder, others)
    contracts = load_contracts(read_table(spark, folder, model.CONTRACT_TABLE), model.ENTITIES)
    static = BatchContract(tuple(e for e in contracts.entities if e.name != model.ITEMS))
    silver = build_silver(tables, static, run_id="stream", as_of=as_of, freshness_target=None)
    try:
        for name in (model.ORDERS, "products"):
            silver.silver(name).write.mode("overwrite").parquet(f"{output}/static/{name}")
    finally:
        silver.release()
    orders = spark.read.parquet(f"{output}/static/{model.ORDERS}")
    products = spark.read.parquet(f"{output}/static/products")
    lines = eligible_lines(_stream(spark, source, files_per_batch), contracts[model.ITEMS], orders, products,
                           as_of=as_of)
    query = start_revenue_stream(lines, output=f"{output}/data", checkpoint=f"{output}/checkpoint")
    query.awaitTermination()
    return read_revenue(spark, f"{output}/data")
