"""A full batch run and the replay of a stored run.

A run lands its raw tables, validates them, writes silver tables, the
quarantine, the rule summary and the gate, builds and writes the marts and
anomalies, records lineage, publishes to the catalog when the gate allows,
appends a ledger line and finally enforces the gate.  Every write replaces
only this run's directories, so a rerun of the same id replaces its outputs.
Downstream steps read what earlier steps wrote, which cuts the lineage of the
plans at each layer and lets a lost executor recompute from files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..concurrency import in_parallel
from ..config import QualitySettings
from ..contracts import BatchContract
from ..functions.expressions import ROW_INDEX
from ..operators import lineage as L
from ..operators import quality as Q
from ..operators import runs as RUNS
from ..operators.validate import INVALID, QUARANTINE_SCHEMA
from ..sources import catalog
from ..sources.lake import PARQUET_OPTIONS, Lake, MissingRunError
from .gold import build_gold
from .silver import TRANSITIVE, SilverResult, build_silver


class QualityGateError(RuntimeError):
    """The batch's invalid rate is above the allowed maximum."""


@dataclass(frozen=True)
class RunOptions:
    run_id: str
    environment: str | None = "local"
    as_of: date | None = None
    settings: QualitySettings = QualitySettings()
    enforce_gate: bool = True
    cascade: str | None = TRANSITIVE
    cascade_edges: frozenset | None = None
    freshness_target: tuple[str, str] | None = None
    mart_names: tuple[str, ...] = ()
    lineage: tuple[tuple[str, str], ...] = ()
    orders: str = "shop_orders"
    items: str = "order_items"


def _write_and_read(lake: Lake, df: DataFrame, *parts: str, run_id: str) -> DataFrame:
    lake.write_parquet(df, *parts, run_id=run_id)
    return lake.read_parquet(*parts, run_id=run_id)


def stored_once(lake: Lake, run_id: str):
    """Store an entity's tagged rows under the run, apart by validity, so that
    each output reads only its own part."""

    def store(df: DataFrame, name: str) -> DataFrame:
        path = lake.run_path("work", "tagged", name, run_id=run_id)
        df.write.mode("overwrite").options(**PARQUET_OPTIONS).partitionBy(INVALID).parquet(path)
        return lake.spark.read.schema(df.schema).parquet(path)

    return store


def read_landed(lake: Lake, names: list[str], run_id: str) -> dict[str, DataFrame]:
    """The landed tables of a run, each row with its position in its file.
    Fails if any table is missing; never creates raw data."""
    out = {}
    for n in names:
        df = lake.read_parquet("raw", n, run_id=run_id).drop("run_id")
        out[n] = df.select("*", F.col("_metadata.row_index").alias(ROW_INDEX))
    return out


def _counts_table(spark: SparkSession, silver: SilverResult) -> DataFrame:
    """Per-entity counts, computed once and kept as a small local table (one
    row per entity) so every later step reads the same numbers."""
    rows = silver.counts().select("entity", "raw_records", "silver_records", "invalid_records").collect()
    return spark.createDataFrame(rows, "entity string, raw_records bigint, silver_records bigint, invalid_records bigint")


def validate_and_publish(
    spark: SparkSession,
    lake: Lake,
    raw: dict[str, DataFrame],
    contracts: BatchContract,
    opts: RunOptions,
) -> DataFrame:
    """Validate landed tables and write every output of the run.  Returns the
    run's metadata row; raises QualityGateError afterwards when the gate
    fails and is enforced."""
    run_id = opts.run_id
    as_of = opts.as_of or datetime.now(timezone.utc).date()
    started = datetime.now(timezone.utc)
    silver = build_silver(
        raw, contracts, run_id=run_id, as_of=as_of, settings=opts.settings, cascade=opts.cascade,
        cascade_edges=set(opts.cascade_edges) if opts.cascade_edges is not None else None,
        freshness_target=opts.freshness_target, rejected_at=started,
        materialize=stored_once(lake, run_id),
    )
    quarantine_path = lake.run_path("quarantine", "parquet", run_id=run_id)
    try:
        in_parallel(
            [lambda n=name: lake.write_parquet(silver.silver(n), "silver", n, run_id=run_id) for name in contracts.names]
            + [lambda: lake.write_parquet(silver.quarantine(), "quarantine", "parquet", run_id=run_id),
               lambda: lake.write_parquet(silver.rule_summary(), "quality", "rule_summary", run_id=run_id)]
        )
        quarantine = lake.spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
        lake.write_csv(quarantine, "quarantine", "csv", run_id=run_id, compression="gzip")
        counts = _counts_table(spark, silver)
    finally:
        silver.release()

    gate = Q.quality_gate(counts, opts.settings.max_invalid_rate, quarantine_path)
    silver_tables = {n: lake.read_parquet("silver", n, run_id=run_id) for n in contracts.names}
    warehouse = lake.base_path("warehouse")
    gold = build_gold(
        silver_tables, quarantine, gate, counts, run_id=run_id, environment=opts.environment,
        warehouse_path=warehouse, settings=opts.settings, orders=opts.orders, items=opts.items,
        revenue_store=lambda lines: _write_and_read(lake, lines, "work", "revenue_lines", run_id=run_id),
    )
    in_parallel(
        [lambda n=name, df=df: lake.write_mart(df, n, run_id) for name, df in gold.marts.items()]
        + [lambda: lake.write_parquet(gold.anomalies, "gold", "revenue_anomalies", "parquet", run_id=run_id)]
    )
    anomalies = lake.read_parquet("gold", "revenue_anomalies", "parquet", run_id=run_id)
    gate_row = lake.read_mart("data_quality_pass_fail_summary", run_id)
    metadata = lake.read_mart("pipeline_run_metadata", run_id)
    in_parallel([
        lambda: lake.write_json(gate_row, "json", "data_quality_pass_fail_summary", run_id=run_id),
        lambda: lake.write_json(anomalies, "json", "revenue_anomalies", run_id=run_id),
        lambda: lake.write_json(metadata, "json", "pipeline_run_metadata", run_id=run_id),
    ])

    if opts.lineage:
        lake.write_parquet(lineage_of_run(lake, contracts.names, list(gold.marts), run_id, list(opts.lineage)),
                           "lineage", run_id=run_id)

    passed = bool(gate_row.select("passed").first()[0])
    if passed or not opts.enforce_gate:
        published = {f"silver.{n}": lake.run_path("silver", n, run_id=run_id) for n in contracts.names}
        published.update({f"gold.{m}": lake.run_path("gold", m, "parquet", run_id=run_id) for m in gold.marts})
        published["gold.revenue_anomalies"] = lake.run_path("gold", "revenue_anomalies", "parquet", run_id=run_id)
        catalog.publish(lake, published)

    record = RUNS.ledger_record(run_id, opts.environment, counts, gate_row, list(opts.mart_names or gold.marts),
                                anomalies)
    lake.append_ledger(record)
    if not passed and opts.enforce_gate:
        rate = gate_row.select("invalid_rate").first()[0]
        raise QualityGateError(
            f"run {run_id}: invalid rate {rate:.6f} is above {opts.settings.max_invalid_rate}"
        )
    return metadata


def lineage_of_run(lake: Lake, entities: list[str], marts: list[str], run_id: str,
                   edges: list[tuple[str, str]]) -> DataFrame:
    """Lineage edges of a run with row counts read from its written tables."""
    spark = lake.spark
    nodes = []
    for e in entities:
        nodes.append(lake.read_parquet("raw", e, run_id=run_id).agg(F.lit(f"raw.{e}").alias("node"),
                                                                     F.count(F.lit(1)).alias("rows")))
        nodes.append(lake.read_parquet("silver", e, run_id=run_id).agg(F.lit(f"silver.{e}").alias("node"),
                                                                        F.count(F.lit(1)).alias("rows")))
    nodes.append(lake.read_parquet("quarantine", "parquet", run_id=run_id).agg(
        F.lit("quarantine").alias("node"), F.count(F.lit(1)).alias("rows")))
    for m in marts:
        nodes.append(lake.read_mart(m, run_id).agg(F.lit(f"gold.{m}").alias("node"), F.count(F.lit(1)).alias("rows")))
    return L.lineage_edges(spark, run_id, edges, Q.union_all(nodes))


def run_batch(
    spark: SparkSession,
    lake: Lake,
    tables: dict[str, DataFrame],
    contracts: BatchContract,
    opts: RunOptions,
) -> DataFrame:
    """Land `tables` under the run, then validate and publish what landed."""
    lake.land_raw({n: tables[n] for n in contracts.names}, opts.run_id)
    raw = read_landed(lake, contracts.names, opts.run_id)
    return validate_and_publish(spark, lake, raw, contracts, opts)


def revalidate_run(
    spark: SparkSession,
    lake: Lake,
    contracts: BatchContract,
    opts: RunOptions,
) -> DataFrame:
    """Replay a stored raw run under the current contracts.  The gate is
    reported but never raises.  A missing raw table is an error."""
    try:
        raw = read_landed(lake, contracts.names, opts.run_id)
    except MissingRunError as err:
        raise MissingRunError(f"run {opts.run_id} has no complete raw data: {err}") from err
    replay = RunOptions(**{**opts.__dict__, "enforce_gate": False})
    return validate_and_publish(spark, lake, raw, contracts, replay)


def latest_recorded_run(lake: Lake) -> str | None:
    """The run written last according to the ledger."""
    row = RUNS.latest_run(lake.read_ledger(RUNS.LEDGER_SCHEMA)).select("run_id").first()
    return row[0] if row else None
