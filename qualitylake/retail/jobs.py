"""Retail jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the six raw entity
tables and the column-contract table (`<folder>/<name>.parquet`) and returns
a DataFrame.  Jobs that persist results write them under a fresh folder of
the shared lake root (`config.shared_root`) and return what they read back,
so the returned rows are the rows on storage.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..concurrency import in_parallel
from ..config import QualitySettings, new_lake
from ..contracts import BatchContract
from ..contracts import contract_schema as contract_schema_of
from ..functions import rules as R
from ..functions.expressions import ROW_INDEX, line_amount
from ..operators import marts as M
from ..operators import propose as PR
from ..operators import quality as Q
from ..operators import runs as RUNS
from ..operators import synthetic as SYN
from ..operators.coerce import coerce_types as coerce
from ..operators.patterns import check_pattern as pattern_violations
from ..operators.profile import column_profile as profile_columns
from ..operators.validate import QUARANTINE_SCHEMA
from ..plans import batch as B
from ..plans import impact as I
from ..plans import repair as RP
from ..plans.current import fold_runs, validate_runs
from ..plans.gold import run_metadata as metadata_row
from ..plans.silver import SINGLE_PASS, TRANSITIVE, SilverResult, build_silver, first_pass
from ..sources import catalog
from ..sources.lake import Lake
from ..sources.tables import read_table, read_tables, row_identity as with_row_identity
from . import model

RUN_ID = model.DEFAULT_RUN_ID
AS_OF = model.DEFAULT_AS_OF

VIOLATION_COLUMNS = ["entity", "record_id", "rule_id", "rule_name", "rejection_reason"]

# Edges of a run's lineage: each output and the tables it reads.
LINEAGE = (
    [(f"raw.{e}", f"silver.{e}") for e in model.ENTITIES]
    + [(s, f"gold.{m}") for m in ("revenue_by_day", "revenue_by_channel", "revenue_by_store")
       for s in ("silver.shop_orders", "silver.order_items")]
    + [("silver.stores", "gold.revenue_by_store")]
    + [(s, f"gold.{m}") for m in ("top_products_by_revenue", "top_products_by_quantity")
       for s in ("silver.order_items", "silver.products", "silver.shop_orders")]
    + [(f"raw.{e}", "gold.data_quality_pass_fail_summary") for e in model.ENTITIES]
    + [("quarantine", "gold.data_quality_pass_fail_summary")]
)


# ---------------------------------------------------------------- helpers
def silver_result(
    spark: SparkSession,
    folder: str,
    *,
    run_id: str = RUN_ID,
    as_of: date = AS_OF,
    settings: QualitySettings = QualitySettings(),
    cascade: str | None = TRANSITIVE,
    with_file: bool = False,
    materialize=None,
) -> SilverResult:
    """Validate the batch in `folder` (both passes).  Nothing is written unless
    `materialize` stores the tagged rows."""
    tables, contracts = model.load_batch(spark, folder, with_position=True, with_file=with_file)
    return build_silver(
        tables, contracts, run_id=run_id, as_of=as_of, settings=settings, cascade=cascade,
        cascade_edges=model.SINGLE_PASS_EDGES if cascade == SINGLE_PASS else None,
        freshness_target=model.FRESHNESS_TARGET, materialize=materialize,
    )


@contextmanager
def released(result: SilverResult):
    """Free the validation caches of `result` once the block has written
    what it needs."""
    try:
        yield result
    finally:
        result.release()


def revenue_lines(result: SilverResult, with_filter: bool = True) -> DataFrame:
    lines = M.line_items(
        result.silver(model.ITEMS), result.silver(model.ORDERS), result.silver("products"),
        result.silver("stores"), cached=result.cached,
    )
    return M.revenue_items(lines) if with_filter else lines


def run_options(run_id: str = RUN_ID, *, environment: str = "local", as_of: date = AS_OF,
                settings: QualitySettings = QualitySettings(anomaly_zscore=3.0), enforce_gate: bool = True,
                cascade: str | None = TRANSITIVE) -> B.RunOptions:
    return B.RunOptions(
        run_id=run_id, environment=environment, as_of=as_of, settings=settings, enforce_gate=enforce_gate,
        cascade=cascade, freshness_target=model.FRESHNESS_TARGET, mart_names=tuple(model.MART_NAMES),
        lineage=tuple(LINEAGE), orders=model.ORDERS, items=model.ITEMS,
    )


def _write_and_read(lake: Lake, df: DataFrame, *parts: str, run_id: str = RUN_ID) -> DataFrame:
    lake.write_parquet(df, *parts, run_id=run_id)
    return lake.read_parquet(*parts, run_id=run_id)


def _mart(spark: SparkSession, name: str, df: DataFrame, run_id: str = RUN_ID,
          result: SilverResult | None = None) -> DataFrame:
    """Write a mart as Parquet and CSV under a fresh lake; return the Parquet
    copy.  Cached tables of `result` are freed once the mart is written."""
    lake = Lake(spark, new_lake(spark, name))
    try:
        lake.write_mart(df, name, run_id)
    finally:
        if result is not None:
            result.release()
    return lake.read_mart(name, run_id)


def _check(spark: SparkSession, folder: str, kind: str, entities: list[str] | None = None) -> DataFrame:
    """Violations of one rule kind over the entities, first pass only."""
    tables, contracts = model.load_batch(spark, folder)
    parts = []
    for e in entities or model.ENTITIES:
        v = first_pass(tables, contracts, e, run_id=None, as_of=AS_OF, kinds=(kind,))
        parts.append(v.violations().select(*VIOLATION_COLUMNS))
    return Q.union_all(parts)


# ---------------------------------------------------------------- contracts
def contract_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Expected typed schema of every declared column."""
    return contract_schema_of(read_table(spark, folder, model.CONTRACT_TABLE))


def propose_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """First contracts for the six raw tables, derived from their data alone."""
    lake = Lake(spark, new_lake(spark, "proposal"))
    return PR.propose_contracts(read_tables(spark, folder, model.ENTITIES),
                                lambda values: _write_and_read(lake, values, "work", "values"))


def coerce_types(spark: SparkSession, folder: str, entity: str = model.ITEMS, run_id: str = RUN_ID) -> DataFrame:
    """One entity cast to its contract types, with the run id."""
    tables, contracts = model.load_batch(spark, folder)
    return coerce(tables[entity], contracts[entity], run_id)


# ---------------------------------------------------------------- single checks
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.NOT_NULL)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.ACCEPTED)


def check_min_value(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.MIN_VALUE)


def check_max_value(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.MAX_VALUE)


def check_not_future(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.NOT_FUTURE)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.UNIQUE)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, R.FOREIGN_KEY)


def check_freshness(spark: SparkSession, folder: str, as_of: date = AS_OF, max_days: int = 3) -> DataFrame:
    """Warning row when the latest order date is too old."""
    tables, contracts = model.load_batch(spark, folder)
    entity, column = model.FRESHNESS_TARGET
    orders = coerce(tables[entity], contracts[entity])
    return Q.check_freshness(orders, entity, column, as_of, max_days)


def check_schema_present(spark: SparkSession, tables: dict[str, DataFrame], contracts) -> DataFrame:
    """Presence of every declared column in the given tables."""
    return Q.check_schema_present(spark, tables, list(contracts.entities)).drop("ordinal")


def validate_entity(spark: SparkSession, folder: str, entity: str = model.ORDERS) -> DataFrame:
    """Every first-pass violation of one entity."""
    tables, contracts = model.load_batch(spark, folder)
    v = first_pass(tables, contracts, entity, run_id=None, as_of=AS_OF)
    return v.violations().select("record_id", "rule_id", "rule_name", "severity", "rejection_reason")


def valid_rows(spark: SparkSession, folder: str, entity: str = model.ITEMS, run_id: str = RUN_ID) -> DataFrame:
    """Rows of one entity with no first-pass error (no cascade)."""
    tables, contracts = model.load_batch(spark, folder)
    return first_pass(tables, contracts, entity, run_id=run_id, as_of=AS_OF).first_pass_valid()


# ---------------------------------------------------------------- both passes
def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """The run's quarantine, written under the run and read back."""
    result = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, "quarantine"))
    with released(result):
        return _write_and_read(lake, result.quarantine(), "quarantine", "parquet")


def _cascade(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    result = silver_result(spark, folder, cascade=mode)
    return result.quarantine().where(F.col("source_layer") == "silver").select(
        "entity", "record_id", "rule_id", "rule_name", "severity", "rejection_reason", "source_layer"
    )


def orphan_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Rows orphaned because a parent did not survive, carried down the graph."""
    return _cascade(spark, folder, TRANSITIVE)


def orphan_cascade_single_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose parent failed the first pass, without carrying further."""
    return _cascade(spark, folder, SINGLE_PASS)


def rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rule failed and total counts, written under the run."""
    result = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, "rule-summary"))
    with released(result):
        return _write_and_read(lake, result.rule_summary(), "quality", "rule_summary")


def quality_gate(spark: SparkSession, folder: str, enforce: bool = False) -> DataFrame:
    """The batch's invalid rate against the limit, written as the gate mart."""
    result = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, "gate"))
    qpath = lake.run_path("quarantine", "parquet", run_id=RUN_ID)
    with released(result):
        gate = _write_and_read(lake, result.gate(qpath), "gold", "data_quality_pass_fail_summary", "parquet")
    if enforce and not gate.select("passed").first()[0]:
        raise B.QualityGateError("invalid rate above the allowed maximum")
    return gate


def invalid_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.invalid_record_counts(silver_result(spark, folder).quarantine())


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.layer_counts(silver_result(spark, folder).counts())


def entity_invalid_rates(spark: SparkSession, folder: str) -> DataFrame:
    result = silver_result(spark, folder)
    return Q.entity_invalid_rates(result.counts(), result.quarantine())


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the batch and write silver tables, quarantine, rule summary
    and gate; return per-entity counts."""
    lake = Lake(spark, new_lake(spark, "silver"))
    result = silver_result(spark, folder, materialize=B.stored_once(lake, RUN_ID))
    qpath = lake.run_path("quarantine", "parquet", run_id=RUN_ID)
    with released(result):
        in_parallel([lambda n=name: lake.write_parquet(result.silver(n), "silver", n, run_id=RUN_ID) for name in model.ENTITIES] + [
            lambda: lake.write_parquet(result.quarantine(), "quarantine", "parquet", run_id=RUN_ID),
            lambda: lake.write_parquet(result.rule_summary(), "quality", "rule_summary", run_id=RUN_ID),
            lambda: lake.write_parquet(result.gate(qpath), "gold", "data_quality_pass_fail_summary", "parquet", run_id=RUN_ID)])
        raw = lake.spark.createDataFrame(
            result.counts().select("entity", "raw_records").collect(), "entity string, raw_records bigint")
    silver_counts = Q.union_all([
        lake.read_parquet("silver", n, run_id=RUN_ID).agg(F.lit(n).alias("entity"),
                                                          F.count(F.lit(1)).alias("silver_records"))
        for n in model.ENTITIES
    ])
    return raw.join(silver_counts, "entity").select(
        "entity", "raw_records", F.col("silver_records").cast("long").alias("silver_records"),
        (F.col("raw_records") - F.col("silver_records")).cast("long").alias("invalid_records"),
    )


def _silver_table(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    result = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, f"silver-{entity}"))
    with released(result):
        return _write_and_read(lake, result.silver(entity), "silver", entity).withColumn(
            "run_id", F.col("run_id").cast("string"))


def silver_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order headers: contract columns plus run id."""
    return _silver_table(spark, folder, model.ORDERS)


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, model.ITEMS)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "products")


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "stores")


def silver_channels(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_table(spark, folder, "channels")


def trace_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected raw row once: its file, its position there and all rules it
    broke."""
    return silver_result(spark, folder, with_file=True).rejected_rows()


def check_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Every id that breaks its declared format, where it is declared and where
    other tables refer to it."""
    return pattern_violations(*model.load_batch(spark, folder))


def defect_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each broken rule costs further down: orphaned rows, and the order
    value of the order lines among them."""
    result = silver_result(spark, folder, with_file=True)
    lake = Lake(spark, new_lake(spark, "impact"))
    value = {model.ITEMS: line_amount(F.col("quantity"), F.col("unit_price"))}
    with released(result):
        impact = I.defect_impact(result, lambda df, name: _write_and_read(lake, df, "work", name), value)
        return _write_and_read(lake, impact, "quality", "defect_impact")


def contract_change_impact(spark: SparkSession, folder: str, proposed: BatchContract) -> DataFrame:
    """Per entity, the rows that would change sides under proposed contracts.
    Those rows are written; the run's own outputs are not touched."""
    tables, contracts = model.load_batch(spark, folder, with_position=True, with_file=True)
    before, after = (build_silver(tables, c, run_id=RUN_ID, as_of=AS_OF) for c in (contracts, proposed))
    lake = Lake(spark, new_lake(spark, "proposal"))
    with released(before), released(after):
        moved = _write_and_read(lake, I.moved_rows(before, after), "quality", "moved_rows")
        return _write_and_read(lake, I.contract_change_impact(before, after, moved), "quality", "contract_change_impact")


def repair_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Repair what can be mended, validate again, and write the silver tables, the
    quarantine of what is still invalid and a log of changed values.  The raw
    tables stay as they are."""
    tables, contracts = model.load_batch(spark, folder)
    lake = Lake(spark, new_lake(spark, "repair"))
    repaired = RP.repair_batch(tables, contracts)
    in_parallel([lambda n=n, r=r: lake.write_parquet(r.rows, "repaired", n, run_id=RUN_ID) for n, r in repaired.items()]
                + [lambda: lake.write_parquet(Q.union_all([r.changes for r in repaired.values()]), "quality", "repairs", run_id=RUN_ID)])
    for r in repaired.values():
        r.release()
    mended = {n: lake.read_parquet("repaired", n, run_id=RUN_ID) for n in repaired}
    mended = {n: df.select("*", F.col("_metadata.row_index").alias(ROW_INDEX)) for n, df in mended.items()}
    before, after = (build_silver(t, contracts, run_id=RUN_ID, as_of=AS_OF) for t in (tables, mended))
    changed = lake.read_parquet("quality", "repairs", run_id=RUN_ID).groupBy("entity").agg(F.count(F.lit(1)).alias("repaired_values"))
    with released(before), released(after):
        in_parallel([lambda n=n: lake.write_parquet(after.silver(n), "silver", n, run_id=RUN_ID) for n in repaired]
                    + [lambda: lake.write_parquet(after.quarantine(), "quarantine", "parquet", run_id=RUN_ID)])
        now = after.counts().select("entity", F.col("raw_records").alias("left"), F.col("silver_records").alias("silver_after"))
        counts = before.counts().join(now, "entity").join(changed, "entity", "left").fillna(0, ["repaired_values"]).select(
            "entity", "raw_records", F.col("silver_records").alias("silver_before"), "repaired_values",
            (F.col("raw_records") - F.col("left")).alias("dropped_copies"), "silver_after")
        return _write_and_read(lake, counts, "quality", "repair_counts")


def current_orders(lake: Lake, tables: dict[str, DataFrame], contracts: BatchContract, run: str) -> DataFrame:
    """Validate order headers of several runs, each on its own, and fold them into
    the lake's current orders.  `run` names the column with the run ids."""
    valid = validate_runs(tables, contracts, model.ORDERS, run, as_of=AS_OF)
    return fold_runs(lake, valid, model.ORDERS, contracts[model.ORDERS].primary_key)


# ---------------------------------------------------------------- marts
def line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order lines with their order, category and region."""
    return revenue_lines(silver_result(spark, folder), with_filter=False)


def revenue_items(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_lines(silver_result(spark, folder))


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue of paid and shipped orders from validated data."""
    result = silver_result(spark, folder)
    return _mart(spark, "revenue_by_day",
                 M.revenue_by_day(revenue_lines(result), result.settings.money_scale),
                 result=result)


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    result = silver_result(spark, folder)
    return _mart(spark, "revenue_by_channel",
                 M.revenue_by_channel(revenue_lines(result), result.settings.money_scale),
                 result=result)


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    result = silver_result(spark, folder)
    return _mart(spark, "revenue_by_store",
                 M.revenue_by_store(revenue_lines(result), result.settings.money_scale),
                 result=result)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of paid and shipped orders per product category."""
    result = silver_result(spark, folder)
    return _mart(spark, "revenue_by_category",
                 M.revenue_by_category(revenue_lines(result), result.settings.money_scale),
                 result=result)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each starting month who buy again, and what they spend."""
    result = silver_result(spark, folder)
    return _mart(spark, "customer_retention",
                 M.customer_retention(revenue_lines(result), result.settings.money_scale),
                 result=result)


def order_count_by_day(spark: SparkSession, folder: str) -> DataFrame:
    result = silver_result(spark, folder)
    return _mart(spark, "order_count_by_day",
                 M.order_count_by_day(result.silver(model.ORDERS)),
                 result=result)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    result = silver_result(spark, folder)
    return M.order_totals(revenue_lines(result), result.settings.money_scale)


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    result = silver_result(spark, folder)
    return _mart(spark, "average_order_value",
                 M.average_order_value(revenue_lines(result), result.settings.money_scale),
                 result=result)


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    result = silver_result(spark, folder)
    return _mart(spark, "top_products_by_revenue",
                 M.top_products_by_revenue(revenue_lines(result), k, result.settings.money_scale),
                 result=result)


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    result = silver_result(spark, folder)
    return _mart(spark, "top_products_by_quantity",
                 M.top_products_by_quantity(revenue_lines(result), k),
                 result=result)


def revenue_anomalies(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Days of unusually high revenue, written under the run."""
    result = silver_result(spark, folder)
    days = M.revenue_by_day(revenue_lines(result), result.settings.money_scale)
    lake = Lake(spark, new_lake(spark, "anomalies"))
    with released(result):
        days = _write_and_read(lake, days, "gold", "revenue_by_day", "parquet")
    return _write_and_read(lake, M.revenue_anomalies(days, threshold), "gold", "revenue_anomalies", "parquet")


def approx_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and estimated distinct customers per day among validated orders."""
    return M.approx_customers_by_day(silver_result(spark, folder).silver(model.ORDERS))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the six raw tables."""
    tables = read_tables(spark, folder, model.ENTITIES)
    return profile_columns(tables)


def row_identity(spark: SparkSession, folder: str) -> DataFrame:
    """order_items with each row's file and position in it."""
    return with_row_identity(read_table(spark, folder, model.ITEMS))


# ---------------------------------------------------------------- runs
def _batch(spark: SparkSession, folder: str, name: str, run_id: str = RUN_ID, **kw) -> tuple[Lake, DataFrame]:
    tables, contracts = model.load_batch(spark, folder)
    lake = Lake(spark, new_lake(spark, name))
    meta = B.run_batch(spark, lake, tables, contracts, run_options(run_id, **kw))
    return lake, meta


def raw_land(spark: SparkSession, folder: str, run_id: str = RUN_ID) -> DataFrame:
    """Write every raw table unchanged under the run; return row counts."""
    tables = read_tables(spark, folder, model.ENTITIES)
    lake = Lake(spark, new_lake(spark, "raw"))
    return lake.land_raw(tables, run_id)


def run_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The run's summary row, written as the pipeline_run_metadata mart."""
    result = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, "metadata"))
    qpath = lake.run_path("quarantine", "parquet", run_id=RUN_ID)
    with released(result):
        counts = spark.createDataFrame(
            result.counts().select("entity", "raw_records", "silver_records", "invalid_records").collect(),
            "entity string, raw_records bigint, silver_records bigint, invalid_records bigint")
    gate = Q.quality_gate(counts, result.settings.max_invalid_rate, qpath)
    meta = metadata_row(counts, gate, RUN_ID, "local", lake.base_path("warehouse"))
    lake.write_mart(meta, "pipeline_run_metadata", RUN_ID)
    return lake.read_mart("pipeline_run_metadata", RUN_ID)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and count the ten marts and the anomaly list of a run."""
    lake, _ = _batch(spark, folder, "gold", enforce_gate=False)
    names = model.MART_NAMES
    parts = [lake.read_mart(m, RUN_ID).agg(F.lit(m).alias("metric"), F.count(F.lit(1)).alias("row_count"))
             for m in names]
    parts.append(lake.read_parquet("gold", "revenue_anomalies", "parquet", run_id=RUN_ID).agg(
        F.lit("revenue_anomalies").alias("metric"), F.count(F.lit(1)).alias("row_count")))
    return Q.union_all(parts).withColumn("row_count", F.col("row_count").cast("long"))


def batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Full run with the gate enforced; returns the run's metadata row."""
    _, meta = _batch(spark, folder, "batch")
    return meta


def revalidate_run(spark: SparkSession, folder: str, run_id: str | None = RUN_ID) -> DataFrame:
    """Land the batch, then replay the stored run under the current contracts."""
    tables, contracts = model.load_batch(spark, folder)
    lake = Lake(spark, new_lake(spark, "revalidate"))
    lake.land_raw(tables, RUN_ID)
    target = run_id or B.latest_recorded_run(lake) or RUN_ID
    return B.revalidate_run(spark, lake, contracts, run_options(target, enforce_gate=False))


def catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one run's silver tables and marts; return their row counts."""
    lake, _ = _batch(spark, folder, "catalog", enforce_gate=False)
    names = [f"silver.{e}" for e in model.ENTITIES] + [f"gold.{m}" for m in model.MART_NAMES] + [
        "gold.revenue_anomalies"]
    return Q.union_all([
        spark.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"))
        for n in names
    ])


def warehouse_sql(spark: SparkSession, folder: str,
                  statement: str = "SELECT sum(revenue) FROM gold.revenue_by_day") -> DataFrame:
    """Publish a run, then answer a read-only query with its first cell."""
    _batch(spark, folder, "warehouse", enforce_gate=False)
    return catalog.warehouse_sql(spark, statement)


def quarantine_export(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine written as Parquet and CSV; the CSV copy read back."""
    result = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, "quarantine-export"))
    lake.write_parquet(result.quarantine(), "quarantine", "parquet", run_id=RUN_ID)
    lake.write_csv(lake.read_parquet("quarantine", "parquet", run_id=RUN_ID), "quarantine", "csv", run_id=RUN_ID)
    return lake.read_csv(QUARANTINE_SCHEMA, "quarantine", "csv", run_id=RUN_ID)


def mart_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each mart of a run read back from Parquet and CSV and compared."""
    lake, _ = _batch(spark, folder, "mart-export", enforce_gate=False)
    parts = []
    for m in model.MART_NAMES:
        pq = lake.read_mart(m, RUN_ID)
        csv = lake.read_mart_csv(m, RUN_ID, pq.schema)
        diff = pq.exceptAll(csv).unionByName(csv.exceptAll(pq))
        parts.append(
            pq.agg(F.count(F.lit(1)).alias("parquet_rows")).select(
                F.lit(m).alias("mart"),
                F.col("parquet_rows").cast("long").alias("parquet_rows"),
                csv.agg(F.count(F.lit(1))).scalar().cast("long").alias("csv_rows"),
                (diff.agg(F.count(F.lit(1))).scalar() == 0).alias("same"),
            )
        )
    return Q.union_all(parts)


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """The gate row read back from its JSON export."""
    lake, _ = _batch(spark, folder, "json-export", enforce_gate=False)
    return lake.read_json(Q.GATE_SCHEMA, "json", "data_quality_pass_fail_summary", run_id=RUN_ID)


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    lake, _ = _batch(spark, folder, "lineage", enforce_gate=False)
    return lake.read_parquet("lineage", run_id=RUN_ID)


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after this run: `run_log` as the existing ledger plus the
    new line."""
    tables, contracts = model.load_batch(spark, folder)
    lake = Lake(spark, new_lake(spark, "history"))
    lake.append_ledger(RUNS.conform_ledger(read_table(spark, folder, model.LEDGER_TABLE)))
    B.run_batch(spark, lake, tables, contracts, run_options(RUN_ID, enforce_gate=False))
    return RUNS.run_history(lake.read_ledger(RUNS.LEDGER_SCHEMA))


def rule_trend(lake: Lake) -> DataFrame:
    """Per rule, how it fared over every run recorded in `lake`."""
    return RUNS.rule_trend(lake.read_all_runs("quality", "rule_summary"))


def run_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    return RUNS.run_watermarks(read_table(spark, folder, model.LEDGER_TABLE))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return RUNS.latest_run(read_table(spark, folder, model.LEDGER_TABLE))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return RUNS.quality_trend(read_table(spark, folder, model.LEDGER_TABLE))


# ---------------------------------------------------------------- test data
def generate_raw(spark: SparkSession, folder: str, *, share: float = 0.08, seed: int = 42,
                 days: int = 14, run_id: str = RUN_ID) -> DataFrame:
    """Generate seeded retail tables as large as the batch in `folder`
    (one generated order per order there), plant defects and land them as a
    raw run; return the landed row counts."""
    n = read_table(spark, folder, model.ORDERS).count()
    clean = SYN.generate_tables(spark, max(1, n), seed=seed, days=days, as_of=AS_OF)
    dirty = SYN.inject_defects(clean, share, seed=seed, as_of=AS_OF)
    lake = Lake(spark, new_lake(spark, "generated"))
    return lake.land_raw({k: v.drop("defect") for k, v in dirty.items()}, run_id)


def inject_defects(spark: SparkSession, folder: str, *, share: float = 0.1, seed: int = 7) -> DataFrame:
    """Plant every defect kind into the validated (clean) tables of `folder`,
    validate again, and report per kind how many rows were planted and how
    many the expected rule caught."""
    clean = silver_result(spark, folder)
    lake = Lake(spark, new_lake(spark, "defects"))
    with released(clean):
        for n in model.ENTITIES:
            lake.write_parquet(clean.silver(n).drop("run_id"), "clean", n, run_id=RUN_ID)
    tables = {n: lake.read_parquet("clean", n, run_id=RUN_ID) for n in model.ENTITIES}
    dirty = SYN.inject_defects(tables, share, seed=seed, as_of=AS_OF)
    _, contracts = model.load_batch(spark, folder)
    result = build_silver(dirty, contracts, run_id=RUN_ID, as_of=AS_OF, freshness_target=model.FRESHNESS_TARGET)
    expected = spark.createDataFrame(
        [(k, t, SYN.CATCHING_RULE[k]) for k, t in SYN.DEFECTS], "defect string, entity string, rule_id string")
    planted = Q.union_all([
        v.coerced.where(F.col("defect").isNotNull()).groupBy("defect").agg(F.count(F.lit(1)).alias("planted_rows"))
        for v in result.entities.values()
    ])
    caught = Q.union_all([
        v.flagged.where(F.col("defect").isNotNull())
        .select("defect", F.explode(F.col("__ql_violations.rule_id")).alias("rule_id"))
        for v in result.entities.values()
    ])
    caught = caught.join(expected, ["defect", "rule_id"]).groupBy("defect").agg(
        F.count(F.lit(1)).alias("caught_rows"))
    return expected.join(planted, "defect", "left").join(caught, "defect", "left").select(
        "defect", "entity", "rule_id",
        F.coalesce(F.col("planted_rows"), F.lit(0)).cast("long").alias("planted_rows"),
        F.coalesce(F.col("caught_rows"), F.lit(0)).cast("long").alias("caught_rows"),
    )
