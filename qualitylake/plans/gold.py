"""Build the marts of a run from its silver tables and quality outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import QualitySettings
from ..operators import marts as M
from ..operators import quality as Q


@dataclass
class GoldResult:
    marts: dict[str, DataFrame]
    anomalies: DataFrame
    revenue_lines: DataFrame


def run_metadata(counts: DataFrame, gate: DataFrame, run_id: str, environment: str | None,
                 warehouse_path: str | None) -> DataFrame:
    """One row per run: raw, silver and invalid totals, gate status,
    environment and where published tables live.  The gate enters as a scalar
    subquery."""
    return counts.agg(
        F.coalesce(F.sum("raw_records"), F.lit(0)).cast("long").alias("raw_records"),
        F.coalesce(F.sum("silver_records"), F.lit(0)).cast("long").alias("silver_records"),
    ).select(
        F.lit(run_id).alias("run_id"),
        F.lit(environment).cast("string").alias("environment"),
        "raw_records",
        "silver_records",
        gate.select("invalid_records").scalar().cast("long").alias("invalid_records"),
        gate.select("status").scalar().alias("quality_status"),
        F.lit(warehouse_path).cast("string").alias("warehouse_path"),
    )


def build_gold(
    silver: dict[str, DataFrame],
    quarantine: DataFrame,
    gate: DataFrame,
    counts: DataFrame,
    *,
    run_id: str,
    environment: str | None,
    warehouse_path: str | None,
    settings: QualitySettings,
    orders: str = "shop_orders",
    items: str = "order_items",
    top_k: int = 10,
    revenue_store=None,
) -> GoldResult:
    """The ten marts and the anomaly list, all from one revenue line table.

    `revenue_store`, if given, materialises the narrow revenue line table
    once (for example by writing it and reading it back), so the seven
    revenue marts scan only the columns each needs instead of repeating the
    star join.
    """
    scale = settings.money_scale
    lines = M.line_items(silver[items], silver[orders], silver["products"], silver["stores"])
    revenue = M.revenue_items(lines).select(*M.REVENUE_COLUMNS)
    if revenue_store is not None:
        revenue = revenue_store(revenue)
    by_day = M.revenue_by_day(revenue, scale)
    marts = {
        "revenue_by_day": by_day,
        "revenue_by_channel": M.revenue_by_channel(revenue, scale),
        "revenue_by_store": M.revenue_by_store(revenue, scale),
        "order_count_by_day": M.order_count_by_day(silver[orders]),
        "average_order_value": M.average_order_value(revenue, scale),
        "top_products_by_revenue": M.top_products_by_revenue(revenue, top_k, scale),
        "top_products_by_quantity": M.top_products_by_quantity(revenue, top_k),
        "invalid_record_counts": Q.invalid_record_counts(quarantine),
        "data_quality_pass_fail_summary": gate,
        "pipeline_run_metadata": run_metadata(counts, gate, run_id, environment, warehouse_path),
    }
    return GoldResult(marts, M.revenue_anomalies(by_day, settings.anomaly_zscore), revenue)
