"""Run settings and where a job keeps its files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

LAKE_CONF = "spark.qualitylake.lake"


@dataclass(frozen=True)
class QualitySettings:
    """Settings that change quality results.

    max_invalid_rate: share of invalid raw rows a batch may have (0..1).
    freshness_days: how old the latest order date may be before a warning.
    anomaly_zscore: z-score above which a day's revenue is an anomaly.
    money_scale: decimal places of money amounts; sums are exact at this scale.
    """

    max_invalid_rate: float = 0.12
    freshness_days: int = 3
    anomaly_zscore: float = 4.0
    money_scale: int = 2

    def __post_init__(self) -> None:
        if not 0.0 <= self.max_invalid_rate <= 1.0:
            raise ValueError("max_invalid_rate must lie between 0 and 1")
        if self.freshness_days < 0:
            raise ValueError("freshness_days must be at least 0")
        if self.anomaly_zscore < 1.0:
            raise ValueError("anomaly_zscore must be at least 1")


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def make_run_id(prefix: str) -> str:
    """`<prefix>-<UTC yyyymmddHHMMSS>`, a fresh id for a run."""
    return f"{prefix}-{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S')}"


def shared_root(spark: SparkSession) -> str:
    """The shared folder this library may write to.

    `spark.qualitylake.lake` if set, else a folder under the cluster's
    `spark.checkpoint.dir`, else under its warehouse; a job never falls back to a
    temporary folder.
    """
    lake = spark.conf.get(LAKE_CONF, None)
    if lake:
        return lake.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.sql.warehouse.dir")
    return checkpoint.rstrip("/") + "/qualitylake"


def new_lake(spark: SparkSession, name: str) -> str:
    """A fresh lake folder for one job, under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{shared_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
