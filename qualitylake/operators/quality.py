"""Quality scores derived from validated tables: rule summaries, the gate,
freshness, presence and count tables.

All inputs are small (counts, flagged rows, the rule catalogue) except the
raw tables, which are only counted or reduced to one maximum.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import EntityContract
from ..functions import rules as R

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_records", T.LongType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("details", T.StringType()),
    ]
)

GATE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("invalid_rate", T.DoubleType()),
        T.StructField("max_invalid_rate", T.DoubleType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("invalid_records", T.LongType()),
        T.StructField("quarantine_path", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def status_of(failed: F.Column) -> F.Column:
    return F.when(failed == 0, F.lit("pass")).otherwise(F.lit("fail"))


def rule_catalog(spark: SparkSession, entries: list[tuple[R.Rule, bool]]) -> DataFrame:
    """The rules in force as a small table (entity, rule_id, ..., present)."""
    rows = [
        (r.entity, r.column, r.rule_id, r.rule_name, r.severity, r.details, r.kind, present, i)
        for i, (r, present) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def check_freshness(df: DataFrame, entity: str, column: str, as_of: date, max_days: int) -> DataFrame:
    """One warning row when the latest value of `column` is older than
    `as_of - max_days`; no row for an empty table.  Never drops a row."""
    rule = R.freshness_rule(entity, column, max_days)
    latest = F.max(F.col(column))
    agg = df.agg(latest.alias("latest"), F.count(F.lit(1)).alias("n"))
    stale = F.coalesce(F.col("latest") < F.date_sub(F.lit(as_of), max_days), F.lit(False))
    return agg.where(F.col("n") > 0).select(
        F.lit(entity).alias("entity"),
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.rule_name).alias("rule_name"),
        F.lit(rule.severity).alias("severity"),
        F.col("latest").cast("date").alias("latest_order_date"),
        status_of(stale.cast("long")).alias("status"),
        stale.cast("long").alias("failed_records"),
        F.lit(1).cast("long").alias("total_records"),
        F.lit(rule.details).alias("details"),
    )


def check_schema_present(spark: SparkSession, tables: dict[str, DataFrame], contracts: list[EntityContract]) -> DataFrame:
    """Per declared column: present or not, and the rows that fail when absent."""
    catalog = []
    for e in contracts:
        present = set(tables[e.name].columns)
        for rule in R.presence_rules(e):
            catalog.append((rule, rule.column in present))
    cat = rule_catalog(spark, catalog)
    totals = union_all(
        [tables[e.name].agg(F.lit(e.name).alias("entity"), F.count(F.lit(1)).alias("total_records")) for e in contracts]
    )
    failed = F.when(F.col("present"), F.lit(0)).otherwise(F.col("total_records")).cast("long")
    return cat.join(totals, "entity").select(
        "entity",
        "column_name",
        "rule_id",
        "present",
        status_of(failed).alias("status"),
        failed.alias("failed_records"),
        F.col("total_records").cast("long").alias("total_records"),
        "details",
        "ordinal",
    )


def rule_summary(
    catalog: DataFrame,
    totals: DataFrame,
    failures: DataFrame,
    freshness: DataFrame | None,
    run_id: str,
) -> DataFrame:
    """One row per first-pass rule, passing rules included.

    catalog: rule_catalog rows; totals: (entity, raw_records);
    failures: (entity, rule_id, failed_records) counted from the quarantine;
    freshness: rows of check_freshness.
    """
    joined = catalog.join(totals, "entity").join(failures, ["entity", "rule_id"], "left")
    failed = (
        F.when(F.col("kind") == R.PRESENCE,
               F.when(F.col("present"), F.lit(0)).otherwise(F.col("raw_records")))
        .otherwise(F.coalesce(F.col("failed_records"), F.lit(0)))
        .cast("long")
    )
    rows = joined.where(F.col("kind") != R.FRESHNESS).select(
        F.lit(run_id).alias("run_id"),
        "entity",
        "rule_id",
        "rule_name",
        "severity",
        status_of(failed).alias("status"),
        failed.alias("failed_records"),
        F.col("raw_records").cast("long").alias("total_records"),
        "details",
    )
    if freshness is not None:
        rows = rows.unionByName(
            freshness.select(
                F.lit(run_id).alias("run_id"), "entity", "rule_id", "rule_name", "severity", "status",
                "failed_records", "total_records", "details",
            )
        )
    return rows


def quality_gate(counts: DataFrame, max_invalid_rate: float, quarantine_path: str | None) -> DataFrame:
    """One row: the share of raw rows that are invalid, against the limit.

    counts: (entity, raw_records, invalid_records).  No rows gives rate 0.0,
    and a rate equal to the limit passes.
    """
    agg = counts.agg(
        F.coalesce(F.sum("raw_records"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("invalid_records"), F.lit(0)).cast("long").alias("invalid_records"),
    )
    rate = F.coalesce(F.try_divide(F.col("invalid_records").cast("double"), F.col("total_records").cast("double")),
                      F.lit(0.0))
    passed = rate <= F.lit(float(max_invalid_rate))
    return agg.select(
        F.when(passed, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        passed.alias("passed"),
        rate.alias("invalid_rate"),
        F.lit(float(max_invalid_rate)).alias("max_invalid_rate"),
        "total_records",
        "invalid_records",
        F.lit(quarantine_path).cast("string").alias("quarantine_path"),
    )


def invalid_record_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantine records (not rows) per entity, rule and severity."""
    return (
        quarantine.groupBy("entity", "rule_id", "severity")
        .agg(F.count(F.lit(1)).alias("invalid_records"))
        .orderBy("entity", "rule_id")
    )


def layer_counts(counts: DataFrame) -> DataFrame:
    """Two rows per entity: raw and silver record counts."""
    return counts.select(
        "entity",
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("layer"), F.col("raw_records").alias("records")),
                F.struct(F.lit("silver").alias("layer"), (F.col("raw_records") - F.col("invalid_records")).alias("records")),
            )
        ).alias("l"),
    ).select("entity", F.col("l.layer").alias("layer"), F.col("l.records").cast("long").alias("records"))


def entity_invalid_rates(counts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per entity: raw and invalid rows, the invalid rate and the rule with
    the most quarantine records (ties to the smaller rule id)."""
    per_rule = quarantine.groupBy("entity", "rule_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_rule.groupBy("entity").agg(
        F.min_by("rule_id", F.struct(-F.col("n"), F.col("rule_id"))).alias("top_rule"),
        F.max("n").alias("top_rule_records"),
    )
    rate = F.coalesce(F.try_divide(F.col("invalid_records").cast("double"), F.col("raw_records").cast("double")),
                      F.lit(0.0))
    return counts.join(top, "entity", "left").select(
        "entity",
        F.col("raw_records").cast("long").alias("raw_records"),
        F.col("invalid_records").cast("long").alias("invalid_records"),
        rate.alias("invalid_rate"),
        "top_rule",
        F.coalesce(F.col("top_rule_records"), F.lit(0)).cast("long").alias("top_rule_records"),
    )
