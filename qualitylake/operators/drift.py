"""Compare a delivery's columns and types with the contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import BatchContract, EntityContract
from .quality import union_all

DRIFT_SCHEMA = ("entity string, column_name string, declared_type string, found_type string, status string, "
                "lost_values bigint")


class MissingColumnsError(ValueError):
    """A delivery lacks declared columns."""


def require_columns(tables: dict[str, DataFrame], contracts: BatchContract) -> None:
    """Fail if any declared column is missing, naming each one.  Reads no rows."""
    missing = [f"{e.name}.{c}" for e in contracts.entities for c in e.column_names if c not in tables[e.name].columns]
    if missing:
        raise MissingColumnsError("missing columns: " + ", ".join(missing))


def _entity_drift(spark: SparkSession, df: DataFrame, contract: EntityContract) -> list[DataFrame]:
    declared = {c.name: c.spark_type for c in contract.columns}
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    known, changed = [], []
    for name in [*declared, *(n for n in found if n not in declared)]:
        wanted, given = declared.get(name), found.get(name)
        if name not in found:
            status = "missing"
        elif name not in declared:
            status = "extra"
        else:
            status = "type changed" if wanted is not None and wanted != given else "ok"
        (changed if status == "type changed" else known).append((contract.name, name, wanted, given, status, 0))
    parts = [spark.createDataFrame(known, DRIFT_SCHEMA)] if known else []
    if changed:
        # one scan of the changed columns counts what each cast would lose
        lost = []
        for _, name, wanted, given, status, _ in changed:
            value = F.col("`" + name.replace("`", "``") + "`")
            lost.append(F.struct(
                F.lit(name).alias("column_name"), F.lit(wanted).alias("declared_type"), F.lit(given).alias("found_type"),
                F.lit(status).alias("status"), F.count_if(value.isNotNull() & value.try_cast(wanted).isNull()).alias("lost_values")))
        parts.append(df.agg(F.array(*lost).alias("columns")).select(F.lit(contract.name).alias("entity"), F.inline("columns")))
    return parts


def schema_drift(tables: dict[str, DataFrame], contracts: BatchContract, strict: bool = False) -> DataFrame:
    """One row for each column that is declared or delivered: both types, whether
    it is missing, extra, of another type or ok, and how many non-NULL values
    casting it to its contract type would turn into NULL.

    Names compare exactly.  A declared type that the contracts don't know is no
    change of type.  With `strict`, a missing column is an error.
    """
    if strict:
        require_columns(tables, contracts)
    spark = next(iter(tables.values())).sparkSession
    return union_all([part for e in contracts.entities for part in _entity_drift(spark, tables[e.name], e)])
