"""Column profiles of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import union_all


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: table rows, NULLs and distinct non-NULL values.

    One aggregate per table; the distinct counts are exact (Spark expands the
    rows once per column and aggregates in two partial steps, so a value held
    by a third of the rows is combined map-side).  Text compares exactly and
    all NaN values count as one value.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"__d{i}"))
        wide = df.agg(*aggs)
        long = wide.select(
            F.explode(
                F.array(*[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.col(f"__n{i}").alias("null_count"),
                        F.col(f"__d{i}").alias("distinct_count"),
                    )
                    for i, c in enumerate(cols)
                ])
            ).alias("p"),
            F.col("__rows").alias("row_count"),
        )
        parts.append(long.select(
            F.lit(name).alias("entity"),
            F.col("p.column_name").alias("column_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.col("p.null_count").cast("long").alias("null_count"),
            F.col("p.distinct_count").cast("long").alias("distinct_count"),
        ))
    return union_all(parts)
