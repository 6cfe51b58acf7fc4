"""Read input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import ROW_INDEX, SOURCE_FILE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, with_position: bool = False,
               with_file: bool = False) -> DataFrame:
    """One Parquet table `<folder>/<name>.parquet`.  With `with_position`, a
    hidden column carries each row's position within its file, so a
    quarantined row can be traced back; with `with_file`, another one that file."""
    df = spark.read.parquet(table_path(folder, name))
    if with_position:
        place = [F.col("_metadata.row_index").alias(ROW_INDEX)]
        if with_file:
            place.append(F.col("_metadata.file_path").alias(SOURCE_FILE))
        df = df.select("*", *place)
    return df


def read_tables(spark: SparkSession, folder: str, names: list[str], with_position: bool = False,
                with_file: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n, with_position, with_file) for n in names}


def row_identity(df: DataFrame) -> DataFrame:
    """Every stored row with the file it was read from and its 0-based
    position in that file (Parquet's row index, assigned by the reader, so
    identical rows get different positions and no shuffle is needed)."""
    cols = [c for c in df.columns]
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("row_index"),
        *cols,
    )
