"""The lake: where runs land, and every sink the jobs write to.

Layout under a root folder (any URI Spark can write):

    raw/<entity>/run_id=<id>/            landed input, unvalidated
    silver/<entity>/run_id=<id>/         rows that passed validation
    quarantine/<format>/run_id=<id>/     one record per (row, broken rule)
    quality/<table>/run_id=<id>/         rule summary
    gold/<mart>/<format>/run_id=<id>/    marts, as Parquet and CSV
    json/<name>/run_id=<id>/             exports as JSON lines
    lineage/run_id=<id>/                 lineage edges
    ledger/                              append-only run ledger
    current/<table>/version=<n>/         a table folded from several runs, newest version last
    warehouse/<database>.db/<table>/     published catalog tables

A run is written by overwriting its own `run_id=<id>` directory, so a rerun
replaces that run (also with an empty result) and never touches other runs.
The run id is never inferred back from directory names, so '007' stays text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..concurrency import in_parallel

# CSV settings that let any text survive a round trip: quotes are doubled,
# fields with separators or line breaks are quoted, NULL is an empty field
# and the empty string a quoted empty field ("").  On reading, a quoted empty
# field first becomes EMPTY_MARK and is then turned back into "".
EMPTY_MARK = "\u0000empty\u0000"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Most of what a run writes is read back by later steps and kept for long.
PARQUET_OPTIONS = {"compression": "zstd"}


class MissingRunError(FileNotFoundError):
    """A run, entity or mart that was never written."""


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths -----------------------------------------------------------------
    def run_path(self, *parts: str, run_id: str) -> str:
        return "/".join([self.root, *parts, f"run_id={run_id}"])

    def base_path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # generic writers ---------------------------------------------------------
    def write_parquet(self, df: DataFrame, *parts: str, run_id: str) -> str:
        path = self.run_path(*parts, run_id=run_id)
        df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(path)
        return path

    def write_csv(self, df: DataFrame, *parts: str, run_id: str, compression: str = "none") -> str:
        path = self.run_path(*parts, run_id=run_id)
        df.write.mode("overwrite").options(**CSV_OPTIONS, compression=compression).csv(path)
        return path

    def write_json(self, df: DataFrame, *parts: str, run_id: str) -> str:
        path = self.run_path(*parts, run_id=run_id)
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        return path

    def read_parquet(self, *parts: str, run_id: str) -> DataFrame:
        path = self.run_path(*parts, run_id=run_id)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as err:
            raise MissingRunError(f"nothing written at {path}") from err

    def read_csv(self, schema: T.StructType, *parts: str, run_id: str) -> DataFrame:
        path = self.run_path(*parts, run_id=run_id)
        try:
            df = self.spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).csv(path)
        except AnalysisException as err:
            raise MissingRunError(f"nothing written at {path}") from err
        return df.select(*[
            F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ])

    def read_json(self, schema: T.StructType, *parts: str, run_id: str) -> DataFrame:
        path = self.run_path(*parts, run_id=run_id)
        try:
            return self.spark.read.schema(schema).json(path)
        except AnalysisException as err:
            raise MissingRunError(f"nothing written at {path}") from err

    # raw layer ---------------------------------------------------------------
    def land_raw(self, tables: dict[str, DataFrame], run_id: str) -> DataFrame:
        """Write every table under the run with the run id as text; return (entity, raw_records)
        counted from what was written."""
        in_parallel([lambda n=name, df=df: self.write_parquet(df.withColumn("run_id", F.lit(run_id)), "raw", n, run_id=run_id)
                     for name, df in tables.items()])
        return self.raw_counts(list(tables), run_id)

    def raw_counts(self, names: list[str], run_id: str) -> DataFrame:
        parts = [
            self.read_parquet("raw", n, run_id=run_id).agg(
                F.lit(n).alias("entity"), F.count(F.lit(1)).cast("long").alias("raw_records")
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def scan_raw(self, entity: str, run_id: str) -> DataFrame:
        """One landed run's table with its run id as text."""
        df = self.read_parquet("raw", entity, run_id=run_id)
        return df.withColumn("run_id", F.lit(run_id).cast("string"))

    def scan_all_runs(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        """Every run of a table; run_id read as text (never inferred), so a
        filter on it prunes directories."""
        full = T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])
        return self.spark.read.schema(full).parquet(self.base_path(layer, table))

    def read_all_runs(self, *parts: str) -> DataFrame:
        """Every run of a table whose files carry their own run_id column
        (rule summaries, silver tables): files are read recursively, never
        inferring run ids from folder names."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.base_path(*parts))

    # gold layer ----------------------------------------------------------------
    def write_mart(self, df: DataFrame, name: str, run_id: str) -> None:
        self.write_parquet(df, "gold", name, "parquet", run_id=run_id)
        self.write_csv(self.read_parquet("gold", name, "parquet", run_id=run_id), "gold", name, "csv", run_id=run_id)

    def read_mart(self, name: str, run_id: str) -> DataFrame:
        return self.read_parquet("gold", name, "parquet", run_id=run_id)

    def read_mart_csv(self, name: str, run_id: str, schema: T.StructType) -> DataFrame:
        return self.read_csv(schema, "gold", name, "csv", run_id=run_id)

    # ledger ----------------------------------------------------------------------
    def append_ledger(self, record: DataFrame) -> None:
        record.write.mode("append").parquet(self.base_path("ledger"))

    def read_ledger(self, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.base_path("ledger"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # tables folded from several runs -------------------------------------------------
    def _versions(self, table: str) -> DataFrame:
        schema = "number long, folder string"
        try:
            return self.spark.read.schema(schema).json(self.base_path("current", table, "versions"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def read_current(self, table: str) -> DataFrame | None:
        """The newest version of a current table, or None before the first."""
        newest = self._versions(table).orderBy(F.desc("number")).first()
        return None if newest is None else self.spark.read.parquet(self.base_path("current", table, newest.folder))

    def write_current(self, df: DataFrame, table: str) -> DataFrame:
        """Write a new version beside the older ones, which `df` may read, then
        name it in the table's list of versions.  Readers see the version before
        until that line is there, so a write that fails changes nothing.  One
        writer at a time."""
        newest = self._versions(table).agg(F.max("number")).first()[0] or 0
        folder = f"version={newest + 1}-{uuid.uuid4().hex}"
        df.write.parquet(self.base_path("current", table, folder))
        self.spark.createDataFrame([(newest + 1, folder)], "number long, folder string").coalesce(1).write.mode("append").json(
            self.base_path("current", table, "versions"))
        return self.spark.read.parquet(self.base_path("current", table, folder))
