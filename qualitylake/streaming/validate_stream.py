"""Validate rows as they arrive in a stream.

Only row rules apply (required values, accepted values, ranges, future
dates): they judge each row alone, so a micro-batch can be judged without the
rest of the stream.  Each micro-batch writes its violations to the quarantine
and its passing rows to silver under a folder named for the batch id, with
overwrite.  A batch replayed after a restart therefore replaces its own
output, and the checkpoint makes the source resume where it stopped: no
output row is lost or repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..contracts import EntityContract
from ..functions import rules as R
from ..operators.coerce import coerce_types
from ..operators.validate import QUARANTINE_SCHEMA, validate_entity


def validate_micro_batch(batch: DataFrame, contract: EntityContract, as_of: date, run_id: str | None):
    coerced = coerce_types(batch, contract, run_id)
    return validate_entity(coerced, contract, as_of=as_of, kinds=R.ROW_KINDS)


def start_validation_stream(
    rows: DataFrame,
    contract: EntityContract,
    *,
    as_of: date,
    output: str,
    checkpoint: str,
    run_id: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start validating a streaming DataFrame into `output`/quarantine and
    `output`/silver.  With `available_now`, the query processes what is
    available and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        v = validate_micro_batch(batch, contract, as_of, run_id)
        try:
            v.violations(run_id).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
            v.valid().write.mode("overwrite").parquet(f"{output}/silver/batch_id={batch_id}")
        finally:
            v.release()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Every violation written so far (all micro-batches)."""
    schema = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(f"{output}/quarantine").drop("batch_id")
    except AnalysisException:
        # No micro-batch has run yet.
        return spark.createDataFrame([], QUARANTINE_SCHEMA)


def read_stream_silver(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/silver").drop("batch_id")
