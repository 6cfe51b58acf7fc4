"""Keep daily revenue current while order lines arrive as a stream.

A line counts when it passes its row rules, its order and product survived
validation (read whole, as static tables), its order is a revenue order, and
its line id occurs exactly once in the whole stream.  A micro-batch writes its
lines under its batch id with overwrite, so a replayed batch replaces its own
output.  These files are the memory across micro-batches: current revenue counts
each line's copies in all of them and leaves out lines that came more than once.
No task holds the ids of earlier lines, however long the stream runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..contracts import EntityContract
from ..functions import rules as R
from ..functions.expressions import line_amount, null_safe, round_money
from ..operators.coerce import coerce_types
from ..operators.validate import row_predicate
from ..sources.lake import PARQUET_OPTIONS

LINE_SCHEMA = "line_id string, order_date date, amount decimal(38,6)"


def eligible_lines(
    items: DataFrame,
    contract: EntityContract,
    orders: DataFrame,
    products: DataFrame,
    *,
    as_of: date,
    revenue_statuses: tuple[str, ...] = ("paid", "shipped"),
) -> DataFrame:
    """Stream lines with their id (the contract's primary key), day and exact
    amount, joined to the static surviving orders and products.  Lines that
    don't count have no amount; they still make another copy of theirs one too
    many."""
    key = contract.primary_key
    coerced = coerce_types(items, contract)
    row_ok = F.lit(True)
    for rule in R.first_pass_rules(contract, set(coerced.columns), as_of, R.ROW_KINDS):
        row_ok = row_ok & ~row_predicate(coerced, rule, as_of)
    heads = orders.select(
        F.col("order_id").alias("__o"), "order_date",
        F.col("order_status").isin(*revenue_statuses).alias("__revenue"),
    )
    known = products.select(F.col("product_id").alias("__p"), F.lit(True).alias("__product"))
    joined = (
        coerced.where(F.col(key).isNotNull())
        .join(heads, F.col("order_id") == F.col("__o"), "left")
        .join(known, F.col("product_id") == F.col("__p"), "left")
    )
    eligible = null_safe(row_ok & F.col("__o").isNotNull() & F.col("__revenue") & F.col("__product").isNotNull())
    return joined.select(
        F.col(key).cast("string").alias("line_id"), "order_date",
        F.when(eligible, line_amount(F.col("quantity"), F.col("unit_price"))).cast("decimal(38,6)").alias("amount"),
    )


def start_revenue_stream(
    lines: DataFrame,
    *,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the revenue stream over `eligible_lines` output."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(f"{output}/lines/batch_id={batch_id}")

    writer = lines.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_revenue(spark: SparkSession, output: str, scale: int = 2) -> DataFrame:
    """Current daily revenue of the lines that came once."""
    schema = T.StructType([*spark.createDataFrame([], LINE_SCHEMA).schema.fields, T.StructField("batch_id", T.LongType())])
    lines = spark.read.schema(schema).parquet(f"{output}/lines")
    # with one copy, the greatest day and amount are that copy's own
    once = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"), F.max("order_date").alias("order_date"),
                                        F.max("amount").alias("amount")).where("copies = 1 and amount is not null")
    return once.groupBy("order_date").agg(round_money(F.sum("amount"), scale).alias("revenue")).orderBy("order_date")
