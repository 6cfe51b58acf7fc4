"""Key sets for uniqueness and referential checks.

Each check first reduces a table to a set of distinct keys (one short row for
each key; partial aggregation collapses a hot key on the map side), compares key
sets, and keeps only the few *bad* keys.  Those are counted and then attached to
the table: up to `BROADCAST_ROWS` of them are sent to every executor, so that the
table itself is not shuffled, least of all by a column with few values.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..concurrency import in_parallel

KEY = "__ql_key"

#: Key tables of at most so many rows are sent whole to every executor (about 200 MB there).
BROADCAST_ROWS = 2_000_000


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of `column`, as one column named KEY."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(KEY)).distinct()


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of `column` that occur on two or more rows.

    A `groupBy` with a partial count, not a window: a key held by a third of
    all rows is counted map-side and reaches the shuffle as one row per task.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(KEY))
        .agg(F.count(F.lit(1)).alias("__ql_n"))
        .where(F.col("__ql_n") > 1)
        .select(KEY)
    )


def missing_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Child key values absent from the parent key set (both distinct)."""
    return child_keys.join(parent_keys, on=KEY, how="left_anti")


def measured(parts: list[DataFrame], cached: list[DataFrame], limit: int | None = None) -> list[DataFrame]:
    """Compute small tables once and count them, so that joins are planned by
    their real size before the other side is shuffled: up to `limit` rows
    (`BROADCAST_ROWS` by default) are broadcast.  Appends to `cached` what the caller
    must free."""
    limit = BROADCAST_ROWS if limit is None else limit
    tables = [p.persist(StorageLevel.MEMORY_AND_DISK) for p in parts]
    cached.extend(tables)
    return [F.broadcast(t) if n <= limit else t for t, n in zip(tables, in_parallel([t.count for t in tables]))]


def attach_flags(df: DataFrame, column: str, flags: DataFrame, names: dict[str, str]) -> DataFrame:
    """Left-join a table of distinct bad keys (KEY plus Boolean columns) on
    `column` and expose its flags under `names` (flag -> new name), false
    where the key is not listed."""
    alias = f"__ql_k{len(df.columns)}"
    right = flags.select(F.col(KEY).alias(alias), *[F.col(k).alias(v) for k, v in names.items()])
    joined = df.join(right, df[column] == right[alias], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(v), F.lit(False)).alias(v) for v in names.values()],
    )
