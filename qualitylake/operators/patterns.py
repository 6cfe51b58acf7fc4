"""Check ids against their declared formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contracts import BatchContract
from .quality import union_all

RULE_NAME = "id format"


def declared_patterns(contracts: BatchContract) -> dict[str, dict[str, str]]:
    """Per entity, the format of each column that has one.  A foreign key without
    a format of its own takes that of the column it refers to."""
    out = {}
    for e in contracts.entities:
        own = {c.name: c.pattern for c in e.columns}
        for fk in e.foreign_keys:
            parent = contracts.by_name.get(fk.parent)
            if own.get(fk.column) is None and parent is not None and fk.parent_column in parent.column_names:
                own[fk.column] = parent.column(fk.parent_column).pattern
        out[e.name] = {name: pattern for name, pattern in own.items() if pattern is not None}
    return out


def check_pattern(tables: dict[str, DataFrame], contracts: BatchContract) -> DataFrame:
    """One row for each value that doesn't match its column's format as a whole,
    from first to last character.  NULL passes; columns that a table lacks are
    skipped.  Each table is scanned once."""
    parts = []
    for name, patterns in declared_patterns(contracts).items():
        df, pk = tables[name], contracts[name].primary_key
        broken = [
            F.when(F.col(c).isNotNull() & ~F.col(c).cast("string").rlike(rf"\A(?:{pattern})\z"), F.struct(
                F.lit(f"{name}_{c}_pattern").alias("rule_id"), F.lit(RULE_NAME).alias("rule_name"),
                F.lit(f"{c} must match {pattern}").alias("rejection_reason")))
            for c, pattern in patterns.items() if c in df.columns
        ]
        if broken:
            record_id = F.col(pk).cast("string") if pk in df.columns else F.lit(None).cast("string")
            parts.append(df.select(F.lit(name).alias("entity"), record_id.alias("record_id"),
                                   F.inline(F.array_compact(F.array(*broken)))))
    if not parts:
        raise ValueError("no column of these tables has a declared format")
    return union_all(parts)
