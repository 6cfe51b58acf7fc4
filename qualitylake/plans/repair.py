"""Repair values that have only one possible meaning, and drop exact copies.

Only spelling is mended: outer spaces and the case of ASCII letters.  A value
changes when a single accepted value or parent key is left that it can mean.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import BatchContract, EntityContract
from ..functions.expressions import INTERNAL, ascii_lower, public_columns
from ..operators import keys as K

OLD = INTERNAL + "old_"
COPIED = INTERNAL + "copied"
CHANGES = "array<struct<column_name: string, old_value: string, new_value: string>>"


@dataclass
class RepairedEntity:
    """An entity's rows after repair, copies dropped, and a log with a row for each
    changed value of each raw row."""

    rows: DataFrame
    changes: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Free the key tables this repair persisted."""
        for df in self.cached:
            df.unpersist()


def plain(value: Column) -> Column:
    """A value without outer spaces and with A to Z in lower case."""
    return ascii_lower(F.trim(value))


def _listed(value: Column, accepted: tuple[str, ...]) -> Column:
    """The only accepted value that an unlisted one can mean, else the value."""
    by_form: dict[str, list[str]] = {}
    for a in dict.fromkeys(accepted):
        form = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in a.strip(" "))
        by_form.setdefault(form, []).append(a)
    out = value
    for form, meant in by_form.items():
        if len(meant) == 1:
            out = F.when(~value.isin(*accepted) & (plain(value) == form), F.lit(meant[0])).otherwise(out)
    return out


def _known_keys(df: DataFrame, column: str, parent: DataFrame, parent_column: str, cached: list[DataFrame]) -> DataFrame:
    """Replace references to no parent key by the only key that they can mean."""
    keys = K.distinct_keys(parent, parent_column)
    meant = keys.groupBy(plain(F.col(K.KEY)).alias("form")).agg(F.count(F.lit(1)).alias("n"), F.min(K.KEY).alias("meant")).where("n = 1")
    missing = K.missing_keys(K.distinct_keys(df, column), keys)
    fixes = missing.select(F.col(K.KEY), plain(F.col(K.KEY)).alias("form")).join(meant, "form").select(K.KEY, "meant")
    [fixes] = K.measured([fixes], cached)
    joined = df.join(fixes, df[column] == fixes[K.KEY], "left")
    return joined.select(*[F.coalesce("meant", column).alias(c) if c == column else F.col(c) for c in df.columns])


def _without_copies(df: DataFrame, primary_key: str | None, cached: list[DataFrame]) -> DataFrame:
    """Rows that differ in some column.  Copies share their primary key, so only rows
    whose key is repeated or NULL are compared whole."""
    if primary_key not in df.columns:
        return df.distinct()
    repeated = K.duplicate_keys(df, primary_key).select(K.KEY, F.lit(True).alias("repeated"))
    marked = K.attach_flags(df, primary_key, K.measured([repeated], cached)[0], {"repeated": COPIED})
    compared = F.col(COPIED) | F.col(primary_key).isNull()
    return marked.where(~compared).select(*df.columns).unionByName(marked.where(compared).select(*df.columns).distinct())


def repair_entity(tables: dict[str, DataFrame], contract: EntityContract) -> RepairedEntity:
    """Repair one entity: values outside their accepted list, then references to
    keys that no raw parent row holds, then copies equal in every column (NULL
    equals NULL, NaN equals NaN).  Primary keys and other values never change."""
    raw = tables[contract.name]
    df = raw.select(*public_columns(raw))
    columns = df.columns
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != contract.primary_key}
    listed = {c.name: c.accepted_values for c in contract.columns if c.name in texts and c.accepted_values}
    references = [fk for fk in contract.foreign_keys if fk.column in texts and fk.parent_column in tables[fk.parent].columns]
    mended = [c for c in columns if c in listed or any(fk.column == c for fk in references)]
    df = df.select(*[_listed(F.col(c), listed[c]).alias(c) if c in listed else F.col(c) for c in columns],
                   *[F.col(c).alias(OLD + c) for c in mended])
    cached: list[DataFrame] = []
    for fk in references:
        df = _known_keys(df, fk.column, tables[fk.parent], fk.parent_column, cached)
    changes = [F.when(~F.col(c).eqNullSafe(F.col(OLD + c)), F.struct(F.lit(c).alias("column_name"), F.col(OLD + c).alias("old_value"),
                                                                     F.col(c).alias("new_value"))) for c in mended]
    record_id = F.col(contract.primary_key).cast("string") if contract.primary_key in columns else F.lit(None).cast("string")
    log = df.select(F.lit(contract.name).alias("entity"), record_id.alias("record_id"), F.inline(F.array_compact(F.array(*changes)).cast(CHANGES)))
    return RepairedEntity(_without_copies(df.select(*columns), contract.primary_key, cached), log, cached)


def repair_batch(tables: dict[str, DataFrame], contracts: BatchContract) -> dict[str, RepairedEntity]:
    """Repair every entity against the raw keys of its parents, which no repair
    changes, so that repairing the result again changes nothing."""
    return {e.name: repair_entity(tables, e) for e in contracts.entities}
