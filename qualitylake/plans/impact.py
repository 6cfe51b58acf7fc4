"""What defects cost further down, and what a change of contracts would move."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import ROW_INDEX, SOURCE_FILE
from ..operators import keys as K
from ..operators.quality import union_all
from ..operators.validate import FIRST_ERROR, VIOLATIONS, ValidatedEntity
from .silver import SilverResult

ROW = [SOURCE_FILE, ROW_INDEX]
CAUSE = ["entity", "rule_id"]

#: So many bitmaps of 4 KB, for about 800 million rows, are sent whole to every executor.
BROADCAST_BITMAPS = 25_000


def _own_causes(v: ValidatedEntity, *columns: Column) -> DataFrame:
    """A row for each first-pass rule that a row of the entity broke."""
    return v.flagged.where(FIRST_ERROR).select(*columns, F.lit(v.name).alias("entity"), F.explode(F.col(VIOLATIONS)["rule_id"]).alias("rule_id"))


def defect_impact(result: SilverResult, keep: Callable[[DataFrame, str], DataFrame], value: dict[str, Column] | None = None) -> DataFrame:
    """(entity, rule_id, failed_records, orphaned_records, orphaned_value) for
    each first-pass rule that some row broke.

    Causes travel down the foreign keys with the keys that did not survive: a
    parent row passes on the rules it broke itself or, if it is an orphan, those
    it was given.  An orphan counts once for each of its causes, whatever paths
    lead there.  A key carries at most as many causes as there are rules.

    Tables must have been read with file and position.  `keep` stores an
    intermediate table under a name and reads it back; `value` gives what a lost
    row of an entity is worth.
    """
    referenced = {(fk.parent, fk.parent_column) for e in result.contracts.entities for fk in e.foreign_keys}
    passed_on: dict[tuple[str, str], DataFrame] = {}
    orphans = []
    for v in result.entities.values():
        worth = (value or {}).get(v.name, F.lit(None)).cast("decimal(38,6)").alias("worth")
        lost = v.flagged.where(~F.col(FIRST_ERROR))
        found = [
            lost.where(F.array_contains(F.col(VIOLATIONS)["rule_id"], rule.rule_id))
            .select(*ROW, worth, F.col(rule.column).alias("key")).join(passed_on[rule.parent, rule.parent_column], "key").drop("key")
            for rule in v.cascade_rules
        ]
        given = keep(union_all(found).distinct(), f"orphans_{v.name}") if found else None
        if given is not None:
            orphans.append(given)
        for column in {c for parent, c in referenced if parent == v.name and c in v.present}:
            causes = _own_causes(v, F.col(column).alias("key"))
            if given is not None:
                causes = causes.unionByName(lost.select(*ROW, F.col(column).alias("key")).join(given, ROW).select("key", *CAUSE))
            passed_on[v.name, column] = keep(causes.where("key is not null").distinct(), f"causes_{v.name}_{column}")
    failed = union_all([_own_causes(v) for v in result.entities.values()]).groupBy(*CAUSE).agg(F.count(F.lit(1)).alias("failed_records"))
    if not orphans:
        return failed.select(*CAUSE, "failed_records", F.lit(0).cast("long").alias("orphaned_records"), F.lit(0.0).alias("orphaned_value"))
    cost = union_all(orphans).groupBy(*CAUSE).agg(F.count(F.lit(1)).alias("orphaned_records"), F.sum("worth").alias("worth"))
    return failed.join(cost, CAUSE, "left").select(
        *CAUSE, "failed_records", F.coalesce("orphaned_records", F.lit(0)).cast("long").alias("orphaned_records"),
        F.coalesce(F.col("worth").cast("double"), F.lit(0.0)).alias("orphaned_value"))


def _marked(rows: DataFrame) -> DataFrame:
    """The places of `rows`, exactly, as one bitmap for each 32,768 positions of a file."""
    return rows.groupBy("entity", "source_file", F.bitmap_bucket_number("row_index").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row_index")).alias("marks"))


def _unmarked(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows whose place is not in `marked`."""
    bit = F.bitmap_bit_position("row_index")
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), 1)), 16, 10).cast("int")
    listed = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return (rows.withColumn("bucket", F.bitmap_bucket_number("row_index")).join(marked, ["entity", "source_file", "bucket"], "left")
            .where(F.col("marks").isNull() | ~listed).select(*rows.columns))


def moved_rows(before: SilverResult, after: SilverResult) -> DataFrame:
    """Rows of one batch that only one of two validations rejects: `change`
    (newly_valid or newly_invalid), their place, payload and the rules they broke
    there.  Only rejected rows are compared, and only bitmaps of their places are
    exchanged, not the rows.  The bitmaps are kept until `before` is released."""
    old, new = before.rejected_rows(payload=True), after.rejected_rows(payload=True)
    was, now = K.measured([_marked(old), _marked(new)], before.cached, BROADCAST_BITMAPS)
    return (_unmarked(old, now).withColumn("change", F.lit("newly_valid"))
            .unionByName(_unmarked(new, was).withColumn("change", F.lit("newly_invalid"))))


def contract_change_impact(before: SilverResult, after: SilverResult, moved: DataFrame) -> DataFrame:
    """Per entity, how many of its raw rows stay or change sides between two
    validations of one batch, and the gate's status under each.  `moved` is the
    stored result of `moved_rows`."""
    sides = moved.groupBy("entity").agg(F.count_if(F.col("change") == "newly_valid").alias("newly_valid"),
                                        F.count_if(F.col("change") == "newly_invalid").alias("newly_invalid"))
    counts = before.counts().select("entity", "raw_records", "invalid_records").join(sides, "entity", "left").fillna(0)
    return counts.select(
        "entity", (F.col("raw_records") - F.col("invalid_records") - F.col("newly_invalid")).alias("still_valid"), "newly_valid",
        "newly_invalid", (F.col("invalid_records") - F.col("newly_valid")).alias("still_invalid"),
        before.gate().select("status").scalar().alias("gate_before"), after.gate().select("status").scalar().alias("gate_after"))
