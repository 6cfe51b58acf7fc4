"""Tag every row of a table with the rules it breaks.

Validation adds one array column of violations to the table in a single
projection: every row rule of the contract becomes a Boolean expression, and
uniqueness and foreign-key results arrive as flags from joins against small
tables of bad keys (see `keys`).  Rules never short-circuit, so a row can
carry several violations.  Every quality output is then a cheap view of the
tagged table: valid rows, the exploded quarantine, per-rule counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import EntityContract
from ..functions import rules as R
from ..functions.expressions import INTERNAL, ROW_INDEX, SOURCE_FILE, null_safe, public_columns, row_as_json
from . import keys as K

VIOLATIONS = INTERNAL + "violations"
FIRST_ERROR = INTERNAL + "first_error"
INVALID = INTERNAL + "invalid"
DUPLICATE = INTERNAL + "dup"

VIOLATION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("rule_id", T.StringType()),
            T.StructField("rule_name", T.StringType()),
            T.StructField("severity", T.StringType()),
            T.StructField("rejection_reason", T.StringType()),
            T.StructField("source_layer", T.StringType()),
        ]
    )
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("rejection_reason", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
        T.StructField("original_payload", T.StringType()),
        T.StructField("source_layer", T.StringType()),
    ]
)


@dataclass
class ValidatedEntity:
    """One entity after validation.

    `tagged` is as large as the input, and lazy unless it was materialized.
    `flagged` holds only rows with at least one violation and is persisted or
    stored, because the quarantine, counts and the children's cascade all read it.
    """

    contract: EntityContract
    coerced: DataFrame
    rules: list[R.Rule]
    cascade_rules: list[R.Rule]
    tagged: DataFrame
    flagged: DataFrame
    present: set[str] = field(default_factory=set)
    cached: list[DataFrame] = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.contract.name

    def valid(self) -> DataFrame:
        """Rows with no error violation, public columns only."""
        return self.tagged.where(~F.col(INVALID)).select(*public_columns(self.coerced))

    def first_pass_valid(self) -> DataFrame:
        return self.tagged.where(~F.col(FIRST_ERROR)).select(*public_columns(self.coerced))

    def violations(self, run_id: str | None = None, rejected_at=None) -> DataFrame:
        """One row per (row, broken rule), shaped as the quarantine table."""
        pk = self.contract.primary_key
        record_id = F.col(pk).cast("string") if pk and pk in self.present else F.lit(None).cast("string")
        row_index = F.col(ROW_INDEX).cast("long") if ROW_INDEX in self.coerced.columns else F.lit(None).cast("long")
        payload_cols = public_columns(self.coerced)
        run = F.col("run_id") if run_id is None and "run_id" in self.coerced.columns else F.lit(run_id)
        stamp = F.lit(rejected_at).cast("timestamp") if rejected_at is not None else F.lit(None).cast("timestamp")
        v = F.col("__ql_v")
        return (
            self.flagged.select(
                run.cast("string").alias("run_id"),
                record_id.alias("record_id"),
                row_index.alias("row_index"),
                row_as_json(self.flagged, payload_cols).alias("original_payload"),
                F.explode(VIOLATIONS).alias("__ql_v"),
            )
            .select(
                "run_id",
                F.lit(self.name).alias("entity"),
                "record_id",
                "row_index",
                v["rule_id"].alias("rule_id"),
                v["rule_name"].alias("rule_name"),
                v["severity"].alias("severity"),
                v["rejection_reason"].alias("rejection_reason"),
                stamp.alias("rejected_at"),
                "original_payload",
                v["source_layer"].alias("source_layer"),
            )
        )

    def rejected_rows(self, payload: bool = False) -> DataFrame:
        """Each invalid row once, with its file, its position there and every
        rule it broke in either pass; with `payload`, also the row as JSON.  The
        table must have been read with both positions."""
        pk = self.contract.primary_key
        record_id = F.col(pk).cast("string") if pk in self.present else F.lit(None).cast("string")
        row = [row_as_json(self.flagged, public_columns(self.coerced)).alias("original_payload")] if payload else []
        return self.flagged.where(INVALID).select(
            F.lit(self.name).alias("entity"), F.col(SOURCE_FILE).alias("source_file"), F.col(ROW_INDEX).alias("row_index"),
            record_id.alias("record_id"), F.array_sort(F.array_distinct(F.col(VIOLATIONS)["rule_id"])).alias("rule_ids"), *row)

    def counts(self) -> DataFrame:
        """entity, raw_records, invalid_records, first_pass_invalid."""
        raw = self.coerced.agg(F.count(F.lit(1)).alias("raw_records"))
        bad = self.flagged.agg(
            F.count_if(F.col(INVALID)).alias("invalid_records"),
            F.count_if(F.col(FIRST_ERROR)).alias("first_pass_invalid"),
        )
        return _one_row_pair(raw, bad, self.name)

    def release(self) -> None:
        """Free the flagged rows and key tables this entity persisted."""
        for df in [self.flagged, *self.cached]:
            df.unpersist()


def _one_row_pair(raw: DataFrame, bad: DataFrame, entity: str) -> DataFrame:
    """Put two one-row aggregates side by side without a join: union them as
    tagged rows and fold with a second aggregate."""
    a = raw.select(F.col("raw_records"), F.lit(None).cast("long").alias("invalid_records"),
                   F.lit(None).cast("long").alias("first_pass_invalid"))
    b = bad.select(F.lit(None).cast("long").alias("raw_records"), "invalid_records", "first_pass_invalid")
    return a.unionByName(b).agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.max("raw_records"), F.lit(0)).cast("long").alias("raw_records"),
        F.coalesce(F.max("invalid_records"), F.lit(0)).cast("long").alias("invalid_records"),
        F.coalesce(F.max("first_pass_invalid"), F.lit(0)).cast("long").alias("first_pass_invalid"),
    )


def _violation(rule: R.Rule) -> Column:
    return F.struct(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.rule_name).alias("rule_name"),
        F.lit(rule.severity).alias("severity"),
        F.lit(rule.reason).alias("rejection_reason"),
        F.lit(rule.source_layer).alias("source_layer"),
    )


def _numeric(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.NumericType):
        return F.col(column)
    return F.col(column).try_cast("double")


def row_predicate(df: DataFrame, rule: R.Rule, as_of: date) -> Column:
    """The Boolean test of one row rule, NULL-safe."""
    c = F.col(rule.column)
    if rule.kind == R.NOT_NULL:
        return c.isNull()
    if rule.kind == R.ACCEPTED:
        values = [v for v in rule.values or () if v is not None]
        text = c if isinstance(df.schema[rule.column].dataType, T.StringType) else c.cast("string")
        return null_safe(c.isNotNull() & ~text.isin(values))
    if rule.kind == R.MIN_VALUE:
        return null_safe(_numeric(df, rule.column) < F.lit(rule.bound))
    if rule.kind == R.MAX_VALUE:
        return null_safe(_numeric(df, rule.column) > F.lit(rule.bound))
    if rule.kind == R.NOT_FUTURE:
        # A timestamp passes up to the last instant of the as-of day.
        return null_safe(F.to_date(c) > F.lit(as_of))
    raise ValueError(f"not a row rule: {rule.kind}")


@dataclass
class ParentKeys:
    """What a child needs to know about one referenced parent column."""

    keys: DataFrame  # distinct non-NULL raw values, column keys.KEY
    dead: DataFrame | None = None  # values with no surviving row, column keys.KEY


def validate_entity(
    coerced: DataFrame,
    contract: EntityContract,
    *,
    as_of: date,
    kinds: tuple[str, ...] = R.FIRST_PASS_KINDS,
    parents: dict[tuple[str, str], ParentKeys] | None = None,
    cascade_edges: set[tuple[str, str]] | None = None,
    duplicates: DataFrame | None = None,
    materialize=None,
) -> ValidatedEntity:
    """Apply the first-pass rules of `contract` (limited to `kinds`) and, for
    each foreign key listed in `cascade_edges` as (column, parent), the orphan
    rule against the parent's dead keys.

    `parents` maps (parent entity, parent column) to its key sets; foreign
    keys whose parent is not given are skipped.  `duplicates` may pass a
    precomputed set of repeated primary-key values.  `materialize`, if
    given, stores the tagged rows (for example as a written table) and returns
    them read back, so that the rules and key joins run once for all outputs; by
    default only rows that broke a rule are persisted.
    """
    parents = parents or {}
    present = set(coerced.columns)
    rules = R.first_pass_rules(contract, present, as_of, kinds)
    fk_rules = [
        r for r in rules
        if r.kind == R.FOREIGN_KEY and (r.parent, r.parent_column) in parents
    ]
    rules = [r for r in rules if r.kind != R.FOREIGN_KEY or r in fk_rules]
    df = coerced
    predicates: list[tuple[R.Rule, Column]] = []

    for r in rules:
        if r.kind in R.ROW_KINDS:
            predicates.append((r, row_predicate(df, r, as_of)))

    # Bad-key tables: repeated primary keys, and per foreign key the values
    # missing from the parent (plus, when cascading, the parent's dead keys).
    joins: list[tuple[str, DataFrame, dict[str, str]]] = []
    unique_rule = next((r for r in rules if r.kind == R.UNIQUE), None)
    if unique_rule is not None:
        pk = contract.primary_key
        dups = duplicates if duplicates is not None else K.duplicate_keys(coerced, pk)
        joins.append((pk, dups.select(K.KEY, F.lit(True).alias("d")), {"d": DUPLICATE}))
        predicates.append((unique_rule, F.col(pk).isNotNull() & F.col(DUPLICATE)))

    cascade_rules: list[R.Rule] = []
    cascade_flags: list[tuple[R.Rule, str]] = []
    for i, r in enumerate(fk_rules):
        pk = parents[(r.parent, r.parent_column)]
        missing_col, dead_col = f"{INTERNAL}fkm{i}", f"{INTERNAL}fkd{i}"
        missing = K.missing_keys(K.distinct_keys(coerced, r.column), pk.keys)
        flags = missing.select(K.KEY, F.lit(True).alias("m"), F.lit(False).alias("x"))
        cascaded = cascade_edges is not None and (r.column, r.parent) in cascade_edges and pk.dead is not None
        if cascaded:
            flags = flags.unionByName(pk.dead.select(K.KEY, F.lit(False).alias("m"), F.lit(True).alias("x")))
        joins.append((r.column, flags, {"m": missing_col, "x": dead_col}))
        predicates.append((r, F.col(missing_col)))
        if cascaded:
            cr = R.silver_fk_rule(contract.name, r.column, r.parent, r.parent_column)
            cascade_rules.append(cr)
            cascade_flags.append((cr, dead_col))

    cached: list[DataFrame] = []
    for (column, _, names), table in zip(joins, K.measured([t for _, t, _ in joins], cached)):
        df = K.attach_flags(df, column, table, names)

    # Keep the contract's rule order in the violation array.
    order = {r.rule_id: i for i, r in enumerate(rules)}
    predicates.sort(key=lambda p: order[p[0].rule_id])
    first_error: Column = F.lit(False)
    for _, p in predicates:
        first_error = first_error | p
    cascade_preds = [(cr, ~F.col(FIRST_ERROR) & F.col(cr.column).isNotNull() & F.col(flag)) for cr, flag in cascade_flags]

    staged = df.withColumn(FIRST_ERROR, first_error)
    invalid: Column = F.col(FIRST_ERROR)
    for _, p in cascade_preds:
        invalid = invalid | p
    all_preds = predicates + cascade_preds
    if all_preds:
        tags = F.array_compact(F.array(*[F.when(p, _violation(r)) for r, p in all_preds]))
    else:
        tags = F.array().cast(VIOLATION_TYPE)
    tagged = staged.select(
        *[F.col(c) for c in coerced.columns],
        F.col(FIRST_ERROR),
        invalid.alias(INVALID),
        tags.cast(VIOLATION_TYPE).alias(VIOLATIONS),
    )
    if materialize is not None:
        tagged = materialize(tagged, contract.name)
        flagged = tagged.where(INVALID)
    else:
        flagged = tagged.where(INVALID).persist(StorageLevel.MEMORY_AND_DISK)
    return ValidatedEntity(contract, coerced, rules, cascade_rules, tagged, flagged, present, cached)


def dead_keys(entity: ValidatedEntity, column: str, first_pass_only: bool = False) -> DataFrame:
    """Values of `column` held by no row that survives (or, with
    `first_pass_only`, by no row that passed the first pass).

    For the primary key this reads only the flagged rows: a key with a
    surviving row occurs once, so a failing row's key has no surviving copy.
    Any other column needs the general test over the whole table.
    """
    flag = FIRST_ERROR if first_pass_only else INVALID
    if column == entity.contract.primary_key:
        return (
            entity.flagged.where(F.col(flag) & F.col(column).isNotNull())
            .select(F.col(column).alias(K.KEY))
            .distinct()
        )
    return (
        entity.tagged.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(K.KEY))
        .agg(F.bool_or(~F.col(flag)).alias("__ql_alive"))
        .where(~F.col("__ql_alive"))
        .select(K.KEY)
    )
