"""Coerce, validate and cascade a whole batch.

Entities are processed parents first.  The first pass applies each entity's
row, uniqueness and foreign-key rules.  The cascade then rejects rows whose
parent did not survive:

* ``transitive`` (default): a parent survives only if it broke no rule in
  either pass, so the items of an orphaned order are orphans too;
* ``single_pass``: a parent counts when it passed the first pass, and only
  the edges in ``cascade_edges`` are followed;
* ``None``: no cascade.

Everything is lazy except the small tables of bad keys and flagged rows,
which are materialised once and reused by every output.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import QualitySettings
from ..contracts import BatchContract
from ..functions import rules as R
from ..functions.expressions import public_columns
from ..operators import keys as K
from ..operators import quality as Q
from ..operators.coerce import coerce_types
from ..operators.validate import ParentKeys, ValidatedEntity, dead_keys, validate_entity

TRANSITIVE = "transitive"
SINGLE_PASS = "single_pass"


@dataclass
class SilverResult:
    spark: SparkSession
    contracts: BatchContract
    run_id: str
    as_of: date
    settings: QualitySettings
    entities: dict[str, ValidatedEntity]
    freshness_target: tuple[str, str] | None
    rejected_at: datetime | None = None
    _counts: DataFrame | None = field(default=None, repr=False)
    cached: list[DataFrame] = field(default_factory=list, repr=False)

    def silver(self, name: str, project_facts: bool = True) -> DataFrame:
        """Rows of `name` with no error in either pass.  A fact table (one with
        foreign keys) keeps only its declared columns plus run_id; a
        dimension keeps every column."""
        v = self.entities[name]
        df = v.valid()
        if project_facts and v.contract.foreign_keys:
            keep = [c for c in v.contract.column_names if c in v.present] + ["run_id"]
            df = df.select(*keep)
        return df

    def quarantine(self) -> DataFrame:
        """Every violation of both passes over all entities."""
        return Q.union_all([v.violations(self.run_id, self.rejected_at) for v in self.entities.values()])

    def rejected_rows(self, payload: bool = False) -> DataFrame:
        """Every invalid row of every entity once, and where it was read."""
        return Q.union_all([v.rejected_rows(payload) for v in self.entities.values()])

    def counts(self) -> DataFrame:
        """entity, raw_records, silver_records, invalid_records (rows, each once)."""
        if self._counts is None:
            parts = Q.union_all([v.counts() for v in self.entities.values()])
            self._counts = parts.select(
                "entity",
                "raw_records",
                (F.col("raw_records") - F.col("invalid_records")).alias("silver_records"),
                "invalid_records",
                "first_pass_invalid",
            )
        return self._counts

    def freshness(self) -> DataFrame | None:
        if self.freshness_target is None or self.freshness_target[0] not in self.entities:
            return None
        entity, column = self.freshness_target
        v = self.entities[entity]
        if column not in v.present:
            return None
        return Q.check_freshness(v.coerced, entity, column, self.as_of, self.settings.freshness_days)

    def catalog(self) -> DataFrame:
        entries: list[tuple[R.Rule, bool]] = []
        for v in self.entities.values():
            for rule in R.presence_rules(v.contract):
                entries.append((rule, rule.column in v.present))
            entries.extend((r, True) for r in v.rules)
        return Q.rule_catalog(self.spark, entries)

    def rule_summary(self) -> DataFrame:
        """One row per first-pass rule, passing rules included."""
        failures = (
            self.quarantine()
            .where(F.col("source_layer") == "raw")
            .groupBy("entity", "rule_id")
            .agg(F.count(F.lit(1)).alias("failed_records"))
        )
        totals = self.counts().select("entity", "raw_records")
        return Q.rule_summary(self.catalog(), totals, failures, self.freshness(), self.run_id)

    def gate(self, quarantine_path: str | None = None) -> DataFrame:
        return Q.quality_gate(self.counts(), self.settings.max_invalid_rate, quarantine_path)

    def release(self) -> None:
        """Free every table this validation persisted."""
        for v in self.entities.values():
            v.release()
        for df in self.cached:
            df.unpersist()


def build_silver(
    tables: dict[str, DataFrame],
    contracts: BatchContract,
    *,
    run_id: str,
    as_of: date,
    settings: QualitySettings = QualitySettings(),
    cascade: str | None = TRANSITIVE,
    cascade_edges: set[tuple[str, str]] | None = None,
    freshness_target: tuple[str, str] | None = None,
    kinds: tuple[str, ...] = R.FIRST_PASS_KINDS,
    rejected_at: datetime | None = None,
    materialize=None,
) -> SilverResult:
    """Validate every entity of `contracts` found in `tables`.

    `cascade_edges` lists (entity, column) foreign keys to cascade over; by
    default every declared foreign key.  A foreign key whose parent table is
    not in the batch is an error; one whose parent column is absent is
    skipped (its presence rule reports it).  `materialize(df, entity)`
    stores each entity's tagged rows (see `validate_entity`).
    """
    if cascade not in (TRANSITIVE, SINGLE_PASS, None):
        raise ValueError(f"unknown cascade mode {cascade!r}")
    spark = next(iter(tables.values())).sparkSession
    missing = [e.name for e in contracts.entities if e.name not in tables]
    if missing:
        raise ValueError(f"no table for entities {missing}")
    validated: dict[str, ValidatedEntity] = {}
    key_sets: dict[tuple[str, str], DataFrame] = {}
    for e in contracts.entities:
        coerced = coerce_types(tables[e.name], e, run_id)
        parents: dict[tuple[str, str], ParentKeys] = {}
        edges: set[tuple[str, str]] = set()
        for fk in e.foreign_keys:
            if fk.parent == e.name:
                raise ValueError(f"{e.name}.{fk.column} refers to its own table, which the cascade cannot follow")
            if fk.parent not in validated:
                if fk.parent not in tables:
                    raise ValueError(f"{e.name}.{fk.column} references {fk.parent}, which is not in the batch")
                continue
            parent = validated[fk.parent]
            if fk.parent_column not in parent.present:
                continue
            key = (fk.parent, fk.parent_column)
            if key not in key_sets:
                key_sets[key] = K.distinct_keys(parent.coerced, fk.parent_column)
            dead = None
            if cascade is not None and (cascade_edges is None or (e.name, fk.column) in cascade_edges):
                dead = dead_keys(parent, fk.parent_column, first_pass_only=(cascade == SINGLE_PASS))
                edges.add((fk.column, fk.parent))
            parents[key] = ParentKeys(key_sets[key], dead)
        validated[e.name] = validate_entity(
            coerced,
            e,
            as_of=as_of,
            kinds=kinds,
            parents=parents,
            cascade_edges=edges,
            materialize=materialize,
        )
    return SilverResult(spark, contracts, run_id, as_of, settings, validated, freshness_target, rejected_at)


def silver_columns(result: SilverResult, name: str) -> list[str]:
    return public_columns(result.entities[name].coerced)


def first_pass(
    tables: dict[str, DataFrame],
    contracts: BatchContract,
    entity: str,
    *,
    run_id: str | None,
    as_of: date,
    kinds: tuple[str, ...] = R.FIRST_PASS_KINDS,
    settings: QualitySettings = QualitySettings(),
) -> ValidatedEntity:
    """First-pass validation of one entity alone: its row rules, uniqueness
    and foreign keys against the unvalidated parents (their raw keys,
    invalid rows and copies included).  No cascade."""
    contract = contracts[entity]
    coerced = coerce_types(tables[entity], contract, run_id)
    parents: dict[tuple[str, str], ParentKeys] = {}
    if R.FOREIGN_KEY in kinds:
        for fk in contract.foreign_keys:
            if fk.parent not in tables:
                raise ValueError(f"{entity}.{fk.column} references {fk.parent}, which is not in the batch")
            parent = coerce_types(tables[fk.parent], contracts[fk.parent]) if fk.parent in contracts.by_name \
                else tables[fk.parent]
            if fk.parent_column in parent.columns:
                parents[(fk.parent, fk.parent_column)] = ParentKeys(K.distinct_keys(parent, fk.parent_column))
    return validate_entity(coerced, contract, as_of=as_of, kinds=kinds, parents=parents)
