"""Declarative table contracts.

A contract says, per entity, which columns exist, their types, which are
required, which values or ranges they accept, the primary key and the foreign
keys.  Contracts are schema metadata: their size grows with the number of
declared columns, never with the data, so the driver turns them into Spark
`Column` expressions once and the executors do all row work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Contract type names and the Spark SQL types they stand for.
CONTRACT_TYPES = {
    "string": "string",
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "date": "date",
    "datetime": "timestamp_ntz",
}

TEMPORAL_TYPES = ("date", "datetime")

# A contract table larger than this is not a schema description.


@dataclass(frozen=True)
class ColumnContract:
    name: str
    data_type: str
    position: int = 0
    nullable: bool = True
    accepted_values: tuple[str, ...] | None = None
    minimum: float | None = None
    maximum: float | None = None
    pattern: str | None = None

    @property
    def spark_type(self) -> str | None:
        """Spark type name, or None for an unknown contract type (column left as read)."""
        return CONTRACT_TYPES.get(self.data_type)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class EntityContract:
    name: str
    primary_key: str | None
    columns: tuple[ColumnContract, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnContract:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} declares no column {name}")


@dataclass(frozen=True)
class BatchContract:
    """Contracts of every entity of a batch, parents listed before children."""

    entities: tuple[EntityContract, ...]
    by_name: dict[str, EntityContract] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "by_name", {e.name: e for e in self.entities})

    def __getitem__(self, name: str) -> EntityContract:
        return self.by_name[name]

    @property
    def names(self) -> list[str]:
        return [e.name for e in self.entities]


def order_by_dependencies(entities: list[EntityContract], preferred: list[str] | None = None) -> list[EntityContract]:
    """Order entities so that every parent comes before its children.

    Among entities whose parents are all placed, `preferred` order wins, then
    the name.  A foreign-key cycle is rejected because no cascade could
    settle it.
    """
    rank = {n: i for i, n in enumerate(preferred or [])}
    pending = {e.name: e for e in entities}
    placed: list[EntityContract] = []
    done: set[str] = set()
    while pending:
        ready = [
            e for e in pending.values()
            if all(fk.parent in done or fk.parent not in pending or fk.parent == e.name for fk in e.foreign_keys)
        ]
        if not ready:
            raise ValueError(f"foreign keys form a cycle among {sorted(pending)}")
        ready.sort(key=lambda e: (rank.get(e.name, len(rank)), e.name))
        nxt = ready[0]
        placed.append(nxt)
        done.add(nxt.name)
        del pending[nxt.name]
    return placed


def contracts_from_rows(rows: list[dict], preferred_order: list[str] | None = None) -> BatchContract:
    """Build contracts from column-contract records (one per declared column)."""
    grouped: dict[str, list[dict]] = {}
    for r in rows:
        grouped.setdefault(r["entity"], []).append(r)
    entities = []
    for name, cols in grouped.items():
        cols = sorted(cols, key=lambda r: (r.get("position") or 0, r["column_name"]))
        columns = []
        fks = []
        pk = None
        for r in cols:
            accepted = r.get("accepted_values")
            columns.append(
                ColumnContract(
                    name=r["column_name"],
                    data_type=r["data_type"],
                    position=int(r.get("position") or 0),
                    nullable=bool(r["nullable"]) if r.get("nullable") is not None else True,
                    accepted_values=tuple(accepted) if accepted else None,
                    minimum=r.get("min_value"),
                    maximum=r.get("max_value"),
                    pattern=r.get("pattern"),
                )
            )
            if r.get("is_primary_key"):
                if pk is not None:
                    raise ValueError(f"{name} declares more than one primary key column")
                pk = r["column_name"]
            if r.get("references_entity"):
                fks.append(ForeignKey(r["column_name"], r["references_entity"], r["references_column"]))
        entities.append(EntityContract(name, pk, tuple(columns), tuple(fks)))
    return BatchContract(tuple(order_by_dependencies(entities, preferred_order)))


def load_contracts(column_contracts: DataFrame, preferred_order: list[str] | None = None) -> BatchContract:
    """Read a column-contract table (entity, column_name, position, data_type, nullable,
    accepted_values, min_value, max_value, pattern, is_primary_key, references_entity,
    references_column) into contracts.  The table is schema metadata: one
    row for each declared column."""
    wanted = [
        "entity", "column_name", "position", "data_type", "nullable", "accepted_values",
        "min_value", "max_value", "pattern", "is_primary_key", "references_entity", "references_column",
    ]
    present = [c for c in wanted if c in column_contracts.columns]
    rows = column_contracts.select(*present).collect()
    return contracts_from_rows([r.asDict() for r in rows], preferred_order)


def contract_schema(column_contracts: DataFrame) -> DataFrame:
    """Expected typed schema of every declared column, derived on the cluster.

    Columns: entity, column_name, position, spark_type (NULL for an unknown
    contract type), required, primary_key, references ('<entity>.<column>').
    """
    spark_type: Column = F.lit(None).cast("string")
    for name, stype in reversed(list(CONTRACT_TYPES.items())):
        spark_type = F.when(F.col("data_type") == F.lit(name), F.lit(stype)).otherwise(spark_type)
    return column_contracts.select(
        "entity",
        "column_name",
        F.col("position").cast("int").alias("position"),
        spark_type.alias("spark_type"),
        (~F.col("nullable")).alias("required"),
        F.col("is_primary_key").alias("primary_key"),
        F.when(
            F.col("references_entity").isNotNull(),
            F.concat(F.col("references_entity"), F.lit("."), F.col("references_column")),
        ).alias("references"),
    )
