"""Rule catalogue: the quality rules a contract turns on.

Rule ids, names, messages and details are output data that downstream
reports key on, so their wording is fixed here in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from ..contracts import EntityContract
from .expressions import python_number_text

# Rule kinds, in the order they are evaluated for one entity.
PRESENCE = "schema_present"
NOT_NULL = "not_null"
ACCEPTED = "accepted_values"
MIN_VALUE = "min_value"
MAX_VALUE = "max_value"
UNIQUE = "unique"
NOT_FUTURE = "not_future"
FOREIGN_KEY = "fk"
FRESHNESS = "freshness"
SILVER_FK = "silver_fk"

ROW_KINDS = (NOT_NULL, ACCEPTED, MIN_VALUE, MAX_VALUE, NOT_FUTURE)
FIRST_PASS_KINDS = (NOT_NULL, ACCEPTED, MIN_VALUE, MAX_VALUE, UNIQUE, NOT_FUTURE, FOREIGN_KEY)

# Human-readable rule names per kind.
RULE_NAMES = {
    PRESENCE: "schema validation",
    NOT_NULL: "null check",
    ACCEPTED: "accepted values",
    MIN_VALUE: "numeric range",
    MAX_VALUE: "numeric range",
    UNIQUE: "primary key uniqueness",
    NOT_FUTURE: "future date check",
    FOREIGN_KEY: "referential integrity",
    FRESHNESS: "freshness check",
    SILVER_FK: "silver referential integrity",
}


@dataclass(frozen=True)
class Rule:
    entity: str
    kind: str
    column: str
    rule_id: str
    rule_name: str
    severity: str
    reason: str | None
    details: str | None
    source_layer: str = "raw"
    parent: str | None = None
    parent_column: str | None = None
    bound: float | None = None
    values: tuple[str, ...] | None = None


def _rule(entity, kind, column, reason, details, **kw) -> Rule:
    return Rule(
        entity=entity,
        kind=kind,
        column=column,
        rule_id=f"{entity}_{column}_{kind}",
        rule_name=RULE_NAMES[kind],
        severity=kw.pop("severity", "error"),
        reason=reason,
        details=details,
        **kw,
    )


def presence_rules(contract: EntityContract) -> list[Rule]:
    return [
        _rule(contract.name, PRESENCE, c.name, None, f"Column {c.name} must be present")
        for c in contract.columns
    ]


def first_pass_rules(
    contract: EntityContract,
    present: set[str],
    as_of: date,
    kinds: tuple[str, ...] = FIRST_PASS_KINDS,
    parents_present: dict[str, set[str]] | None = None,
) -> list[Rule]:
    """The row rules of one entity, in evaluation order.  A declared column that
    is absent from the table keeps only its presence rule."""
    e = contract.name
    rules: list[Rule] = []
    for c in contract.columns:
        if c.name not in present:
            continue
        if NOT_NULL in kinds and not c.nullable:
            rules.append(_rule(e, NOT_NULL, c.name, f"{c.name} is required", f"{c.name} must not be null"))
        if ACCEPTED in kinds and c.accepted_values:
            values = tuple(c.accepted_values)
            listed = "[" + ", ".join(repr(v) for v in values) + "]"
            rules.append(
                _rule(e, ACCEPTED, c.name, f"{c.name} must be one of {listed}",
                      f"{c.name} accepted values: {', '.join(values)}", values=values)
            )
        integral = c.data_type == "integer"
        if MIN_VALUE in kinds and c.minimum is not None:
            text = python_number_text(c.minimum, integral)
            rules.append(_rule(e, MIN_VALUE, c.name, f"{c.name} must be >= {text}", f"{c.name} minimum: {text}",
                               bound=float(c.minimum)))
        if MAX_VALUE in kinds and c.maximum is not None:
            text = python_number_text(c.maximum, integral)
            rules.append(_rule(e, MAX_VALUE, c.name, f"{c.name} must be <= {text}", f"{c.name} maximum: {text}",
                               bound=float(c.maximum)))
    pk = contract.primary_key
    if UNIQUE in kinds and pk and pk in present:
        rules.append(_rule(e, UNIQUE, pk, f"{pk} must be unique", f"{pk} duplicates are not allowed"))
    if NOT_FUTURE in kinds:
        for c in contract.columns:
            if c.data_type in ("date", "datetime") and c.name in present:
                rules.append(_rule(e, NOT_FUTURE, c.name, f"{c.name} must not be in the future",
                                   f"{c.name} must be <= {as_of.isoformat()}"))
    if FOREIGN_KEY in kinds:
        for fk in contract.foreign_keys:
            if fk.column not in present:
                continue
            if parents_present is not None:
                if fk.parent not in parents_present:
                    raise ValueError(f"{e}.{fk.column} references {fk.parent}, which is not in the batch")
                if fk.parent_column not in parents_present[fk.parent]:
                    continue
            rules.append(
                _rule(e, FOREIGN_KEY, fk.column, f"{fk.column} must exist in {fk.parent}.{fk.parent_column}",
                      f"{fk.column} references {fk.parent}.{fk.parent_column}",
                      parent=fk.parent, parent_column=fk.parent_column)
            )
    return rules


def freshness_rule(entity: str, column: str, max_days: int) -> Rule:
    return _rule(entity, FRESHNESS, column, None, f"Latest {column} should be within {max_days} days",
                 severity="warning")


def silver_fk_rule(entity: str, column: str, parent: str, parent_column: str) -> Rule:
    return _rule(entity, SILVER_FK, column, f"{column} did not survive validation in {parent}", None,
                 source_layer="silver", parent=parent, parent_column=parent_column)
