"""One current table from successive runs: a later version of a row replaces the
earlier one."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import QualitySettings
from ..contracts import BatchContract
from ..functions.expressions import INTERNAL
from ..sources.lake import Lake
from .silver import build_silver

RUN_KEY = INTERNAL + "run_key"
RUN = INTERNAL + "run"


def latest_versions(rows: DataFrame, key: str, run: str = "run_id") -> DataFrame:
    """Of the rows of each key, the one of the latest run, by run id as text.  A
    run holds a key once."""
    # partial maxima, so that a key with many versions reaches the shuffle once a task
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), run).alias("row"))
    return newest.select("row.*")


def validate_runs(tables: dict[str, DataFrame], contracts: BatchContract, entity: str, run: str, *, as_of: date,
                  settings: QualitySettings = QualitySettings()) -> DataFrame:
    """The valid rows of `entity` from a backlog of runs, each judged on its own.

    `run` names the column with each row's run id.  Keys must be unique within a
    run only, so the run becomes part of the key.  The other tables are the same
    for all runs, and one validation serves them all.
    """
    contract = contracts[entity]
    wanted, pending = {entity}, [contract]
    while pending:
        for fk in pending.pop().foreign_keys:
            if fk.parent not in wanted:
                wanted.add(fk.parent)
                pending.append(contracts[fk.parent])
    by_run = replace(contract, primary_key=RUN_KEY)
    chosen = BatchContract(tuple(by_run if e.name == entity else e for e in contracts.entities if e.name in wanted))
    key = F.when(F.col(contract.primary_key).isNotNull(), F.to_json(F.struct(F.col(run), F.col(contract.primary_key))))
    rows = tables[entity].withColumn(RUN_KEY, key).withColumnRenamed(run, RUN)
    result = build_silver({**{n: tables[n] for n in wanted}, entity: rows}, chosen, run_id="", as_of=as_of, settings=settings)
    v = result.entities[entity]
    keep = [c for c in contract.column_names if c in v.present]
    return v.tagged.where(~F.col(INTERNAL + "invalid") & F.col(contract.primary_key).isNotNull()).select(*keep, F.col(RUN).alias("run_id"))


def fold_runs(lake: Lake, valid: DataFrame, table: str, key: str) -> DataFrame:
    """Fold the valid rows of one or more runs into the lake's current table and
    return it.

    Only the current table and the new rows are read, never earlier runs.  The
    result doesn't depend on the order of folding, and folding a run in again
    changes nothing.  A key that a later run lacks or rejects keeps its row.
    """
    current = lake.read_current(table)
    rows = valid if current is None else current.unionByName(valid)
    return lake.write_current(latest_versions(rows, key), table)
