"""Cast a table to its contract types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contracts import EntityContract


def coerce_types(df: DataFrame, contract: EntityContract, run_id: str | None = None) -> DataFrame:
    """Cast every declared column to its contract type.

    A value that cannot be cast becomes NULL instead of failing the job
    (`try_cast`), so a bad value surfaces later as a rule violation rather than
    an exception.  Columns of an unknown contract type and undeclared columns
    pass through unchanged; declared columns missing from the table are not
    added.  With a `run_id`, a string column `run_id` holding it is set.
    One `select`: Spark fuses it into the scan.
    """
    declared = {c.name: c for c in contract.columns}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for name in df.columns:
        if run_id is not None and name == "run_id":
            continue
        c = declared.get(name)
        target = c.spark_type if c is not None else None
        if target is None or types[name] == target:
            out.append(F.col(name))
        else:
            out.append(F.col(name).try_cast(target).alias(name))
    if run_id is not None:
        out.append(F.lit(run_id).cast("string").alias("run_id"))
    return df.select(*out)
