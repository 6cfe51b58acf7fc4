"""Column expressions shared by the operators.

Everything here returns a `Column`, so it stays inside Spark's generated code
and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Internal column names carry this prefix so they never collide with user columns.
INTERNAL = "__ql_"
ROW_INDEX = INTERNAL + "row_index"
SOURCE_FILE = INTERNAL + "source_file"


def public_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith(INTERNAL)]


def null_safe(predicate: Column) -> Column:
    """A rule predicate that is false, never NULL, when its input is NULL."""
    return F.coalesce(predicate, F.lit(False))


def ascii_lower(column: Column) -> Column:
    """Text with A to Z in lower case and every other character as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def iso_text(column: Column, data_type: T.DataType) -> Column:
    """Dates as YYYY-MM-DD and timestamps as ISO-8601 text, the fraction shown
    only when it is not zero."""
    if isinstance(data_type, T.DateType):
        return F.date_format(column, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        fraction = F.date_format(column, "SSSSSS")
        return F.concat(
            F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(fraction != F.lit("000000"), F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        )
    return column


def row_as_json(df: DataFrame, columns: list[str]) -> Column:
    """The row as a JSON object: one key per column in name order, NULLs kept,
    temporal values as ISO text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for c in sorted(columns):
        fields.extend([F.lit(c), iso_text(F.col(c), types[c])])
    return F.to_json(F.named_struct(*fields), {"ignoreNullFields": "false"})


def money(column: Column, scale: int = 2) -> Column:
    """A money amount as an exact decimal with `scale` places."""
    return column.try_cast(T.DecimalType(18, scale))


#: Prices count with so many decimal places; only totals are rounded to money.
PRICE_PLACES = 6


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity * price, exact in decimal."""
    return quantity.cast(T.DecimalType(12, 0)) * price.try_cast(T.DecimalType(24, PRICE_PLACES))


def round_money(total: Column, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero and return it as double."""
    return F.round(total, scale).cast("double")


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean of decimals rounded half away from zero, exact: computed on integer
    units of the prices' last place so no intermediate division rounds first."""
    whole = T.DecimalType(38, 0)
    units = (total * F.lit(10**PRICE_PLACES)).cast(whole)
    n = (count * F.lit(10 ** (PRICE_PLACES - scale))).cast(whole)
    numerator = (F.abs(units) * F.lit(2) + n).cast(whole)
    denominator = (n * F.lit(2)).cast(whole)
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast(whole)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return (signed / F.lit(10 ** scale)).cast("double")


def python_number_text(value: float, integral: bool) -> str:
    """A bound as it is written in rule messages: without a fraction for integer
    columns ('1'), else the shortest decimal with at least one fraction digit
    ('0.01', '5000.0')."""
    if integral and float(value).is_integer():
        return str(int(value))
    return repr(float(value))
