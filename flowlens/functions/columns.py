"""Missing-value tests, numeric column discovery and safe column references.

Missing means NULL, or NaN in a floating column. Spark keeps the two apart,
so every operator goes through these helpers before it compares or counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)
_TYPE_NAMES = {
    T.ByteType: "tinyint",
    T.ShortType: "smallint",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.StringType: "string",
    T.BooleanType: "boolean",
    T.TimestampType: "timestamp",
    T.DateType: "date",
}


def qcol(name: str) -> Column:
    """Column reference that survives dots, spaces and accents in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def type_name(dtype: T.DataType) -> str:
    """Short SQL name of a type (``bigint``, ``double``, ``string`` ...)."""
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString()


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the column is NULL, or NaN for a floating column."""
    c = qcol(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, cols: Iterable[str]) -> Column:
    """True where at least one of ``cols`` is missing."""
    cols = list(cols)
    if not cols:
        return F.lit(False)
    cond = is_missing(df, cols[0])
    for name in cols[1:]:
        cond = cond | is_missing(df, name)
    return cond


def nan_to_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it."""
    c = qcol(name)
    if is_floating(df.schema[name].dataType):
        return F.nanvl(c, F.lit(None).cast(df.schema[name].dataType))
    return c


def numeric_columns(
    df: DataFrame,
    exclude: Sequence[str] = (),
    types: Sequence[str] | None = None,
) -> list[str]:
    """Numeric columns of ``df`` in schema order, minus ``exclude``.

    ``types`` narrows the set to the given SQL type names, e.g.
    ``("int", "double")``; absent names in ``exclude`` are ignored.
    """
    out = []
    for field in df.schema.fields:
        if not isinstance(field.dataType, T.NumericType):
            continue
        if field.name in exclude:
            continue
        if types is not None and type_name(field.dataType) not in types:
            continue
        out.append(field.name)
    return out
