"""Column expressions shared by the operators (all JVM-side built-ins)."""

from flowlens.functions.columns import (
    any_missing,
    is_missing,
    nan_to_null,
    numeric_columns,
    qcol,
)
from flowlens.functions.labels import success_label

__all__ = [
    "any_missing",
    "is_missing",
    "nan_to_null",
    "numeric_columns",
    "qcol",
    "success_label",
]
