"""Country-name normalization.

Spark has no built-in Unicode normalization, so the one step that needs it
runs as an Arrow-batched pandas UDF. Callers apply it to *distinct* spellings
only (a small table), never to every raw row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(value: str | None) -> str | None:
    """NFC form, outer white space removed, case folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def normalized_name(col: Column | str) -> Column:
    """Column expression: the normalized form of a country spelling."""
    return _normalize_series(col)
