"""The rule-based success label of a migration record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import nan_to_null


def success_label(
    df: DataFrame,
    gain: tuple[str, str] = ("gdp_origin", "gdp_destination"),
    drop: tuple[str, str] = ("unemployment_origin", "unemployment_destination"),
    multiplier: float = 2.0,
) -> Column:
    """1 when destination GDP exceeds ``multiplier`` times the origin's and
    destination unemployment is below the origin's, both strictly; else 0.

    A missing input (NULL or NaN) gives 0: NaN is turned into NULL first,
    because Spark orders NaN above every number.
    """
    g_o, g_d = (nan_to_null(df, c) for c in gain)
    u_o, u_d = (nan_to_null(df, c) for c in drop)
    cond = (g_d > F.lit(float(multiplier)) * g_o) & (u_d < u_o)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
