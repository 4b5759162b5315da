"""Running SQL over a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_query(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``sql``.

    Catalyst plans the statement exactly as the equivalent DataFrame calls.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
