"""Upserts: the latest delivered version of every record id.

The latest version is the maximum of ``(ingested_at, source_file, values)``
per id. A maximum is associative, so merging new deliveries into a stored
current table gives the same table as one run over every delivery, and the
aggregation pre-reduces on each executor (a hot id costs one row per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import qcol
from flowlens.schema import RECORD_COLUMNS
from flowlens.sources.parquet_store import write_parquet


def latest_versions(
    rows: DataFrame,
    id_col: str = "id",
    cols: Sequence[str] = RECORD_COLUMNS,
    order: Sequence[str] = ("ingested_at", "source_file"),
) -> DataFrame:
    """One row per id: the row with the greatest ``order`` values."""
    payload = [c for c in cols if c != id_col]
    best = F.max(F.struct(*[qcol(c) for c in order], *[qcol(c) for c in payload])).alias("_best")
    out_cols = [*cols, *[c for c in order if c not in cols]]
    return rows.groupBy(qcol(id_col)).agg(best).select(
        *[qcol(id_col) if c == id_col else F.col(f"_best.`{c}`").alias(c) for c in out_cols]
    )


def current_records(rows: DataFrame) -> DataFrame:
    """Record columns, source_file and ingested_at of each id's latest row."""
    return latest_versions(rows).select(*RECORD_COLUMNS, "source_file", "ingested_at")


def record_history(rows: DataFrame) -> DataFrame:
    """Every version of each record id and when it was the latest delivered.

    A version begins where an id's values differ from those delivered just
    before. ``valid_to`` is the next version's ``valid_from``, or NULL.
    """
    deliveries = rows.dropDuplicates(["id", "ingested_at", "source_file"])
    order = Window.partitionBy("id").orderBy("ingested_at", "source_file")
    values = F.struct(*[qcol(c) for c in RECORD_COLUMNS])
    begun = (
        deliveries.withColumn("_before", F.lag(values).over(order))
        .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    )
    return begun.select(
        *[qcol(c) for c in RECORD_COLUMNS],
        F.row_number().over(order).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"),
    )


def merge_deliveries(current: DataFrame, deliveries: DataFrame, out: str) -> DataFrame:
    """Merge new deliveries into a current table and store the result at
    ``out`` (a new location, so the previous table stays readable)."""
    cols = [*RECORD_COLUMNS, "source_file", "ingested_at"]
    merged = current_records(current.select(*cols).unionByName(deliveries.select(*cols)))
    return write_parquet(merged, out)
