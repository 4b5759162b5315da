"""Approximate aggregates with bounded memory per task.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) over a 64-bit
  hash of the whole record, so wide rows cost one long per row;
* heavy hitters: the frequent-items sketch behind ``approx_top_k``; each
  partition keeps at most ``max_tracked`` counters and the sketches merge,
  so the count error stays under about ``3.5 N / max_tracked``;
* quantiles: the ``percentile_approx`` sketch, also per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import nan_to_null, qcol


def row_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of the values of ``cols`` (NULL and NaN hash alike)."""
    return F.xxhash64(*[qcol(c) for c in cols])


def approx_distinct(cols: Sequence[str], rsd: float = 0.005) -> Column:
    """Aggregate: estimated distinct combinations of ``cols``; a single
    column is estimated directly, several through their hash."""
    if len(cols) == 1:
        return F.approx_count_distinct(qcol(cols[0]), rsd)
    return F.approx_count_distinct(row_hash(cols), rsd)


def approx_median_by(df: DataFrame, keys: Sequence[str], col: str, accuracy: int = 1000) -> DataFrame:
    """Per group: rows and an approximate median (an actual value) of
    ``col`` with rank error about ``n / accuracy``. Partial sketches are
    merged, so a hot group never gathers its raw values in one task."""
    v = nan_to_null(df, col).cast("double")
    return df.groupBy(*[qcol(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).cast("double").alias("median"),
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], k: int = 10, max_tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent non-null key combinations with estimated
    counts, from one pass of a mergeable frequent-items sketch.

    Keys are packed into one JSON string (unambiguous for any text) for the
    sketch and unpacked afterwards.
    """
    present = df
    for c in keys:
        present = present.where(qcol(c).isNotNull())
    packed = F.to_json(F.struct(*[qcol(c).alias(c) for c in keys]))
    schema = ", ".join(f"`{c}` string" for c in keys)
    top = present.select(packed.alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {int(k)}, {int(max_tracked)})").alias("_top")
    )
    return (
        top.select(F.explode("_top").alias("_e"))
        .select(F.from_json("_e.item", schema).alias("_k"), F.col("_e.count").cast("long").alias("n_estimate"))
        .select(*[F.col(f"_k.`{c}`").alias(c) for c in keys], "n_estimate")
    )
