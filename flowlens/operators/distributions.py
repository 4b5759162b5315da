"""Exact medians and ROC areas of many groups at once.

Both need each value's place among its group's values. Rows are first
counted per distinct value, then the counts are summed up in order. A group
may hold most of the table, so values are dealt out by range: each task sums
up its own stretch and starts from the totals of the stretches before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import is_floating, nan_to_null, qcol
from flowlens.session import checkpointed

# A value is held as a whole number or as a double, so that none is rounded.
VALUE = ("whole", "number")


def value_columns(df: DataFrame, name: str) -> list[F.Column]:
    """A numeric column as ``whole`` and ``number``, one of them NULL; NaN counts as missing."""
    floating = is_floating(df.schema[name].dataType)
    none = F.lit(None)
    return [
        (none if floating else qcol(name)).cast("decimal(20,0)").alias("whole"),
        (nan_to_null(df, name) if floating else none).cast("double").alias("number"),
    ]


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Add for each count its sum over the group's earlier rows (``<count>_before``)
    and over the whole group (``<count>_total``).

    ``groups`` and ``order`` together identify a row; groups are not NULL.
    """
    dealt = checkpointed(df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    starts = dealt.groupBy(*groups, "_part").agg(*(F.sum(c).alias(c) for c in counts))
    starts = starts.select(
        *groups,
        "_part",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_start") for c in counts),
        *(F.sum(c).over(whole).alias(f"{c}_total") for c in counts),
    )
    so_far = Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.join(starts, [*groups, "_part"])
    before = {f"{c}_before": F.col(f"_{c}_start") + F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in counts}
    return rows.withColumns(before).drop("_part", *(f"_{c}_start" for c in counts))


def group_medians(df: DataFrame, groups: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per group that has a value, with each column's median.

    The median is the least value with at least half of the group's values at
    or below it, so it is a value of the column and keeps its type. Missing
    values don't count; a column without values gives NULL. Groups are not NULL.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column"), *value_columns(df, c)) for c in columns))
    counted = (
        df.select(*groups, F.inline(values))
        .where("whole is not null or number is not null")
        .groupBy(*groups, "column", *VALUE)
        .agg(F.count("*").alias("n"))
    )
    ranked = running_totals(counted, [*groups, "column"], VALUE, ["n"])
    middle = ranked.where("2 * n_before < n_total and 2 * (n_before + n) >= n_total")
    held = {c: "number" if is_floating(df.schema[c].dataType) else "whole" for c in columns}
    return middle.groupBy(*groups).agg(
        *(F.max(F.when(F.col("column") == c, F.col(held[c]))).cast(df.schema[c].dataType).alias(c) for c in columns)
    )


def label_counts(rows: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """Per combination of ``keys`` its rows with label 1, ``ones``, and with label 0, ``zeros``."""
    return rows.groupBy(*map(qcol, keys)).agg(
        F.count_if(qcol(label) == 1).alias("ones"), F.count_if(qcol(label) == 0).alias("zeros")
    )


def roc_areas(values: DataFrame, groups: Sequence[str], label: str = "label") -> DataFrame:
    """Per group the rows ``n``, those with label 1 ``n_label``, and the exact ROC area ``auc``.

    The area is the share of pairs of a label-1 and a label-0 row in which the
    former has the greater value; equal values count half. It is NULL where a
    group lacks one of the labels. ``values`` holds each row's value as
    ``whole`` and ``number`` (see :func:`value_columns`); rows without one are left out.
    """
    present = values.where("whole is not null or number is not null")
    return counted_roc_areas(label_counts(present, [*groups, *VALUE], label), groups)


def counted_roc_areas(counted: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Like :func:`roc_areas`, from one row per group and value with its ``ones`` and ``zeros``."""
    ranked = running_totals(counted, groups, VALUE, ["zeros"])
    # Twice the pairs won, so that halves stay whole; pairs may exceed 64 bits.
    big = T.DecimalType(19, 0)
    won = F.col("ones").cast(big) * (2 * F.col("zeros_before") + F.col("zeros")).cast(big)
    areas = ranked.groupBy(*groups).agg(
        F.sum(F.col("ones") + F.col("zeros")).alias("n"),
        F.sum("ones").alias("n_label"),
        F.sum(won).alias("_won"),
    )
    pairs = 2 * F.col("n_label").cast("double") * (F.col("n") - F.col("n_label")).cast("double")
    return areas.select(*groups, "n", "n_label", F.try_divide(F.col("_won").cast("double"), pairs).alias("auc"))
