"""Features that give a label away.

A model that looks perfect has often been given the answer: a feature from
which the label was made, or that is only known afterwards. Such a feature
separates the label by itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import is_floating, nan_to_null, qcol
from flowlens.operators.distributions import VALUE, counted_roc_areas, label_counts, value_columns


def label_leakage(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
    differences: Mapping[str, tuple[str, str]] | None = None,
    label: str = "label",
) -> DataFrame:
    """Per feature how well it alone separates ``label``, 0 or 1.

    ``differences`` names features made of two columns, the first minus the
    second. A category's value is the share of label 1 among its rows. Returns
    ``feature``, its present values ``n``, those with label 1 ``n_label``,
    the exact ROC area ``auc`` (NULL without both labels), and ``leaks``:
    whether the area is exactly 0 or 1.
    """
    differences = differences or {}
    features = [*numbers, *categories, *differences]
    values = [F.struct(F.lit(c).alias("feature"), *value_columns(df, c)) for c in numbers]
    for name, (left, right) in differences.items():
        floating = is_floating(df.schema[left].dataType) or is_floating(df.schema[right].dataType)
        kind = "double" if floating else "decimal(19,0)"
        gap = nan_to_null(df, left).cast(kind) - nan_to_null(df, right).cast(kind)
        both = (F.lit(None), gap) if floating else (gap, F.lit(None))
        values.append(
            F.struct(F.lit(name).alias("feature"), both[0].cast("decimal(20,0)").alias("whole"), both[1].cast("double").alias("number"))
        )
    long = df.select(F.inline(F.array(*values)), qcol(label).alias("label"))
    counted = label_counts(long.where("whole is not null or number is not null"), ["feature", *VALUE])
    for c in categories:
        # Rows are counted before they meet their rate, so a frequent category is never in one task.
        rated = label_counts(df.where(qcol(c).isNotNull()), [c], label).select(
            F.lit(c).alias("feature"),
            F.lit(None).cast("decimal(20,0)").alias("whole"),
            F.try_divide(F.col("ones"), F.col("ones") + F.col("zeros")).alias("number"),
            "ones",
            "zeros",
        )
        same_rate = rated.groupBy("feature", *VALUE).agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
        counted = counted.unionByName(same_rate)
    names = df.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    areas = names.join(counted_roc_areas(counted, ["feature"]), "feature", "left")
    return areas.select(
        "feature",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("n_label", F.lit(0)).alias("n_label"),
        "auc",
        F.coalesce(F.col("auc").isin(0.0, 1.0), F.lit(False)).alias("leaks"),
    )
