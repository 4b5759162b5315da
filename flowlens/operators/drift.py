"""How far the values of a table have moved away from another table's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import nan_to_null, qcol
from flowlens.session import checkpointed


def _value_counts(df: DataFrame, numbers: Sequence[str], categories: Sequence[str], side: int) -> DataFrame:
    """(feature, number, category, n_0, n_1) per distinct value; rows without a value count too."""
    none = F.lit(None)
    values = [F.struct(F.lit(c).alias("feature"), nan_to_null(df, c).cast("double").alias("number"), none.cast("string").alias("category")) for c in numbers]
    values += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("number"), qcol(c).alias("category")) for c in categories]
    counted = df.select(F.inline(F.array(*values))).groupBy("feature", "number", "category").agg(F.count("*").alias(f"n_{side}"))
    return counted.withColumn(f"n_{1 - side}", F.lit(0).cast("long"))


def _greatest_gap(values: DataFrame) -> DataFrame:
    """Per feature the greatest distance between the two cumulative shares.

    Values are dealt out by range, so each task sums up its own stretch and
    starts from the totals of the stretches before it.
    """
    dealt = checkpointed(values.repartitionByRange("feature", "number").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("feature", "part").agg(F.sum("share_0").alias("s_0"), F.sum("share_1").alias("s_1"))
    starts = starts.select("feature", "part", *(F.coalesce(F.sum(f"s_{i}").over(earlier), F.lit(0.0)).alias(f"start_{i}") for i in (0, 1)))
    so_far = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    share = [F.col(f"start_{i}") + F.sum(f"share_{i}").over(so_far) for i in (0, 1)]
    gaps = dealt.join(starts, ["feature", "part"]).select("feature", F.abs(share[0] - share[1]).alias("gap"))
    return gaps.groupBy("feature").agg(F.least(F.max("gap"), F.lit(1.0)).alias("drift"))


def feature_drift(known: DataFrame, new: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """One row per feature: values and missing shares in both tables, and drift.

    The drift of a number is the greatest difference between the shares of
    values up to any point (Kolmogorov-Smirnov); that of a category is half
    the sum of differences between shares (total variation). It is NULL if a
    table has no value of the feature.
    """
    features = known.sparkSession.createDataFrame([(c,) for c in (*numbers, *categories)], "feature string")
    both = _value_counts(known, numbers, categories, 0).unionByName(_value_counts(new, numbers, categories, 1))
    counts = checkpointed(both.groupBy("feature", "number", "category").agg(*(F.sum(f"n_{i}").alias(f"n_{i}") for i in (0, 1))))
    present = F.col("number").isNotNull() | F.col("category").isNotNull()
    totals = counts.groupBy("feature").agg(
        *(F.sum(F.when(present, F.col(f"n_{i}")).otherwise(0)).alias(f"values_{i}") for i in (0, 1)),
        *(F.sum(f"n_{i}").alias(f"rows_{i}") for i in (0, 1)),
    )
    shares = (
        counts.where(present)
        .join(totals.where("values_0 > 0 and values_1 > 0"), "feature")
        .select("feature", "number", "category", *((F.col(f"n_{i}") / F.col(f"values_{i}")).alias(f"share_{i}") for i in (0, 1)))
    )
    moved = shares.where("category is not null").groupBy("feature")
    moved = moved.agg(F.least(F.sum(F.abs(F.col("share_0") - F.col("share_1"))) / 2, F.lit(1.0)).alias("drift"))
    drift = _greatest_gap(shares.where("number is not null").drop("category")).unionByName(moved)
    missing = [
        F.coalesce(F.try_divide(100 * (F.col(f"rows_{i}") - F.col(f"values_{i}")), F.col(f"rows_{i}")), F.lit(0.0)) for i in (0, 1)
    ]
    return features.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature",
        F.coalesce("values_0", F.lit(0)).alias("n_records"),
        F.coalesce("values_1", F.lit(0)).alias("n_requests"),
        missing[0].alias("pct_missing_records"),
        missing[1].alias("pct_missing_requests"),
        "drift",
    )
