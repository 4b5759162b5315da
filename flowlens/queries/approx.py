"""Approximate queries for very large inputs: bounded-memory sketches in
place of exact sorts and exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import numeric_columns
from flowlens.operators import profile as P
from flowlens.operators import quality as Q
from flowlens.operators import sketches as S
from flowlens.queries.common import clean_records, raw_records
from flowlens.schema import RECORD_COLUMNS


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences from sketch quartiles (rank error 0.0001 n)."""
    clean = clean_records(spark, data_dir)
    return Q.fences_frame(spark, Q.iqr_fences(clean, numeric_columns(clean), exact=False))


def approx_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows outside Tukey fences built from sketch quartiles."""
    clean = clean_records(spark, data_dir)
    return Q.outlier_records(clean, Q.iqr_fences(clean, numeric_columns(clean), exact=False))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact raw row count and estimated distinct records."""
    raw = raw_records(spark, data_dir)
    return raw.agg(
        F.count(F.lit(1)).alias("n_raw"),
        S.approx_distinct(RECORD_COLUMNS, 0.005).cast("long").alias("n_distinct_estimate"),
    )


def approx_distinct_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct corridors and distinct origins."""
    raw = raw_records(spark, data_dir)
    both = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    pair = F.when(both, S.row_hash(["origin", "destination"]))
    return raw.agg(
        F.approx_count_distinct(pair, 0.01).cast("long").alias("corridors_estimate"),
        F.approx_count_distinct(F.col("origin"), 0.01).cast("long").alias("origins_estimate"),
    )


def approx_top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten heaviest corridors by delivered rows from one sketch pass."""
    return S.heavy_hitters(raw_records(spark, data_dir), ["origin", "destination"], 10)


def approx_corridor_median_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median destination GDP per corridor of the clean table."""
    clean = clean_records(spark, data_dir)
    present = clean.where(
        F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("gdp_destination").isNotNull()
    )
    return S.approx_median_by(present, ["origin", "destination"], "gdp_destination", 1000).withColumnRenamed(
        "median", "median_gdp"
    )


def approx_gdp_destination_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of destination GDP from sketch quartiles."""
    box = P.box_stats(clean_records(spark, data_dir), "gdp_destination", exact=False)
    return box.select("q1", "median", "q3", "iqr", "n_beyond")
