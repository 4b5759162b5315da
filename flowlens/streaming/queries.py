"""Streaming queries over arriving migration deliveries.

Each ``start_*`` function starts one query over a stream and returns the
running query; each ``result_*`` function reads the query's table as it
stands. State that must last forever (every record seen, for duplicate
detection) is kept by Spark's state store, checkpointed with the query.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.columns import any_missing
from flowlens.operators import model as ML
from flowlens.operators.flows import loaded_late
from flowlens.plans.current_records import latest_versions
from flowlens.schema import RECORD_COLUMNS
from flowlens.streaming import sinks

RAW_COLUMNS = [*RECORD_COLUMNS, "source_file", "ingested_at"]


def _present(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def start_corridor_counts(stream: DataFrame, out: str) -> StreamingQuery:
    """Delivered rows per (origin, destination), copies counted."""
    counts = _present(stream, ["origin", "destination"]).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n")
    )
    return sinks.start_keyed(counts, f"{out}/table", f"{out}/checkpoint", ["origin", "destination"])


def start_corridor_year_counts(stream: DataFrame, out: str) -> StreamingQuery:
    """Distinct records per (origin, destination, year); a copy is never
    counted twice and rows for long-past years still update them."""
    present = _present(stream.select(*RECORD_COLUMNS), ["origin", "destination", "year"])
    counts = present.dropDuplicates(list(RECORD_COLUMNS)).groupBy("origin", "destination", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    return sinks.start_keyed(counts, f"{out}/table", f"{out}/checkpoint", ["origin", "destination", "year"])


def start_late_arrivals(stream: DataFrame, out: str) -> StreamingQuery:
    """Rows per movement year, and those loaded more than a year after its end."""
    late = loaded_late(F.col("year"), F.col("ingested_at"))
    counts = _present(stream, ["year"]).groupBy("year")
    counts = counts.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"))
    return sinks.start_keyed(counts, f"{out}/table", f"{out}/checkpoint", ["year"])


def start_distinct_records(stream: DataFrame, out: str) -> StreamingQuery:
    """Each distinct record once, when first seen."""
    distinct = stream.select(*RECORD_COLUMNS).dropDuplicates(list(RECORD_COLUMNS))
    return sinks.start_files(distinct, f"{out}/table", f"{out}/checkpoint")


def result_keyed(spark: SparkSession, out: str) -> DataFrame:
    """A table with one row per key, as it stands."""
    return sinks.read_keyed(spark, f"{out}/table")


def result_files(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/table")


def start_null_quarantine(stream: DataFrame, out: str) -> StreamingQuery:
    """Arriving rows with a missing record value, copies kept."""
    nulls = stream.where(any_missing(stream, RECORD_COLUMNS)).select(*RAW_COLUMNS)
    return sinks.start_files(nulls, f"{out}/table", f"{out}/checkpoint")


def start_quality_counts(stream: DataFrame, out: str) -> StreamingQuery:
    """One row of running counts: rows, rows with a missing value, and repeated rows.

    Every row counts once as delivered, and each distinct record once more when
    first seen. One query sums up both, so its counts agree after every batch.
    """
    delivered = stream.select(
        F.lit(1).alias("row"), any_missing(stream, RECORD_COLUMNS).cast("int").alias("null"), F.lit(0).alias("first")
    )
    distinct = stream.select(*RECORD_COLUMNS).dropDuplicates(list(RECORD_COLUMNS))
    seen = distinct.select(F.lit(0).alias("row"), F.lit(0).alias("null"), F.lit(1).alias("first"))
    counts = delivered.union(seen).agg(
        F.coalesce(F.sum("row"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("null"), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum("row") - F.sum("first"), F.lit(0)).alias("n_repeat"),
    )
    return sinks.start_keyed(counts, f"{out}/table", f"{out}/checkpoint", [])


def start_current_records(stream: DataFrame, out: str) -> StreamingQuery:
    """Latest version per id; an older version arriving late never wins."""
    latest = latest_versions(stream.select(*RAW_COLUMNS)).select(*RAW_COLUMNS)
    return sinks.start_keyed(latest, f"{out}/table", f"{out}/checkpoint", ["id"])


def result_csv_ingest(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").drop("batch")


def start_score_requests(requests: DataFrame, model: PipelineModel, out: str) -> StreamingQuery:
    """Probability and predicted class of arriving scoring requests."""
    scored = ML.predict_or_null(model, requests).select("request_id", "probability", "prediction")
    return sinks.start_files(scored, f"{out}/table", f"{out}/checkpoint")
