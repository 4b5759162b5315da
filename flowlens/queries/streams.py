"""Streaming queries run over the tables of a data folder.

Each function streams the table's files through its query until everything
available has been processed, then returns the query's table. Rerunning a
query with the same output folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flowlens.queries.modelling import stored_model
from flowlens.session import run_dir
from flowlens.sources.tables import MIGRATION_CSV_LINES, MIGRATION_RECORDS, SCORING_REQUESTS
from flowlens.streaming import queries as SQ
from flowlens.streaming.sinks import run_to_end
from flowlens.streaming.sources import stream_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, MIGRATION_RECORDS)


def stream_corridor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_corridor_counts")
    run_to_end(SQ.start_corridor_counts(_records(spark, data_dir), out))
    return SQ.result_keyed(spark, out)


def stream_corridor_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_corridor_year_counts")
    run_to_end(SQ.start_corridor_year_counts(_records(spark, data_dir), out))
    return SQ.result_keyed(spark, out)


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_distinct_records")
    run_to_end(SQ.start_distinct_records(_records(spark, data_dir), out))
    return SQ.result_files(spark, out)


def stream_null_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_null_quarantine")
    run_to_end(SQ.start_null_quarantine(_records(spark, data_dir), out))
    return SQ.result_files(spark, out)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_quality_counts")
    run_to_end(SQ.start_quality_counts(_records(spark, data_dir), out))
    return SQ.result_keyed(spark, out)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_late_arrivals")
    run_to_end(SQ.start_late_arrivals(_records(spark, data_dir), out))
    return SQ.result_keyed(spark, out)


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_current_records")
    run_to_end(SQ.start_current_records(_records(spark, data_dir), out))
    return SQ.result_keyed(spark, out)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_csv_ingest")
    run_to_end(SQ.start_csv_ingest(stream_table(spark, data_dir, MIGRATION_CSV_LINES), out))
    return SQ.result_csv_ingest(spark, out)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_score_requests")
    model = PipelineModel.load(stored_model(spark, data_dir))
    run_to_end(SQ.start_score_requests(stream_table(spark, data_dir, SCORING_REQUESTS), model, f"{out}/scores"))
    return SQ.result_files(spark, f"{out}/scores")
