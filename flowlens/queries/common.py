"""Shared inputs of the named queries: the raw table and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.labels import success_label
from flowlens.operators.quality import distinct_records
from flowlens.schema import RECORD_COLUMNS
from flowlens.session import checkpointed
from flowlens.sources.tables import read_raw_records, record_view

RECORD_LIST = ", ".join(RECORD_COLUMNS)

# SQL for the clean table, used inside the expected-result SQL of many queries.
CLEAN_SQL = f"SELECT DISTINCT {RECORD_LIST} FROM migration_records"

# SQL for the success label over a table aliased as t.
LABEL_SQL = (
    "CASE WHEN gdp_destination > 2 * gdp_origin "
    "AND NOT isnan(unemployment_destination) AND NOT isnan(unemployment_origin) "
    "AND unemployment_destination < unemployment_origin THEN 1 ELSE 0 END"
)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_records(spark, data_dir)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct record rows of the raw table (nulls and outliers kept)."""
    return distinct_records(record_view(read_raw_records(spark, data_dir)))


def stored_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, deduplicated once for queries that read it repeatedly."""
    return checkpointed(clean_records(spark, data_dir))


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_records(spark, data_dir)
    return clean.withColumn("label", success_label(clean))
