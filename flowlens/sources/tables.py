"""Reading the migration tables.

Each table is one Parquet dataset under a data folder. Readers select only
the columns an operator needs, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.columns import qcol
from flowlens.schema import RECORD_COLUMNS, RECORD_SCHEMA

MIGRATION_RECORDS = "migration_records"
MIGRATION_CSV_LINES = "migration_csv_lines"
SCORING_REQUESTS = "scoring_requests"
COUNTRY_PROFILES = "country_profiles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows of ``migration_records``, copies included."""
    return read_table(spark, data_dir, MIGRATION_RECORDS)


def record_view(raw: DataFrame) -> DataFrame:
    """The thirteen record columns with their declared types."""
    return raw.select(
        *[qcol(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields]
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows projected to the record columns (delivery columns dropped)."""
    return record_view(read_raw_records(spark, data_dir))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORING_REQUESTS)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MIGRATION_CSV_LINES)


def read_country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRY_PROFILES)


__all__ = [
    "RECORD_COLUMNS",
    "read_country_profiles",
    "read_csv_lines",
    "read_raw_records",
    "read_records",
    "read_requests",
    "read_table",
    "record_view",
    "table_path",
]
