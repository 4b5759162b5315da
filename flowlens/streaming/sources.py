"""Streaming reads of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching one table, whether it is one Parquet file or a
    folder of them (file streams need a folder or a glob)."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The table as a stream of arriving files, with the stored schema."""
    path = table_glob(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
