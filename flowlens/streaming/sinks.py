"""Idempotent streaming sinks: a micro-batch replayed after a failure replaces
its own output instead of adding a second copy.

Tables of changing rows keep one row per key (see :func:`keyed_writer`).
Append-only outputs go to ``<table>/batch=<id>`` or through Spark's file sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.sources.parquet_store import is_stored


def merge_by_key(before: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of both tables, but for each key only those of ``changes`` if it has any."""
    values = [c for c in changes.columns if c not in keys]
    both = before.select(*changes.columns, F.lit(False).alias("_changed")).union(changes.withColumn("_changed", F.lit(True)))
    latest = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_changed").alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*changes.columns)


def stored_versions(spark: SparkSession, table: str) -> dict[int, DataFrame]:
    """The complete copies of a keyed table, by the micro-batch that wrote them."""
    found = {}
    for slot in (0, 1):
        if is_stored(spark, f"{table}/{slot}"):
            rows = spark.read.parquet(f"{table}/{slot}")
            # An empty copy is older than any other: a table never loses rows.
            found[rows.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]] = rows.drop("batch")
    return found


def keyed_writer(table: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch of changed rows into ``table``, which keeps one row per key.

    The table has two places. A batch reads the copy of the batch before and writes
    the other place, so a failed write leaves a complete copy, and a
    replayed batch replaces what it wrote. Without keys, each batch is the whole table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        older = {b: rows for b, rows in stored_versions(batch.sparkSession, table).items() if b < batch_id}
        merged = merge_by_key(older[max(older)], batch, keys) if older and keys else batch
        merged = merged.withColumn("batch", F.lit(batch_id).cast("long"))
        merged.write.mode("overwrite").parquet(f"{table}/{batch_id % 2}")

    return write


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """A keyed table as the last complete micro-batch left it."""
    versions = stored_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no micro-batch has been written to {table}")
    return versions[max(versions)]


def multi_batch_writer(tables: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """Write several projections of each micro-batch, each idempotently.
    The batch is persisted while its projections are written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for table, project in tables.items():
                project(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start_keyed(df: DataFrame, table: str, checkpoint: str, keys: Sequence[str]) -> StreamingQuery:
    """Start ``df`` keeping ``table`` up to date, one row per key; processes
    what is available now and stops (rerun to pick up later arrivals)."""
    return (
        df.writeStream.outputMode("update" if keys else "complete")
        .foreachBatch(keyed_writer(table, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_files(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append ``df`` to Parquet files at ``path`` through the exactly-once
    file sink; processes what is available now and stops."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
