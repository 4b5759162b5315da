"""Loading deliveries month by month into the table of current records.

A run reads only what the runs before it have not loaded for good. The latest
month may still grow, so the table as it was before that month is kept
beside the current one, and the next run begins there. All months that are
waiting are loaded in one pass: of each id and month only the last delivery
matters, and an id's months are compared in order.

The outputs have two places. A run reads one and writes the other, the log
last; a stopped run leaves no complete log, so the next one repeats it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.dates import utc_month
from flowlens.plans.current_records import current_records
from flowlens.schema import RECORD_COLUMNS
from flowlens.session import checkpointed
from flowlens.sources.parquet_store import is_stored, write_parquet

CHANGES = ("n_rows", "n_new", "n_changed", "n_unchanged")


@dataclass
class Loaded:
    """What one run published."""

    run: int
    log: DataFrame
    closed: DataFrame
    current: DataFrame


def last_run(spark: SparkSession, out: str) -> Loaded | None:
    """The outputs of the last run that came to its end."""
    found = []
    for place in (0, 1):
        if is_stored(spark, f"{out}/{place}/log"):
            log = spark.read.parquet(f"{out}/{place}/log")
            found.append((log.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0], place, log))
    if not found:
        return None
    run, place, log = max(found, key=lambda f: f[:2])
    closed, current = (spark.read.parquet(f"{out}/{place}/{name}") for name in ("closed", "current"))
    return Loaded(run, log.drop("run"), closed, current)


def monthly_versions(deliveries: DataFrame) -> DataFrame:
    """The last delivery of each id in each ``load_month``, with the rows it had there."""
    values = F.struct("ingested_at", "source_file", *(c for c in RECORD_COLUMNS if c != "id"))
    latest = deliveries.groupBy("id", "load_month").agg(F.max(values).alias("_latest"), F.count("*").alias("n_rows"))
    return latest.select("id", "load_month", "n_rows", "_latest.*")


def monthly_changes(versions: DataFrame, before: DataFrame | None) -> DataFrame:
    """Per month its rows, and how many ids are new, changed or unchanged against the table it found."""
    values = F.struct(*RECORD_COLUMNS)
    rows = versions.select("id", "load_month", "n_rows", values.alias("values"))
    if before is not None:
        rows = rows.union(before.select("id", F.lit(None).cast("date"), F.lit(0).cast("long"), values))
    previous = F.lag("values").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("load_month")))
    compared = rows.withColumn("previous", previous).where("load_month is not null")
    new, same = F.col("previous").isNull(), F.col("values").eqNullSafe(F.col("previous"))
    return compared.groupBy("load_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(new).alias("n_new"),
        F.count_if(~new & ~same).alias("n_changed"),
        F.count_if(~new & same).alias("n_unchanged"),
    )


def incremental_load_job(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Load what is new in ``raw`` and return the log of all months and the current table.

    Deliveries are filed by the UTC month of ``ingested_at``. If months loaded
    for good no longer have the rows that the log says, the deliveries are not
    those loaded before, and the table is built anew from all of them.
    """
    spark = raw.sparkSession
    deliveries = raw.withColumn("load_month", utc_month(F.col("ingested_at")))
    last = last_run(spark, out)
    run = last.run + 1 if last else 1
    done = None
    if last:
        latest = last.log.agg(F.max("load_month")).first()[0]
        done = last.log.where(F.col("load_month") < F.lit(latest))
        present = deliveries.where(F.col("load_month") < F.lit(latest)).groupBy("load_month").agg(F.count("*").alias("n_rows"))
        if latest is None or not _same_rows(done, present):
            last = done = None
        else:
            deliveries = deliveries.where(F.col("load_month") >= F.lit(latest))
    versions = checkpointed(monthly_versions(deliveries))
    changes = monthly_changes(versions, last.closed if last else None)
    if last:
        changes = changes.unionByName(done.select("load_month", *CHANGES))
    newest = versions.agg(F.max("load_month")).first()[0]
    place = f"{out}/{run % 2}"
    earlier = versions.where(F.col("load_month") < F.lit(newest))
    columns = [*RECORD_COLUMNS, "source_file", "ingested_at"]
    merged = earlier.select(*columns).union(last.closed.select(*columns)) if last else earlier
    closed = write_parquet(current_records(merged), f"{place}/closed")
    open_month = versions.where(F.col("load_month") == F.lit(newest)).select(*columns)
    current = write_parquet(current_records(closed.select(*columns).union(open_month)), f"{place}/current")
    # One row per month, so a single ordered pass is small.
    total = F.sum("n_new").over(Window.orderBy("load_month"))
    log = changes.select("load_month", *CHANGES, total.alias("n_current"), F.lit(run).alias("run"))
    return write_parquet(log, f"{place}/log").drop("run"), current


def _same_rows(done: DataFrame, present: DataFrame) -> bool:
    """Whether two tables of months have the same rows; neither has more than one per month."""
    counts = done.select("load_month", "n_rows")
    return counts.exceptAll(present).isEmpty() and present.exceptAll(counts).isEmpty()
