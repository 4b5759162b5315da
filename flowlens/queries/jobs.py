"""Composite jobs run over a data folder. Each has one output folder per data
folder, in the session's shared checkpoint folder, and replaces its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans import current_records as CR
from flowlens.plans.incremental_load_job import incremental_load_job as load_months
from flowlens.plans.nowcast_job import nowcast_job as nowcast
from flowlens.plans.profile_job import profile_job as profile
from flowlens.plans.quality_job import quality_job as quality
from flowlens.plans.report_job import migration_report_job as report
from flowlens.plans.scoring_job import score_requests_job as score
from flowlens.queries.modelling import stored_model
from flowlens.queries.common import RECORD_LIST, clean_records, raw_records
from flowlens.schema import RECORD_SCHEMA
from flowlens.session import checkpointed, job_dir
from flowlens.sources.parquet_store import write_parquet
from flowlens.sources.quarantine import read_quarantine, write_quarantine
from flowlens.sources.tables import read_requests, record_view
from flowlens.operators.quality import null_records


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine null, duplicate and outlier rows; return the clean table."""
    clean, _, _ = quality(record_view(raw_records(spark, data_dir)), job_dir(spark, "quality_job", data_dir))
    return clean


QUALITY_JOB_SQL = f"SELECT DISTINCT {RECORD_LIST} FROM migration_records"


def quarantine_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three quarantines and return their manifest."""
    _, manifest, _ = quality(record_view(raw_records(spark, data_dir)), job_dir(spark, "quarantine", data_dir))
    return manifest


def quarantine_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the null-row quarantine and read it back with its schema."""
    root = job_dir(spark, "quarantine-round-trip", data_dir)
    write_quarantine(null_records(record_view(raw_records(spark, data_dir))), root, "nulls")
    return read_quarantine(spark, root, "nulls", RECORD_SCHEMA)


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean table; returns per-column moments and ranges."""
    return profile(checkpointed(clean_records(spark, data_dir)), job_dir(spark, "profile_job", data_dir))


def migration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality, profiling and training in order; the quality figures."""
    return report(raw_records(spark, data_dir), job_dir(spark, "migration_report_job", data_dir)).quality


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the model that the training job stored."""
    out = job_dir(spark, "score_requests_job", data_dir)
    return score(read_requests(spark, data_dir), stored_model(spark, data_dir), f"{out}/scores")


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of every record id, stored."""
    table = CR.current_records(raw_records(spark, data_dir))
    return write_parquet(table, f"{job_dir(spark, 'current_records', data_dir)}/current")


CURRENT_RECORDS_SQL = f"""
SELECT {RECORD_LIST}, source_file, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, source_file DESC) AS rn
  FROM migration_records) WHERE rn = 1
"""


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every record id with the period in which it was current."""
    return CR.record_history(raw_records(spark, data_dir))


def incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new deliveries into the current records; what each month's load changed."""
    return load_months(raw_records(spark, data_dir), job_dir(spark, "incremental_load_job", data_dir))[0]


INCREMENTAL_LOAD_JOB_SQL = f"""
WITH m AS (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS load_month FROM migration_records),
     v AS (SELECT id, load_month, count(*) OVER w AS n, row({RECORD_LIST}) AS record,
                  row_number() OVER (w ORDER BY ingested_at DESC, source_file DESC) AS place
           FROM m WINDOW w AS (PARTITION BY id, load_month)),
     c AS (SELECT load_month, (SELECT count(*) FROM m WHERE m.load_month = v.load_month) AS n_rows, record,
                  row_number() OVER w = 1 AS is_new, lag(record) OVER w AS previous
           FROM v WHERE place = 1 WINDOW w AS (PARTITION BY id ORDER BY load_month))
SELECT load_month, any_value(n_rows) AS n_rows, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (NOT is_new AND record IS DISTINCT FROM previous) AS n_changed,
       count(*) FILTER (NOT is_new AND record IS NOT DISTINCT FROM previous) AS n_unchanged,
       CAST(sum(count(*) FILTER (is_new)) OVER (ORDER BY load_month) AS BIGINT) AS n_current
FROM c GROUP BY load_month
"""


def nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each recent year will have once late deliveries are in."""
    return nowcast(raw_records(spark, data_dir), job_dir(spark, "nowcast_job", data_dir))


NOWCAST_JOB_SQL = f"""
WITH a AS (SELECT year, year(min(ingested_at)) - year AS lag FROM migration_records GROUP BY {RECORD_LIST}),
     r AS (SELECT * FROM a WHERE lag BETWEEN 0 AND 9),
     l AS (SELECT max(year + lag) AS latest FROM r),
     c AS (SELECT y.year, k, (SELECT count(*) FROM r WHERE r.year = y.year AND lag <= k) AS n
           FROM (SELECT DISTINCT year FROM r) y, range(10) AS t(k)),
     f AS (SELECT a.k, coalesce(sum(b.n) / nullif(sum(a.n), 0), 1) AS growth
           FROM c a JOIN c b ON b.year = a.year AND b.k = a.k + 1, l WHERE a.year <= latest - a.k - 1 GROUP BY a.k),
     e AS (SELECT year, n, n * coalesce((SELECT product(growth) FROM f WHERE f.k >= latest - year), 1) AS estimate
           FROM c, l WHERE k = 9)
SELECT year, n, estimate, 100 * n / estimate AS pct_complete FROM e
"""
