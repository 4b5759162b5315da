"""The complete run: uploaded CSV lines in, one row of report figures out.

The figures are stored last. Before the first step they are replaced by an empty table,
so after a failed step nothing looks like a finished run, neither of this nor
of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.plans.ingest_job import csv_ingest_job
from flowlens.plans.profile_job import profile_job
from flowlens.plans.quality_job import quality_job
from flowlens.plans.training_job import training_job
from flowlens.sources.parquet_store import write_parquet
from flowlens.sources.tables import record_view

REPORT = (
    "n_rejected long, n_raw long, n_null long, n_duplicate long, n_clean long, n_outlier long, "
    "n_dropped long, n_train long, n_test long, auc double, accuracy double"
)


def csv_report_job(lines: DataFrame, out: str, min_test: int = 1) -> DataFrame:
    """Ingest, check, profile and model ``lines``; return the report figures.

    Under ``out`` lie ``ingest`` (records and rejected lines), ``quality`` (the
    clean table and its quarantines), ``profile``, ``training`` (labelled rows,
    model and metrics) and ``report``. Each run replaces all of them. ``report``
    has a row only once every step has succeeded.

    Fails when fewer than 2 rows have all features, or the test set has fewer
    than ``min_test``.
    """
    spark = lines.sparkSession
    report = f"{out}/report"
    write_parquet(spark.createDataFrame([], REPORT), report)
    records, rejects = csv_ingest_job(lines, f"{out}/ingest")
    clean, _, summary = quality_job(record_view(records), f"{out}/quality")
    profile_job(clean, f"{out}/profile")
    fitted = training_job(clean, f"{out}/training", min_test=min_test).metrics.first()
    found = dict(summary.select("check_name", "n_rows").collect())
    figures = {
        "n_rejected": rejects.count(),
        "n_raw": records.count(),
        "n_null": found["nulls"],
        "n_duplicate": found["duplicates"],
        "n_clean": clean.count(),
        "n_outlier": found["outliers"],
        **{name: fitted[name] for name in ("n_dropped", "n_train", "n_test", "auc", "accuracy")},
    }
    return write_parquet(spark.createDataFrame([tuple(figures.values())], REPORT), report)
