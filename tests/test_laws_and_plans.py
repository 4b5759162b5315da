"""Laws that hold for any input, and properties of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flowlens.operators import model as ML
from flowlens.operators.quality import distinct_records
from flowlens.queries import countries, flows, modelling, profiling, quality
from flowlens.queries.common import clean_records, raw_records
from flowlens.schema import RECORD_COLUMNS


def test_distinct_is_idempotent(spark, sf001):
    clean = clean_records(spark, sf001)
    assert distinct_records(clean).count() == clean.count()
    raw = raw_records(spark, sf001)
    dups = quality.duplicate_records(spark, sf001).count()
    groups = quality.duplicate_groups(spark, sf001)
    extra = groups.agg(F.sum(F.col("n_copies") - 1)).collect()[0][0]
    assert groups.agg(F.sum("n_copies")).collect()[0][0] == dups
    assert clean.count() == raw.count() - extra


def test_bins_and_cells_sum_to_rows(spark, sf001):
    clean = clean_records(spark, sf001)
    hist = profiling.gdp_destination_histogram(spark, sf001).agg(F.sum("n")).collect()[0][0]
    assert hist == clean.where(F.col("gdp_destination").isNotNull()).count()
    grid = profiling.gdp_scatter_grid(spark, sf001).agg(F.sum("n")).collect()[0][0]
    assert grid == clean.where("gdp_origin IS NOT NULL AND gdp_destination IS NOT NULL").count()
    volumes = flows.country_volumes(spark, sf001).agg(F.sum("outbound")).collect()[0][0]
    assert volumes == clean.where(F.col("origin").isNotNull()).count()
    mapped = countries.normalized_corridor_volumes(spark, sf001).agg(F.sum("n")).collect()[0][0]
    assert mapped == clean.count()


def test_confusion_cells_sum_to_model_input(spark, sf001):
    cells = modelling.in_sample_confusion(spark, sf001).collect()
    n_input = ML.model_input(clean_records(spark, sf001)).count()
    assert sum(r["n"] for r in cells) == n_input
    assert len({(r["label"], r["prediction"]) for r in cells}) == 4


def test_correlations_are_symmetric_and_bounded(spark, sf001):
    rows = {(r["col_a"], r["col_b"]): r["corr"] for r in profiling.correlation_matrix(spark, sf001).collect()}
    for (a, b), r in rows.items():
        assert r == rows[(b, a)]
        assert r is None or -1.0 <= r <= 1.0
        if a == b:
            assert r in (None, 1.0)


def test_test_predictions_hold_no_train_rows(spark, sf001):
    split = modelling.train_test_split(spark, sf001)
    preds = modelling.test_predictions(spark, sf001)
    train = split.where("split = 'train'").select(*RECORD_COLUMNS)
    assert preds.select(*RECORD_COLUMNS).join(train, list(RECORD_COLUMNS), "left_semi").count() == 0
    sizes = modelling.split_sizes(spark, sf001).collect()[0]
    assert preds.count() == sizes["n_test"]


def test_scores_are_repeatable(spark, sf001):
    preds = modelling.test_predictions(spark, sf001).select("id", "probability")
    again = modelling.test_predictions(spark, sf001).select("id", F.col("probability").alias("p2"))
    diff = preds.join(again, "id").agg(F.max(F.abs(F.col("probability") - F.col("p2")))).collect()[0][0]
    assert diff == pytest.approx(0.0, abs=1e-9)


@pytest.mark.parametrize(
    "query",
    [
        quality.duplicate_records,
        quality.quality_summary,
        quality.iqr_outlier_records,
        profiling.column_moments,
        profiling.correlation_matrix,
        flows.corridor_trends,
        flows.top_corridors,
        modelling.shuffle_index,
        modelling.feature_vectors,
    ],
)
def test_plans_use_no_row_at_a_time_python(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = flows.late_arrivals_by_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<year:bigint,ingested_at:timestamp>" in scan
    assert "isnotnull(year" in scan
