"""Feature values by hand, and fitted models against a separate Newton fit."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowlens.operators import model as ML
from flowlens.plans.profile_job import profile_job
from flowlens.plans.scoring_job import score_requests_job
from flowlens.plans.training_job import training_job
from flowlens.queries import modelling
from flowlens.schema import FEATURE_COLUMNS, RECORD_SCHEMA
from tests.conftest import data_dir


def features(rows, stages) -> list[list[float]]:
    found = Pipeline(stages=stages).fit(rows).transform(rows)
    return [list(r[0]) for r in found.orderBy("i").select(vector_to_array("features")).collect()]


@pytest.fixture(scope="module")
def small(spark):
    reasons = ["a", "a", "a", "a", "b", "b", "b", "c", None]
    return spark.createDataFrame([(i, float(2 * i), r) for i, r in enumerate(reasons)], "i long, x double, reason string")


def test_assembled_features(small):
    found = features(small, ML.feature_stages(["x"], "reason", scale=False))
    slots = {"a": [1, 0, 0], "b": [0, 1, 0], "c": [0, 0, 1], None: [0, 0, 0]}
    assert found == [[r["x"], *slots[r["reason"]]] for r in small.orderBy("i").collect()]


def test_scaled_features(small):
    # The quartiles of 0, 2, ... 16 are 4 and 12.
    found = features(small, ML.feature_stages(["x"], "reason"))
    assert [row[0] for row in found] == [2 * i / 8 for i in range(9)]
    assert found[0][1:] == [1, 0, 0]


def test_scaled_slots_equal_those_of_sketched_quartiles(small):
    found = features(small, ML.feature_stages(["x"], "reason", scale_one_hot=True))
    raw = VectorAssembler(inputCols=["x", "_cat_vec"], outputCol="_raw")
    index, hot = ML.feature_stages([], "reason")[:2]
    assert found == features(small, [index, hot, raw, ML.robust_scaler("_raw", "features")])
    assert found[0][1:] == [1, 0, 0] and found[4][1:] == [0, 1, 0] and found[7][1:] == [0, 0, 0]


@pytest.mark.parametrize("query", [modelling.feature_vectors, modelling.robust_scaled_features])
def test_features_come_from_records_deduplicated_once(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "lambda" not in plan


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records; the label depends on some features by chance."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        year, reason = rng.randint(2000, 2020), rng.choice(["a", "b", "c", None])
        rich = rng.random() < 0.3 + 0.02 * (year - 2000) + 0.2 * (reason == "a")
        gdp = (100, rng.randint(201, 900) if rich else rng.randint(50, 200))
        education = (rng.uniform(5, 12), rng.uniform(5, 12) if i % 40 else None)
        rows.append((i, "A", rng.choice("BCD"), year, reason, *gdp, 9.0, rng.uniform(5, 10), *education, rng.randint(1, 99), rng.randint(1, 99)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture(scope="module")
def run(records):
    return training_job(records, tempfile.mkdtemp(prefix="flowlens-test-"))


def design(rows) -> np.ndarray:
    return np.array([[1.0, *[r[c] for c in FEATURE_COLUMNS], *[r["reason"] == x for x in "abc"]] for r in rows], float)


def test_fitted_model_equals_a_newton_fit(run):
    train, tested = run.train.collect(), run.predictions.collect()
    x, y = design(train), np.array([r["label"] for r in train], float)
    scale = np.abs(x).max(axis=0)
    x, weights = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    want = 1 / (1 + np.exp(-design(tested) / scale @ weights))
    assert np.allclose([r["probability"] for r in tested], want, atol=1e-4)


def test_stored_metrics_equal_a_recount(spark, run, records):
    found = run.metrics.first()
    tested = [(r["probability"], r["label"]) for r in run.predictions.collect()]
    hits = [(p > 0.5, y) for p, y in tested]
    assert [found[c] for c in ("tn", "fp", "fn", "tp")] == [hits.count(x) for x in ((0, 0), (1, 0), (0, 1), (1, 1))]
    assert found["accuracy"] == pytest.approx(sum(p == y for p, y in hits) / len(hits))
    pairs = [(p > q) + (p == q) / 2 for p, a in tested for q, b in tested if a == 1 and b == 0]
    assert found["auc"] == pytest.approx(sum(pairs) / len(pairs))
    complete = records.where("education_destination is not null").count()
    assert (found["n_dropped"], found["n_train"], found["n_test"]) == (600 - complete, complete * 4 // 5, complete - complete * 4 // 5)
    assert run.labelled.count() == 600


def test_reloaded_model_scores_alike(spark, run, records):
    loaded = PipelineModel.load(run.model_path)
    again = {r["id"]: r["probability"] for r in ML.predict(loaded, run.test).collect()}
    assert again == {r["id"]: r["probability"] for r in run.predictions.collect()}
    requests = records.withColumn("request_id", F.col("id"))
    scored = score_requests_job(requests, run.model_path, tempfile.mkdtemp(prefix="flowlens-test-") + "/scores")
    scores = {r["request_id"]: r["probability"] for r in scored.collect()}
    assert len(scores) == 600 and all(scores[i] == p for i, p in again.items()) and scores[0] is None


def test_profile_stores_every_table(spark, records):
    out = tempfile.mkdtemp(prefix="flowlens-test-")
    moments = {r["column"] if "column" in r else r[0]: r for r in profile_job(records, out).collect()}
    assert len(moments) == 10
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{out}/table_shape").collect()] == [(600, 13)]
    assert spark.read.parquet(f"{out}/preview").count() == 5
    assert spark.read.parquet(f"{out}/preview").exceptAll(records).isEmpty()
    reasons = {r[0]: r[1] for r in spark.read.parquet(f"{out}/reason_counts").collect()}
    assert {k: v for k, v in reasons.items() if k} == {r[0]: r[1] for r in records.groupBy("reason").count().collect() if r[0]}
    names = ["column_profile", "column_sizes", "top_origins", "gdp_destination_box", "gdp_destination_histogram", "gdp_scatter_grid", "describe", "correlation_matrix"]
    assert not any(spark.read.parquet(f"{out}/{name}").isEmpty() for name in names)
