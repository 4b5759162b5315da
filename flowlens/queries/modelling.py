"""Modelling queries: labels, splits, features, fitted models and metrics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import metrics as M
from flowlens.operators import model as ML
from flowlens.operators.drift import feature_drift
from flowlens.operators.leakage import label_leakage
from flowlens.operators.split import shuffle_index as hash_shuffle_index
from flowlens.operators.split import split_sizes as compute_split_sizes
from flowlens.plans import training_job as TJ
from flowlens.plans.model_selection_job import model_selection_job as select_model
from flowlens.plans.monitoring_job import model_monitoring_job as monitor
from flowlens.queries.common import CLEAN_SQL, LABEL_SQL, clean_records, labelled_records, stored_clean_records
from flowlens.schema import CATEGORY_COLUMN, FEATURE_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from flowlens.session import checkpointed, job_dir, scratch_dir
from flowlens.sources.parquet_store import write_parquet
from flowlens.sources.tables import read_requests

_FEATURES_PRESENT_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c.startswith("education") else "") for c in FEATURE_COLUMNS
)
MODEL_INPUT_SQL = f"SELECT *, {LABEL_SQL} AS label FROM ({CLEAN_SQL}) WHERE {_FEATURES_PRESENT_SQL}"


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.model_input(labelled_records(spark, data_dir))


def store_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled clean table as Parquet (overwriting) and read it back."""
    return write_parquet(labelled_records(spark, data_dir), f"{job_dir(spark, 'labelled', data_dir)}/labelled")


STORE_LABELLED_RECORDS_SQL = f"SELECT *, {LABEL_SQL} AS label FROM ({CLEAN_SQL})"


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact train and test sizes of an 0.8 split of the model input."""
    sizes = compute_split_sizes(_model_input(spark, data_dir).count(), 0.8)
    return spark.createDataFrame([(sizes.n, sizes.n_train, sizes.n_test)], "n bigint, n_train bigint, n_test bigint")


SPLIT_SIZES_SQL = f"""
WITH m AS (SELECT count(*) AS n FROM ({MODEL_INPUT_SQL})),
     t AS (SELECT n, greatest(1, least(n - 1, CAST(floor(n * CAST(0.8 AS DOUBLE)) AS BIGINT))) AS n_train FROM m)
SELECT n, n_train, n - n_train AS n_test FROM t
"""


def shuffle_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows numbered 1..n in a reproducible pseudo-random order."""
    return hash_shuffle_index(stored_clean_records(spark, data_dir), list(RECORD_COLUMNS), 42, "row_index")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input rows tagged 'train' or 'test'; exact sizes, fixed membership."""
    from flowlens.operators.split import exact_split

    tagged, _ = exact_split(checkpointed(_model_input(spark, data_dir)), list(RECORD_COLUMNS), 0.8, 42)
    return tagged


def reason_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason index fitted on the clean table, applied to scoring requests."""
    indexer = ML.category_indexer("reason", "reason_index").fit(clean_records(spark, data_dir))
    requests = read_requests(spark, data_dir).select("request_id", "reason")
    return indexer.transform(requests)


REASON_INDEX_SQL = f"""
WITH c AS (SELECT reason, count(*) AS n FROM ({CLEAN_SQL}) WHERE reason IS NOT NULL GROUP BY reason),
     i AS (SELECT reason, CAST(row_number() OVER (ORDER BY n DESC, reason) - 1 AS DOUBLE) AS idx FROM c),
     k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM c)
SELECT r.request_id, r.reason, coalesce(i.idx, k.k) AS reason_index
FROM scoring_requests r CROSS JOIN k LEFT JOIN i ON i.reason = r.reason
"""


def reason_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' reasons one-hot encoded against the clean table's index."""
    indexer = ML.category_indexer("reason", "_idx").fit(clean_records(spark, data_dir))
    requests = read_requests(spark, data_dir).select("request_id", "reason")
    return ML.one_hot_array(indexer, requests, "reason", "one_hot").select("request_id", "one_hot")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature array of every model-input row (numeric, then one-hot)."""
    clean = stored_clean_records(spark, data_dir)
    indexer = ML.category_indexer("reason", "_idx").fit(clean)
    inputs = ML.model_input(clean)
    hot = ML.one_hot_array(indexer, inputs, "reason", "_hot")
    numeric = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return hot.select(*RECORD_COLUMNS, F.concat(numeric, F.col("_hot")).alias("features"))


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features divided by their IQR, then the unscaled one-hot slots."""
    clean = stored_clean_records(spark, data_dir)
    indexer = ML.category_indexer("reason", "_idx").fit(clean)
    inputs = ML.model_input(clean)
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    scaler = Pipeline(
        stages=[VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="_num"), ML.robust_scaler("_num", "_scaled")]
    ).fit(inputs)
    scaled = scaler.transform(ML.one_hot_array(indexer, inputs, "reason", "_hot"))
    return scaled.select(*RECORD_COLUMNS, F.concat(vector_to_array(F.col("_scaled")), F.col("_hot")).alias("scaled"))


def _fit_full(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    stored = checkpointed(_model_input(spark, data_dir))
    return stored, ML.fit(stored, ML.classifier())


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model fitted on all model-input rows; each row's probability."""
    stored, model = _fit_full(spark, data_dir)
    return ML.predict(model, stored).select(*RECORD_COLUMNS, "label", "probability")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the model fitted on all model-input rows
    (numeric terms are per IQR of the feature)."""
    _, model = _fit_full(spark, data_dir)
    return spark.createDataFrame(ML.coefficients(model), "term string, coefficient double")


def in_sample_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the full model's probabilities over its own input."""
    stored, model = _fit_full(spark, data_dir)
    scored = ML.predict(model, stored)
    pos, neg = M.class_counts(scored)
    auc = M.exact_auc(scored)
    return spark.createDataFrame([(pos, neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def in_sample_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the full model over its own input."""
    stored, model = _fit_full(spark, data_dir)
    return M.confusion_counts(ML.predict(model, stored))


def reason_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model on reason alone; its probability per reason equals the
    reason's label rate."""
    labelled = checkpointed(labelled_records(spark, data_dir))
    pipeline = ML.classifier(numeric=(), category="reason")
    model = ML.fit(labelled, pipeline)
    per_reason = labelled.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("label_rate")
    )
    return ML.predict(model, per_reason).select("reason", "n", "label_rate", "probability")



def _train_test(spark: SparkSession, data_dir: str, name: str):
    labelled = checkpointed(labelled_records(spark, data_dir))
    train, test, sizes, _ = TJ.split_model_input(labelled, scratch_dir(spark, name))
    return job_dir(spark, name, data_dir), train, test, sizes


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the exact split scored by the model fitted on train rows."""
    _, train, test, _ = _train_test(spark, data_dir, "test-predictions")
    model = ML.fit(train, ML.classifier())
    return ML.predict(model, test).select(*RECORD_COLUMNS, "label", "probability", "prediction")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set AUC, accuracy (4 decimals) and confusion counts, stored."""
    out, train, test, _ = _train_test(spark, data_dir, "evaluation-report")
    model = ML.fit(train, ML.classifier())
    ev = M.evaluation_row(ML.predict(model, test))
    acc = None if ev["accuracy"] is None else round(ev["accuracy"], 4)
    schema = "auc double, accuracy double, tn bigint, fp bigint, fn bigint, tp bigint"
    row = spark.createDataFrame([(ev["auc"], acc, ev["tn"], ev["fp"], ev["fn"], ev["tp"])], schema)
    return write_parquet(row, f"{out}/metrics")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted model, load it back and score test rows with both."""
    out, train, test, _ = _train_test(spark, data_dir, "model-round-trip")
    model = ML.fit(train, ML.classifier())
    path = f"{out}/model"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    # Stored once so both models score the very same rows under the same keys.
    keyed = checkpointed(test.withColumn("_row", F.monotonically_increasing_id()))
    fitted = ML.predict(model, keyed).select("_row", *RECORD_COLUMNS, "label", F.col("probability").alias("probability_fitted"))
    again = ML.predict(loaded, keyed).select("_row", F.col("probability").alias("probability_loaded"))
    return fitted.join(again, "_row").drop("_row")


# Features of the classifier as first written: the four double-typed numeric
# columns, label inputs included, with the one-hot slots scaled too.
ORIGINAL_FEATURES = ("unemployment_origin", "unemployment_destination", "education_origin", "education_destination")


def original_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate with the original feature vector; flags leakage
    when AUC or accuracy is perfect."""
    labelled = checkpointed(labelled_records(spark, data_dir))
    scratch = scratch_dir(spark, "original-features")
    train, test, sizes, _ = TJ.split_model_input(labelled, scratch, ORIGINAL_FEATURES)
    model = ML.fit(train, ML.classifier(ORIGINAL_FEATURES, "reason", "label", scale_one_hot=True))
    ev = M.evaluation_row(ML.predict(model, test))
    leak = (ev["auc"] == 1.0) or (ev["accuracy"] == 1.0)
    schema = "n_test bigint, auc double, accuracy double, leakage_suspected boolean"
    return spark.createDataFrame([(sizes.n_test, ev["auc"], ev["accuracy"], bool(leak))], schema)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, store, split, fit, evaluate and store model and metrics."""
    run = TJ.training_job(clean_records(spark, data_dir), job_dir(spark, "training_job", data_dir))
    return run.metrics


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three kinds of models by five-fold cross-validation; store the best."""
    return select_model(labelled_records(spark, data_dir), job_dir(spark, "model_selection_job", data_dir))


def stored_model(spark: SparkSession, data_dir: str) -> str:
    """Where the training job stored its model; the job runs first if it never has."""
    path = f"{job_dir(spark, 'training_job', data_dir)}/model"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        training_job(spark, data_dir)
    return path


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the requests' features have moved from the records that the model learns from."""
    return feature_drift(clean_records(spark, data_dir), read_requests(spark, data_dir), FEATURE_COLUMNS, [CATEGORY_COLUMN])


def _drift_sql(c: str) -> str:
    value = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c.startswith("education") else c
    gap = "0.5 * sum(abs(a - b))" if c == CATEGORY_COLUMN else "max(abs(up_to_a - up_to_b))"
    return f"""
SELECT '{c}' AS feature, * FROM (
  WITH v AS (SELECT {value} AS v, 1 AS r, 0 AS q FROM clean UNION ALL SELECT {value}, 0, 1 FROM scoring_requests),
       t AS (SELECT coalesce(sum(r) FILTER (v IS NOT NULL), 0) AS n_r, coalesce(sum(q) FILTER (v IS NOT NULL), 0) AS n_q,
                    coalesce(sum(r), 0) AS all_r, coalesce(sum(q), 0) AS all_q FROM v),
       s AS (SELECT v, sum(r) / nullif(any_value(n_r), 0) AS a, sum(q) / nullif(any_value(n_q), 0) AS b
             FROM v, t WHERE v IS NOT NULL GROUP BY v),
       u AS (SELECT a, b, sum(a) OVER (ORDER BY v) AS up_to_a, sum(b) OVER (ORDER BY v) AS up_to_b FROM s)
  SELECT CAST(n_r AS BIGINT) AS n_records, CAST(n_q AS BIGINT) AS n_requests,
         coalesce(100.0 * (all_r - n_r) / nullif(all_r, 0), 0) AS pct_missing_records,
         coalesce(100.0 * (all_q - n_q) / nullif(all_q, 0), 0) AS pct_missing_requests,
         (SELECT {gap} FROM u) AS drift
  FROM t)"""


SCORING_DRIFT_SQL = f"WITH clean AS ({CLEAN_SQL})" + " UNION ALL ".join(map(_drift_sql, [*FEATURE_COLUMNS, CATEGORY_COLUMN]))


def model_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how well the stored model's scores match the requests' own labels."""
    out = job_dir(spark, "model_monitoring_job", data_dir)
    return monitor(read_requests(spark, data_dir), stored_model(spark, data_dir), out)


_NUMBERS = tuple(f.name for f in RECORD_SCHEMA.fields if f.name != "id" and f.dataType.typeName() != "string")
_DIFFERENCES = {f"{c}_difference": (f"{c}_destination", f"{c}_origin") for c in ("gdp", "unemployment")}


def label_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone separates the success label."""
    labelled = checkpointed(labelled_records(spark, data_dir))
    return label_leakage(labelled, _NUMBERS, [CATEGORY_COLUMN], _DIFFERENCES)


def _leakage_sql(feature: str, value: str) -> str:
    return f"""
SELECT '{feature}' AS feature, CAST(coalesce(sum(p + q), 0) AS BIGINT) AS n, CAST(coalesce(sum(p), 0) AS BIGINT) AS n_label,
       sum(p * (below + q / 2)) / nullif(sum(p) * sum(q), 0) AS auc, coalesce(auc IN (0, 1), false) AS leaks
FROM (SELECT *, sum(q) OVER (ORDER BY v) - q AS below
      FROM (SELECT v, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS q
            FROM (SELECT label, {value} AS v FROM labelled) WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v))"""


_LEAKAGE_VALUES = (
    {c: c for c in _NUMBERS}
    | {CATEGORY_COLUMN: f"CASE WHEN {CATEGORY_COLUMN} IS NOT NULL THEN avg(label) OVER (PARTITION BY {CATEGORY_COLUMN}) END"}
    | {name: f"{a} - {b}" for name, (a, b) in _DIFFERENCES.items()}
)
LABEL_LEAKAGE_REPORT_SQL = f"WITH labelled AS (SELECT *, {LABEL_SQL} AS label FROM ({CLEAN_SQL}))" + " UNION ALL ".join(
    _leakage_sql(feature, value) for feature, value in _LEAKAGE_VALUES.items()
)
