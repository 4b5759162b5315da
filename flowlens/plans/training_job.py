"""The training job: label, store, split exactly, fit, evaluate, store.

Intermediate tables (labelled rows, the tagged split) are written under the
job's output folder and read back, so every later step starts from stored
files: the fit, the scoring and the metrics see the same rows even if an
executor is lost, and the lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import any_missing
from flowlens.functions.labels import success_label
from flowlens.operators import metrics as M
from flowlens.operators import model as ML
from flowlens.operators.split import SplitSizes, exact_split
from flowlens.schema import CATEGORY_COLUMN, FEATURE_COLUMNS, RECORD_COLUMNS
from flowlens.sources.parquet_store import write_parquet

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_dropped", T.LongType(), False),
        T.StructField("n_train", T.LongType(), False),
        T.StructField("n_test", T.LongType(), False),
        T.StructField("auc", T.DoubleType(), True),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("tn", T.LongType(), False),
        T.StructField("fp", T.LongType(), False),
        T.StructField("fn", T.LongType(), False),
        T.StructField("tp", T.LongType(), False),
    ]
)


@dataclass
class TrainingRun:
    """What a training run produced (lazy frames read from stored files)."""

    labelled: DataFrame
    train: DataFrame
    test: DataFrame
    sizes: SplitSizes
    n_dropped: int
    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame
    model_path: str


def label(clean: DataFrame, multiplier: float = 2.0) -> DataFrame:
    return clean.withColumn("label", success_label(clean, multiplier=multiplier))


def split_model_input(
    labelled: DataFrame,
    out: str,
    numeric: Sequence[str] = FEATURE_COLUMNS,
    ratio: float = 0.8,
    seed: int = 42,
    key: Sequence[str] = RECORD_COLUMNS,
    min_test: int = 1,
) -> tuple[DataFrame, DataFrame, SplitSizes, int]:
    """Drop rows missing a feature, split exactly and store the split.

    Returns ``(train, test, sizes, n_dropped)``.
    """
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_missing(labelled, numeric)).alias("m")
    ).collect()[0]
    inputs = ML.model_input(labelled, numeric)
    tagged, sizes = exact_split(inputs, list(key), ratio, seed, min_test)
    stored = write_parquet(tagged, f"{out}/split")
    train = stored.where(F.col("split") == "train").drop("split")
    test = stored.where(F.col("split") == "test").drop("split")
    return train, test, sizes, counts["m"]


def training_job(
    clean: DataFrame,
    out: str,
    ratio: float = 0.8,
    seed: int = 42,
    numeric: Sequence[str] = FEATURE_COLUMNS,
    category: str | None = CATEGORY_COLUMN,
    multiplier: float = 2.0,
    scale_one_hot: bool = False,
    min_test: int = 1,
) -> TrainingRun:
    """Label the clean table, store it, split exactly, fit the classifier on
    the train rows, evaluate on the test rows, store the model and metrics.

    Fails when the model input has fewer than 2 rows or the test set would
    be smaller than ``min_test``.
    """
    spark = clean.sparkSession
    labelled = write_parquet(label(clean, multiplier), f"{out}/labelled")
    train, test, sizes, n_dropped = split_model_input(labelled, out, numeric, ratio, seed, min_test=min_test)
    model = ML.fit(train, ML.classifier(numeric, category, "label", scale_one_hot))
    model_path = f"{out}/model"
    model.write().overwrite().save(model_path)
    predictions = ML.predict(model, test)
    ev = M.evaluation_row(predictions)
    row = (n_dropped, sizes.n_train, sizes.n_test, ev["auc"], ev["accuracy"], ev["tn"], ev["fp"], ev["fn"], ev["tp"])
    metrics = write_parquet(spark.createDataFrame([row], METRICS_SCHEMA), f"{out}/metrics")
    return TrainingRun(labelled, train, test, sizes, n_dropped, model, predictions, metrics, model_path)
