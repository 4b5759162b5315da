"""Classifier operators on Spark ML: category index, one-hot vectors,
robust scaling and an unpenalized logistic regression, fitted as one
``Pipeline`` so the stored model carries every fitted stage.

Feature layout: the numeric features divided by their training IQR (not
centred), followed by the one-hot reason slots. Reasons are indexed by
descending training frequency, ties by value; NULL and unseen reasons share
the extra slot that the encoder drops, so they become all zeros.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, RobustScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import any_missing
from flowlens.schema import CATEGORY_COLUMN, FEATURE_COLUMNS, LABEL_COLUMN

# Unpenalized fits run until the loss stops changing, not to a fixed count.
MAX_ITER = 1000
# The doubles next to 0 and 1.
LEAST, MOST = 2.0**-1022, 1 - 2.0**-53
TOL = 1e-10


def model_input(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows with every numeric feature present (NULL/NaN rows dropped)."""
    return df.where(~any_missing(df, features))


def category_indexer(col: str = CATEGORY_COLUMN, output: str | None = None) -> StringIndexer:
    """Index by descending frequency, ties by value; NULL/unseen -> K."""
    return StringIndexer(
        inputCol=col,
        outputCol=output or f"{col}_index",
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def one_hot(col: str, output: str) -> OneHotEncoder:
    """Width-K vector; the dropped last slot is the NULL/unseen index."""
    return OneHotEncoder(inputCol=col, outputCol=output, dropLast=True)


def robust_scaler(col: str, output: str) -> RobustScaler:
    """Divide by the IQR (approximate quartiles, rank error 0.001 n),
    without centring; a zero IQR gives 0."""
    return RobustScaler(inputCol=col, outputCol=output, withCentering=False, withScaling=True)


class SlotScaler(Estimator):
    """Divide one-hot slots by their interquartile range, without centring.

    A slot's quartiles are 0 or 1 and follow from how often its category occurs:
    the range is 1 for categories with about a quarter to three quarters of the rows.
    All other slots become 0. This takes one count per category instead of a
    quantile sketch per slot.
    """

    def __init__(self, index: str, slots: str, output: str) -> None:
        super().__init__()
        self.index, self.slots, self.output = index, slots, output

    def _fit(self, dataset: DataFrame) -> ElementwiseProduct:
        n = dataset.count()
        zeros = n - F.col("count")
        varied = (math.ceil(0.75 * n) > zeros) & (math.ceil(0.25 * n) <= zeros)
        kept = [int(r[0]) for r in dataset.groupBy(self.index).count().where(varied).collect()]
        width = dataset.schema[self.slots].metadata["ml_attr"]["num_attrs"]
        weights = Vectors.sparse(width, sorted((i, 1.0) for i in kept if i < width))
        return ElementwiseProduct(scalingVec=Vectors.dense(weights.toArray()), inputCol=self.slots, outputCol=self.output)


def logistic(features: str = "features", label: str = LABEL_COLUMN) -> LogisticRegression:
    """Binary logistic regression with intercept and no penalty."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        maxIter=MAX_ITER,
        tol=TOL,
    )


def feature_stages(
    numeric: Sequence[str] = FEATURE_COLUMNS,
    category: str | None = CATEGORY_COLUMN,
    scale: bool = True,
    scale_one_hot: bool = False,
    output: str = "features",
    slots: bool = True,
) -> list:
    """Stages that turn record columns into the ``output`` vector.

    ``slots=False`` keeps the category's index as one nominal feature, which
    only trees can split; it needs ``scale=False``.
    ``scale_one_hot=True`` scales the one-hot slots together with the
    numeric columns, a layout in which a rare or very common category has a
    zero IQR and vanishes.
    """
    stages: list = []
    parts: list[str] = []
    if category is not None:
        stages.append(category_indexer(category, "_cat_index"))
        if slots:
            stages.append(one_hot("_cat_index", "_cat_vec"))
    if not scale:
        last = "_cat_vec" if slots else "_cat_index"
        stages.append(VectorAssembler(inputCols=[*numeric, *([last] if category else [])], outputCol=output))
        return stages
    if numeric:
        stages += [VectorAssembler(inputCols=list(numeric), outputCol="_num"), robust_scaler("_num", "_num_scaled")]
        parts.append("_num_scaled")
    if category is not None:
        if scale_one_hot:
            stages.append(SlotScaler("_cat_index", "_cat_vec", "_cat_scaled"))
        parts.append("_cat_scaled" if scale_one_hot else "_cat_vec")
    stages.append(VectorAssembler(inputCols=parts, outputCol=output))
    return stages


def classifier(
    numeric: Sequence[str] = FEATURE_COLUMNS,
    category: str | None = CATEGORY_COLUMN,
    label: str = LABEL_COLUMN,
    scale_one_hot: bool = False,
) -> Pipeline:
    """The full pipeline: features then logistic regression."""
    return Pipeline(stages=[*feature_stages(numeric, category, True, scale_one_hot), logistic("features", label)])


def fit(train: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit the pipeline; warn if the regression stopped before it converged.

    The classifier reads its input many times, so the features are made once and kept.
    """
    *preparation, learner = pipeline.getStages()
    prepared = Pipeline(stages=preparation).fit(train)
    columns = learner.getFeaturesCol(), learner.getLabelCol()
    features = prepared.transform(train).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = learner.fit(features)
    finally:
        features.unpersist()
    model = PipelineModel([*prepared.stages, last])
    if getattr(last, "hasSummary", False) and last.summary.totalIterations >= MAX_ITER:
        warnings.warn(f"the fit has not converged after {MAX_ITER} iterations", RuntimeWarning, stacklevel=2)
    return model


def predict(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``df`` plus ``probability`` of class 1 and ``prediction`` (1.0 when
    the probability is above ``threshold``), with the ML columns dropped."""
    scored = model.transform(df)
    # Far out, doubles round a probability to exactly 0 or 1, which it never is.
    prob = F.least(F.greatest(vector_to_array(F.col("probability"))[1], F.lit(LEAST)), F.lit(MOST))
    return (
        scored.withColumn("_p", prob)
        .drop(
            "_cat_index", "_cat_vec", "_cat_scaled", "_num", "_num_scaled", "features",
            "rawPrediction", "probability", "prediction",
        )
        .withColumnRenamed("_p", "probability")
        .withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("double"))
    )


def predict_or_null(
    model: PipelineModel,
    df: DataFrame,
    numeric: Sequence[str] = FEATURE_COLUMNS,
    threshold: float = 0.5,
) -> DataFrame:
    """Like :func:`predict`, but rows missing a numeric feature get NULL
    probability and prediction instead of failing the job."""
    missing = any_missing(df, numeric)
    complete = predict(model, df.where(~missing), threshold)
    incomplete = df.where(missing).select(
        "*",
        F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("double").alias("prediction"),
    )
    return complete.unionByName(incomplete)


def coefficients(model: PipelineModel, numeric: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the intercept, the scaled numeric features
    and one term per indexed category value."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    lr = model.stages[-1]
    labels = list(indexer.labelsArray[0])
    names = [*numeric, *[f"{indexer.getInputCol()}={v}" for v in labels]]
    coef = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + list(zip(names, [float(c) for c in coef]))


def one_hot_array(indexer_model, df: DataFrame, col: str = CATEGORY_COLUMN, output: str = "one_hot") -> DataFrame:
    """Apply a fitted index and return its one-hot vector as ``array<double>``
    of width K (NULL and unseen values: all zeros)."""
    k = len(indexer_model.labelsArray[0])
    idx = indexer_model.setInputCol(col).setOutputCol("_idx").transform(df)
    # Runs of equal slots, so the plan does not grow with the categories and a slot costs one copied number.
    i = F.col("_idx").cast("int")
    slots = F.concat(
        F.array_repeat(F.lit(0.0), i),
        F.array_repeat(F.lit(1.0), (i < k).cast("int")),
        F.array_repeat(F.lit(0.0), k - 1 - i),
    )
    return idx.withColumn(output, slots if k else F.array().cast("array<double>")).drop("_idx")
