"""Watching a stored model: how well its scores match what came true."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import utc_month
from flowlens.functions.labels import success_label
from flowlens.operators import model as ML
from flowlens.operators.distributions import roc_areas
from flowlens.schema import FEATURE_COLUMNS
from flowlens.session import checkpointed
from flowlens.sources.parquet_store import write_parquet


def monthly_figures(scored: DataFrame) -> DataFrame:
    """Per ``month`` the requests and how ``probability`` and ``prediction`` match ``label``.

    Requests without a probability count in ``n_requests`` alone. Months
    without a scored request have no figures; those with one label have no ``auc``.
    """
    has_score = F.col("probability").isNotNull()
    months = scored.groupBy("month").agg(
        F.count("*").alias("n_requests"),
        F.count("probability").alias("n_scored"),
        F.count_if(has_score & (F.col("label") == 1)).alias("n_label"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.when(has_score, (F.col("prediction") == F.col("label")).cast("double"))).alias("accuracy"),
    )
    values = scored.select("month", "label", F.lit(None).cast("decimal(20,0)").alias("whole"), F.col("probability").alias("number"))
    return months.join(roc_areas(values, ["month"]).select("month", "auc"), "month", "left")


def model_monitoring_job(requests: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score all requests with the stored model (raises if absent), compare the scores
    with the label that each request's own values give, and store the figures per month."""
    scored = ML.predict_or_null(PipelineModel.load(model_path), requests, FEATURE_COLUMNS)
    scored = scored.select(utc_month(F.col("submitted_at")).alias("month"), "probability", "prediction", success_label(scored).alias("label"))
    return write_parquet(monthly_figures(checkpointed(scored)), f"{out}/months")
