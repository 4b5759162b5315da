"""Scoring new requests with a stored model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from flowlens.operators import model as ML
from flowlens.schema import FEATURE_COLUMNS
from flowlens.sources.parquet_store import write_parquet


def score_requests(model: PipelineModel, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """``key``, probability of class 1 and predicted class per request.

    Unseen or NULL reasons use the model's shared extra slot; requests
    missing a numeric feature get NULL probability and prediction.
    """
    scored = ML.predict_or_null(model, requests, FEATURE_COLUMNS)
    return scored.select(key, "probability", "prediction")


def score_requests_job(requests: DataFrame, model_path: str, out: str) -> DataFrame:
    """Load the stored model (raises if absent), score every request and
    write the scores to ``out``."""
    model = PipelineModel.load(model_path)
    return write_parquet(score_requests(model, requests), out)
