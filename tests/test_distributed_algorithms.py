"""The distributed selection, numbering and parsing paths against brute force."""

from __future__ import annotations

import csv
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import quantiles as QT
from flowlens.operators import ranking as R
from flowlens.operators.quantiles import exact_quantiles


def test_exact_quantiles_with_many_selection_rounds(spark):
    rng = random.Random(5)
    values = [rng.choice([rng.lognormvariate(0, 3), float(rng.randint(0, 50))]) for _ in range(5000)]
    values += [float("nan")] * 7 + [None] * 5
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "x double, i bigint")
    got = QT.exact_quantiles(df, ["x", "i"], (0.25, 0.5, 0.75, 0.999), bins=4, max_band=16)
    clean = np.array([v for v in values if v is not None and v == v])
    assert got["x"][0] == len(clean)
    for q, want in zip(got["x"][1], np.percentile(clean, [25, 50, 75, 99.9])):
        assert q == pytest.approx(want, rel=1e-12)
    for q, want in zip(got["i"][1], np.percentile(np.arange(len(values)), [25, 50, 75, 99.9])):
        assert q == pytest.approx(want)


def test_hash_index_is_the_same_with_many_buckets(spark, monkeypatch):
    df = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") % 17).alias("v"))
    single = {r["k"]: r["row_index"] for r in R.hash_index(df, ["k", "v"], 42).collect()}
    monkeypatch.setattr(R, "ROWS_PER_BUCKET", 50)
    bucketed = {r["k"]: r["row_index"] for r in R.hash_index(df.repartition(5), ["k", "v"], 42).collect()}
    assert sorted(single.values()) == list(range(1, 3001))
    assert single == bucketed


def test_ordered_index_matches_a_sort(spark):
    rows = [(i % 7, f"s{i % 11}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(6)
    got = R.ordered_index(df, [F.col("a").desc(), F.col("b"), F.col("c")], "idx")
    order = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [tuple(r)[:3] for r in got.orderBy("idx").collect()] == order
    assert [r["idx"] for r in got.orderBy("idx").collect()] == list(range(1, 501))


def test_quantiles_narrow_by_rank(spark):
    values = [float(i % 700) for i in range(3000)] + [float("inf"), 1e300, -1e300] + [5.0] * 2000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    n, got = exact_quantiles(df, ["v"], [0.0, 0.1, 0.5, 0.9, 1.0], bins=16, max_band=8)["v"]
    ordered = sorted(values)
    want = [ordered[0], *[np.quantile(np.array(ordered[:-1] + [1e301]), p) for p in (0.1, 0.5, 0.9)], ordered[-1]]
    assert n == len(values) and got == pytest.approx(want)
