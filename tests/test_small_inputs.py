"""Operators on small tables built by the tests, including odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowlens.functions.labels import success_label
from flowlens.operators import flows as FL
from flowlens.operators import model as ML
from flowlens.operators import profile as P
from flowlens.operators import quality as Q
from flowlens.operators.quantiles import exact_quantiles


def xs(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_quartiles_and_moments(spark):
    df = xs(spark, [1.0, 2.0, 4.0, 8.0, 16.0, 50.0])
    n, (q1, q3) = exact_quantiles(df, ["x"], (0.25, 0.75))["x"]
    assert (n, q1, q3) == (6, 2.5, 14.0)
    m = P.column_moments(df).collect()[0]
    assert m["variance"] == pytest.approx(349.5)
    assert m["skewness"] == pytest.approx(2.026899, abs=1e-6)
    assert m["kurtosis"] == pytest.approx(4.213551, abs=1e-6)


def test_fence_rules_and_whiskers(spark):
    df = xs(spark, [1.0, 2.0, 4.0, 8.0, 16.0, 50.0])
    tukey = Q.iqr_fences(df, ["x"])
    legacy = Q.iqr_fences(df, ["x"], upper="legacy")
    assert [r["x"] for r in Q.outlier_records(df, tukey).collect()] == [50.0]
    assert Q.outlier_records(df, legacy).count() == 6
    box = P.box_stats(df, "x").collect()[0]
    assert (box["lower_whisker"], box["upper_whisker"], box["n_beyond"]) == (1.0, 16.0, 1)


def test_constant_column(spark):
    df = spark.createDataFrame([(3.0, 3.0 + i) for i in range(6)], "x double, y double")
    m = P.column_moments(df, ["x"]).collect()[0]
    assert (m["variance"], m["skewness"], m["kurtosis"]) == (0.0, 0.0, 0.0)
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in P.correlation_matrix(df, ["x", "y"]).collect()}
    assert corr[("x", "y")] is None and corr[("x", "x")] is None and corr[("y", "y")] == 1.0
    assert Q.outlier_records(df, Q.iqr_fences(df, ["x"])).count() == 0
    hist = P.histogram(df, "x", 20).collect()
    assert [(r["bin"], r["n"]) for r in hist] == [(1, 6)]


def test_missing_duplicates_and_distinct(spark):
    # NULL and NaN are both missing, but they are different values.
    df = spark.createDataFrame([(1, None), (1, None), (1, float("nan")), (2, 1.0)], "a bigint, b double")
    assert Q.null_records(df, ["a", "b"]).count() == 3
    assert Q.duplicate_records(df, ["a", "b"]).count() == 2
    assert Q.distinct_records(df, ["a", "b"]).count() == 3


def test_nan_copies_are_duplicates(spark):
    df = spark.createDataFrame([(1, float("nan"))] * 3 + [(1, 2.0)], "a bigint, b double")
    assert Q.duplicate_records(df, ["a", "b"]).count() == 3
    groups = Q.duplicate_groups(
        df.withColumn("source_file", F.lit("f")).withColumn("ingested_at", F.current_timestamp()), ["a", "b"]
    ).collect()
    assert [(g["n_copies"], g["n_files"]) for g in groups] == [(3, 1)]


def test_expand_copies_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(Q, "EXPAND_CHUNK", 4)
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 4)], "k string, n bigint")
    got = sorted(r["k"] for r in Q.expand_copies(df, "n").collect())
    assert got == ["a"] * 10 + ["b"] + ["c"] * 4


def test_label_edges(spark):
    rows = [
        (100, 200, 5.0, 4.0),  # exactly doubled GDP
        (100, 201, 5.0, 5.0),  # equal unemployment
        (100, 201, 5.0, 4.0),  # both strict: label 1
        (None, 201, 5.0, 4.0),
        (100, 201, float("nan"), 4.0),
        (100, 201, 5.0, float("nan")),
    ]
    df = spark.createDataFrame(rows, "gdp_origin bigint, gdp_destination bigint, unemployment_origin double, unemployment_destination double")
    got = [r["label"] for r in df.select(success_label(df).alias("label")).collect()]
    assert got == [0, 0, 1, 0, 0, 0]


def test_reason_index_and_one_hot(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "reason string")
    apply = spark.createDataFrame([(1, "b"), (2, "z"), (3, None)], "k int, reason string")
    indexer = ML.category_indexer("reason", "idx").fit(train)
    got = {r["k"]: r["idx"] for r in indexer.transform(apply).collect()}
    assert got == {1: 2.0, 2: 3.0, 3: 3.0}
    hot = {r["k"]: r["one_hot"] for r in ML.one_hot_array(indexer, apply, "reason", "one_hot").collect()}
    assert hot == {1: [0.0, 0.0, 1.0], 2: [0.0, 0.0, 0.0], 3: [0.0, 0.0, 0.0]}


def test_growth_needs_the_previous_calendar_year(spark):
    df = spark.createDataFrame([("a", 2000)] * 2 + [("a", 2001)] * 3 + [("a", 2003)], "o string, year bigint")
    got = {r["year"]: (r["n"], r["prev_n"], r["growth"]) for r in FL.yearly_growth(df, ["o"]).collect()}
    assert got == {2000: (2, None, None), 2001: (3, 2, 0.5), 2003: (1, None, None)}


def test_histogram_edges(spark):
    df = xs(spark, [0.0, 1.0, 2.0, 3.0, 4.0, 20.0])
    got = {r["bin"]: r["n"] for r in P.histogram(df, "x", 20).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 20: 1}
    assert sum(got.values()) == 6


def test_top_values_keeps_null_group_last_on_ties(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "o string")
    got = [(r["rank"], r["o"], r["n"]) for r in FL.top_values(df, "o", 5).orderBy("rank").collect()]
    assert got == [(1, "b", 2), (2, "a", 1), (3, None, 1)]


def test_approx_quantiles_are_values(spark):
    df = xs(spark, [float(i) for i in range(1001)])
    fences = Q.iqr_fences(df, ["x"], exact=False)
    assert fences[0].q1 in {float(i) for i in range(1001)}
    assert math.isclose(fences[0].q1, 250, abs_tol=2)
