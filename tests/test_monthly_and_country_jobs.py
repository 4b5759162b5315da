"""Loads that continue, CSV types, model figures per month and feature leakage, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from flowlens.operators.distributions import group_medians, roc_areas
from flowlens.operators.leakage import label_leakage
from flowlens.plans.country_panel import country_year_panel, impute_records_job
from flowlens.plans.csv_schema_job import csv_schema_job
from flowlens.plans.current_records import current_records
from flowlens.plans.incremental_load_job import incremental_load_job, last_run
from flowlens.plans.monitoring_job import monthly_figures
from flowlens.plans.nowcast_job import estimate_years, nowcast_job
from flowlens.schema import RAW_SCHEMA, RECORD_SCHEMA

NAN = float("nan")


def delivery(number, day, reason="work", year=2000, file="a"):
    """A made-up raw row; days are (year, month, day) in UTC."""
    values = (number, "X", "Y", year, reason, 1, None, NAN, 2.0, None, 1.0, 5, 6)
    return (*values, file, dt.datetime(*day, 12, tzinfo=dt.timezone.utc))


FIRST = [
    delivery(1, (2020, 1, 5)), delivery(1, (2020, 1, 5)), delivery(2, (2020, 1, 31)),
    delivery(1, (2020, 3, 1)), delivery(2, (2020, 3, 2), "study"), delivery(3, (2020, 3, 2)),
]
LATER = [
    delivery(2, (2020, 3, 9), "work"), delivery(4, (2020, 3, 31)),
    delivery(3, (2020, 5, 1), None), delivery(3, (2020, 5, 2)), delivery(1, (2020, 5, 3), None),
]


def log_of(table):
    return {(r["load_month"].year, r["load_month"].month): tuple(r)[1:] for r in table.collect()}


def same_table(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_loads_continue_from_the_stored_table(spark, tmp_path):
    out = str(tmp_path)
    first = spark.createDataFrame(FIRST, RAW_SCHEMA)
    want = {(2020, 1): (3, 2, 0, 0, 2), (2020, 3): (3, 1, 1, 1, 3)}
    assert log_of(incremental_load_job(first, out)[0]) == want
    assert log_of(incremental_load_job(first, out)[0]) == want
    rows = spark.createDataFrame(FIRST + LATER, RAW_SCHEMA)
    log, current = incremental_load_job(rows, out)
    # Record 2 changed and changed back within March, which was loaded in part before.
    want = {(2020, 1): (3, 2, 0, 0, 2), (2020, 3): (5, 2, 0, 2, 4), (2020, 5): (3, 0, 1, 1, 4)}
    assert log_of(log) == want and same_table(current, current_records(rows))


def test_a_stopped_load_is_repeated(spark, tmp_path):
    out = str(tmp_path)
    incremental_load_job(spark.createDataFrame(FIRST, RAW_SCHEMA), out)
    rows = spark.createDataFrame(FIRST + LATER, RAW_SCHEMA)
    # The second run stops after its first table: what it left is no complete run.
    current_records(rows).write.parquet(f"{out}/0/closed")
    assert last_run(spark, out).run == 1
    log, current = incremental_load_job(rows, out)
    assert log_of(log)[2020, 5] == (3, 0, 1, 1, 4) and same_table(current, current_records(rows))


def test_other_deliveries_build_the_table_anew(spark, tmp_path):
    out = str(tmp_path)
    incremental_load_job(spark.createDataFrame(FIRST, RAW_SCHEMA), out)
    rows = spark.createDataFrame([*FIRST, delivery(9, (2020, 1, 2))], RAW_SCHEMA)
    log, current = incremental_load_job(rows, out)
    assert log_of(log) == {(2020, 1): (4, 3, 0, 0, 3), (2020, 3): (3, 1, 1, 1, 4)}
    assert same_table(current, current_records(rows))
    log, current = incremental_load_job(rows.limit(0), out)
    assert log.isEmpty() and current.isEmpty()
    assert incremental_load_job(rows, out)[0].count() == 2


def test_csv_types_differ_between_files(spark, tmp_path):
    # Made-up uploads: one file writes its numbers as text, another has its own header.
    files = {
        "a": ["﻿id,Name,Size\r", ' 7 ,"x, ""y""",1\r', "", "+8,NA,2.5", "9", "1,2,3,4", "1,2,3,"],
        "b": ["id,name,Size,id", "99999999999999999999,,1e3,x", '"5",z,.5,'],
        "c": ["id,Size", "one,Inf"],
        "d": ["id,empty"],
    }
    lines = [(f, i, line) for f, text in files.items() for i, line in enumerate(text, 1)]
    out = str(tmp_path)
    got = csv_schema_job(spark.createDataFrame(lines, "file_name string, line_no long, line string"), out)
    assert got.columns == ["file_name", "position", "column_name", "inferred_type", "n_values", "n_missing", "table_type"]
    assert {tuple(r) for r in got.collect()} == {
        ("a", 1, "id", "bigint", 3, 0, "string"), ("a", 2, "Name", "string", 1, 2, "string"), ("a", 3, "Size", "double", 2, 1, "string"),
        ("b", 1, "id", "double", 2, 0, "string"), ("b", 2, "name", "string", 1, 1, "string"), ("b", 3, "Size", "double", 2, 0, "string"),
        ("b", 4, "id", "string", 1, 1, "string"), ("c", 1, "id", "string", 1, 0, "string"), ("c", 2, "Size", "string", 1, 0, "string"),
        ("d", 1, "id", None, 0, 0, "string"), ("d", 2, "empty", None, 0, 0, None),
    }
    rejected = {(r["file_name"], r["line_no"], r["line"]) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {("a", 6, "1,2,3,4"), ("a", 7, "1,2,3,")}
    table = spark.read.parquet(f"{out}/records")
    assert table.count() == 6 and set(table.columns) == {"file_name", "line_no", "Name", "name_2", "Size", "empty", "id", "id_2"}
    numbers = [("n", 1, "k"), ("n", 2, " 4 "), ("m", 1, "k"), ("m", 2, "5.5")]
    csv_schema_job(spark.createDataFrame(numbers, "file_name string, line_no long, line string"), out)
    assert {r["k"] for r in spark.read.parquet(f"{out}/records").collect()} == {4.0, 5.5}


def area(pairs):
    ones, zeros = ([v for v, label in pairs if label == wanted] for wanted in (1, 0))
    won = [(a > b) + (a == b) / 2 for a, b in product(ones, zeros)]
    return sum(won) / len(won) if won else None


def test_areas_and_medians_equal_brute_force(spark):
    rows = [(("a", "b", "c")[i % 3 if i % 7 else 0], (i * i) % 11 / 2, i, int(i % 5 < 2 and i % 3 != 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, number double, whole long, label int")
    groups = defaultdict(list)
    for g, number, whole, label in rows:
        groups[g].append((number, whole, label))
    values = df.select("g", "label", F.lit(None).cast("decimal(20,0)").alias("whole"), "number")
    got = {r["g"]: r for r in roc_areas(values, ["g"]).collect()}
    medians = {r["g"]: r for r in group_medians(df, ["g"], ["number", "whole"]).collect()}
    for g, members in groups.items():
        want = area([(number, label) for number, _, label in members])
        assert got[g]["auc"] == (None if want is None else pytest.approx(want, rel=1e-12))
        assert (got[g]["n"], got[g]["n_label"]) == (len(members), sum(m[2] for m in members))
        for i, name in enumerate(("number", "whole")):
            assert medians[g][name] == sorted(m[i] for m in members)[(len(members) - 1) // 2]


def test_figures_per_month(spark):
    rows = [("m1", 0.9, 1.0, 1), ("m1", 0.4, 0.0, 0), ("m1", 0.6, 1.0, 0), ("m1", None, None, 1), ("m2", None, None, 0), ("m3", 0.2, 0.0, 1)]
    scored = spark.createDataFrame(rows, "month string, probability double, prediction double, label int")
    got = {r["month"]: tuple(r)[1:] for r in monthly_figures(scored).collect()}
    assert got["m1"] == (4, 3, 1, pytest.approx(1.9 / 3), pytest.approx(2 / 3), 1.0)
    assert got["m2"] == (1, 0, 0, None, None, None) and got["m3"] == (1, 1, 1, 0.2, 0.0, None)


def test_leaking_features(spark):
    rows = [(i, NAN if i == 3 else -float(i), "ab"[i % 2], None, 2**62 + i, int(i > 5)) for i in range(10)]
    df = spark.createDataFrame(rows, "up long, down double, kind string, none string, great long, label int")
    got = {r["feature"]: tuple(r)[1:] for r in label_leakage(df, ["up", "down", "great"], ["kind", "none"], {"gap": ("up", "great")}).collect()}
    assert got["up"] == got["great"] == (10, 4, 1.0, True) and got["down"] == (9, 4, 0.0, True)
    assert got["gap"] == (10, 4, 0.5, False) and got["none"] == (0, 0, None, False) and got["kind"][:2] == (10, 4)
    assert {tuple(r)[1:] for r in label_leakage(df.limit(0), ["up"], ["kind"]).collect()} == {(0, 0, None, False)}


def test_leakage_counts_rows_before_they_meet_their_rate(spark, monkeypatch):
    from flowlens.operators import distributions

    plans = []
    stored = distributions.checkpointed
    monkeypatch.setattr(
        distributions, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df)
    )
    # Kinds a and b have the same rate, so their rows count as ties.
    rows = [("a", 1), ("a", 0), ("b", 1), ("b", 0), ("c", 1), (None, 0)]
    found = label_leakage(spark.createDataFrame([(1, *r) for r in rows], "x long, kind string, label int"), ["x"], ["kind"])
    got = {r["feature"]: tuple(r)[1:] for r in found.collect()}
    assert got == {"x": (6, 3, 0.5, False), "kind": (5, 3, pytest.approx(4 / 6), False)}
    assert len(plans) == 1 and "Join" not in plans[0]


def test_missing_indicators_come_from_the_same_country_and_year(spark, tmp_path):
    rows = [
        (1, "AAA", "BBB", 2000, None, 10, None, 1.0, None, None, None, 0, 9),
        (2, "BBB", "AAA", 2000, None, 4, 30, None, 3.0, None, None, 7, None),
        (3, "AAA", None, 2000, None, None, None, None, None, None, None, None, None),
        (4, "AAA", "AAA", 2001, None, None, None, None, None, None, None, None, None),
        (5, "AAA", "BBB", None, None, None, 1, None, None, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    filled, columns = impute_records_job(records, str(tmp_path))
    got = {r["id"]: tuple(r) for r in filled.collect()}
    assert got[1] == (*rows[0][:6], 4, *rows[0][7:], 1)
    assert got[3] == (3, "AAA", None, 2000, None, 10, None, 1.0, None, None, None, 0, None, 3)
    assert got[2][-2:] == (0, 1) and got[4] == (*rows[3], 0) and got[5] == (*rows[4], 0)
    counts = {r["column_name"]: tuple(r)[1:] for r in columns.collect()}
    assert counts["gdp_origin"] == (3, 1, 2) and counts["education_origin"] == (5, 0, 5)
    panel = {(r["country_code"], r["year"]): tuple(r)[2:] for r in country_year_panel(records).collect()}
    assert panel["AAA", 2000] == (2, 1, -1, 10, 1.0, None, 0, None)
    assert panel["AAA", 2001] == (1, 1, 0, None, None, None, None, None)
    assert panel["BBB", 2000] == (1, 1, 0, 4, None, None, 7, 0.0) and len(panel) == 3


def test_late_years_are_carried_forward(spark, tmp_path):
    lags = [(2000, 0, 10), (2000, 1, 10), (2001, 0, 20), (2001, 1, 10), (2002, 0, 30)]
    got = {r["year"]: tuple(r)[1:] for r in estimate_years(spark.createDataFrame(lags, "year long, lag int, n long")).collect()}
    # Both older years together grew from 30 to 50 records in their second year.
    assert got == {2000: (20, 20.0, 100.0), 2001: (30, 30.0, 100.0), 2002: (30, pytest.approx(50.0), pytest.approx(60.0))}
    rows = [delivery(i, (2005, 1, 1), year=y) for i, y in enumerate((2005, 2006, 1995, 1996, None, -(2**63), 2**63 - 1))]
    again = [delivery(0, (2009, 1, 1), year=2005, file="b")]
    raw = spark.createDataFrame(rows + again, RAW_SCHEMA)
    assert {(r["year"], r["n"]) for r in nowcast_job(raw, str(tmp_path)).collect()} == {(2005, 1), (1996, 1)}
    assert nowcast_job(raw.limit(0), str(tmp_path)).isEmpty()
