"""Every query whose result is stated in SQL must return the SQL's rows."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.conftest import assert_same_rows

MODULES = [
    "flowlens.queries.quality",
    "flowlens.queries.flows",
    "flowlens.queries.profiling",
    "flowlens.queries.countries",
    "flowlens.queries.modelling",
    "flowlens.queries.ingest",
    "flowlens.queries.jobs",
]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            sql = getattr(mod, fname.upper() + "_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=fname))
    return out


@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_its_sql(spark, duck, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck.sql(sql))


@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_its_sql_on_odd_rows(spark, duck_odd, odd_dir, query, sql):
    """The same comparison on a copy of the tables with extra nulls,
    repeated rows and repeated keys."""
    assert_same_rows(query(spark, odd_dir), duck_odd.sql(sql))
