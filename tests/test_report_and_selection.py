"""The complete CSV run, model selection, and stream tables with one row per key."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from flowlens.operators.flows import late_arrivals
from flowlens.schema import RECORD_SCHEMA
from flowlens.streaming import queries as SQ
from flowlens.streaming import sinks
from flowlens.streaming.sources import stream_folder


def scratch() -> str:
    return tempfile.mkdtemp(prefix="flowlens-test-")


def test_keyed_table_has_one_row_per_key_after_a_replay(spark):
    table = f"{scratch()}/table"
    write = sinks.keyed_writer(table, ["k"])
    batches = [[(1, 1), (None, 1)], [(1, 2), (2, 2)], [], [(2, 4), (None, 4)]]
    for i, rows in enumerate(batches):
        for _ in range(2):  # the second time as after a failure
            write(spark.createDataFrame(rows, "k long, v long"), i)
    assert sorted(map(tuple, sinks.read_keyed(spark, table).collect()), key=str) == [(1, 2), (2, 4), (None, 4)]


def test_quality_counts_agree_after_every_batch(spark):
    folder, out = scratch(), scratch()
    schema = "id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields[1:])
    row = {f.name: 1.0 if f.dataType.typeName() == "double" else "x" if f.dataType.typeName() == "string" else 1 for f in RECORD_SCHEMA}
    gap = row | {"reason": None}
    seen = []
    for i, batch in enumerate([[row, row], [gap], [row, gap, row | {"id": 2}]]):
        spark.createDataFrame([tuple(r.values()) for r in batch], schema).coalesce(1).write.parquet(f"{folder}/{i}")
        sinks.run_to_end(SQ.start_quality_counts(stream_folder(spark, f"{folder}/*", RECORD_SCHEMA), out))
        seen += batch
        want = (len(seen), sum(r["reason"] is None for r in seen), len(seen) - len({str(r) for r in seen}))
        assert [tuple(r) for r in SQ.result_keyed(spark, out).collect()] == [want]


def test_late_arrivals_accept_any_year(spark):
    loaded = datetime.datetime(2021, 1, 1)
    years = [1, 1900, 2004, 2019, 2020, 2**62, -(2**63)]
    rows = spark.createDataFrame([(y, loaded) for y in years], "year long, ingested_at timestamp")
    found = {r["year"]: (r["n_late"], r["max_lag_days"]) for r in late_arrivals(rows).collect()}
    for year in years[:5]:
        lag = (loaded - datetime.datetime(year + 1, 1, 1)).days
        assert found[year] == (int(year <= 2019), lag)
    assert found[2**62] == (0, None) and found[-(2**63)] == (1, None)
