"""Jobs: overwrite semantics and failures. Streams: restart and equality
with the batch queries."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.operators.quality import distinct_records
from flowlens.plans import current_records as CR
from flowlens.plans.scoring_job import score_requests_job
from flowlens.plans.standardize_job import standardized_records_job
from flowlens.plans.training_job import training_job
from flowlens.schema import RAW_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from flowlens.sources.tables import record_view
from flowlens.streaming import queries as SQ
from flowlens.streaming.sinks import run_to_end
from flowlens.streaming.sources import stream_folder
from tests.conftest import data_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="flowlens-test-")


def raw(spark, scale="sf0.001"):
    return spark.read.parquet(f"{data_dir(scale)}/migration_records.parquet")


def multiset(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


def test_training_fails_under_two_rows(spark):
    clean = distinct_records(record_view(raw(spark))).limit(1)
    with pytest.raises(ValueError):
        training_job(clean, scratch())


def test_scoring_fails_without_model(spark):
    requests = spark.read.parquet(f"{data_dir('sf0.001')}/scoring_requests.parquet")
    with pytest.raises(Exception):
        score_requests_job(requests, f"{scratch()}/no-model", f"{scratch()}/scores")


def test_current_records_merge_equals_one_run(spark):
    rows = raw(spark)
    cut = rows.agg(F.expr("percentile_approx(ingested_at, 0.5)")).collect()[0][0]
    first = CR.current_records(rows.where(F.col("ingested_at") <= F.lit(cut)))
    merged = CR.merge_deliveries(first, rows.where(F.col("ingested_at") > F.lit(cut)), f"{scratch()}/current")
    assert multiset(merged) == multiset(CR.current_records(rows))


@pytest.fixture(scope="module")
def deliveries(spark):
    """The raw table cut into eight files in load order, in a fresh folder."""
    rows = raw(spark).withColumn("_part", F.ntile(8).over(Window.orderBy("ingested_at", "source_file", "id")))
    src = scratch()
    parts = []
    for p in range(1, 9):
        path = f"{src}/part-{p}"
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _stage(spark, parts, folder, start, upto):
    """Deliver parts ``start..upto-1`` as new files (each delivered once)."""
    for i in range(start, upto):
        spark.read.parquet(parts[i]).coalesce(1).write.parquet(f"{folder}/d{i}")


def _run_twice(spark, deliveries, start):
    """Run a stream over the first half of the deliveries, stop, then run
    it again after the rest arrived; return the output folder."""
    folder, out = scratch(), scratch()
    for begin, upto in ((0, 4), (4, 8)):
        _stage(spark, deliveries, folder, begin, upto)
        for q in start(stream_folder(spark, f"{folder}/*", RAW_SCHEMA, 1), out):
            run_to_end(q)
    return out


def _as_list(x):
    return x if isinstance(x, tuple) else (x,)


def test_stream_corridor_counts_restart(spark, deliveries):
    out = _run_twice(spark, deliveries, lambda s, o: _as_list(SQ.start_corridor_counts(s, o)))
    want = raw(spark).where("origin IS NOT NULL AND destination IS NOT NULL").groupBy("origin", "destination").count()
    assert multiset(SQ.result_keyed(spark, out)) == multiset(want.withColumnRenamed("count", "n"))


def test_stream_distinct_and_quality_counts_restart(spark, deliveries):
    out = _run_twice(spark, deliveries, lambda s, o: _as_list(SQ.start_distinct_records(s, o)))
    records = record_view(raw(spark))
    assert multiset(SQ.result_files(spark, out)) == multiset(distinct_records(records))
    out = _run_twice(spark, deliveries, lambda s, o: _as_list(SQ.start_quality_counts(s, o)))
    n_rows, n_null, n_repeat = SQ.result_keyed(spark, out).collect()[0]
    assert n_rows == records.count()
    assert n_repeat == records.count() - distinct_records(records).count()
    assert n_null == records.where(" OR ".join(f"{c} IS NULL" for c in RECORD_COLUMNS) + " OR isnan(unemployment_origin) OR isnan(unemployment_destination) OR isnan(education_origin) OR isnan(education_destination)").count()


def test_stream_current_and_year_counts_restart(spark, deliveries):
    out = _run_twice(spark, deliveries, lambda s, o: _as_list(SQ.start_current_records(s, o)))
    assert multiset(SQ.result_keyed(spark, out)) == multiset(CR.current_records(raw(spark)))
    out = _run_twice(spark, deliveries, lambda s, o: _as_list(SQ.start_corridor_year_counts(s, o)))
    clean = distinct_records(record_view(raw(spark))).where("origin IS NOT NULL AND destination IS NOT NULL AND year IS NOT NULL")
    want = clean.groupBy("origin", "destination", "year").agg(F.count(F.lit(1)).alias("n"))
    assert multiset(SQ.result_keyed(spark, out)) == multiset(want)


def test_rerun_jobs_replace_their_outputs(spark):
    from flowlens.queries import jobs, modelling
    from tests.conftest import data_dir

    data = data_dir("sf0.001")
    first = modelling.store_labelled_records(spark, data)
    n, files = first.count(), first.inputFiles()
    second = modelling.store_labelled_records(spark, data)
    assert second.count() == n and len(second.inputFiles()) == len(files)
    assert {f.rpartition("/")[0] for f in files} == {f.rpartition("/")[0] for f in second.inputFiles()}
    scored = jobs.score_requests_job(spark, data).where("probability is not null")
    assert scored.where("probability <= 0 or probability >= 1").isEmpty() and not scored.isEmpty()


def test_late_arrivals_stream_equals_the_batch_query(spark):
    from flowlens.queries import flows, streams
    from tests.conftest import data_dir

    data = data_dir("sf0.001")
    want = flows.late_arrivals_by_year(spark, data).select("year", "n_rows", "n_late")
    got = streams.stream_late_arrivals(spark, data).select("year", "n_rows", "n_late")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_history_ends_with_the_current_records(spark):
    from flowlens.queries import jobs
    from tests.conftest import data_dir

    data = data_dir("sf0.001")
    history = jobs.record_history(spark, data)
    open_ended = history.where("valid_to is null").drop("version", "valid_from", "valid_to")
    current = jobs.current_records(spark, data).select(open_ended.columns)
    assert sorted(map(str, open_ended.collect())) == sorted(map(str, current.collect()))


def test_one_hot_plan_does_not_grow_with_categories(spark):
    from flowlens.operators import model as ML

    def plan(n: int) -> tuple[int, list]:
        df = spark.range(n).selectExpr("concat('r', id) as reason")
        hot = ML.one_hot_array(ML.category_indexer("reason", "_i").fit(df), df)
        return len(hot._jdf.queryExecution().optimizedPlan().toString()), hot.limit(3).collect()

    small, _ = plan(5)
    large, rows = plan(5000)
    assert large < small + 100 and all(len(r["one_hot"]) == 5000 and sum(r["one_hot"]) == 1 for r in rows)


def test_standardized_records_ignore_spelling(spark):
    # Country names and codes are made up for this test.
    profiles = spark.createDataFrame(
        [("ARD", "Ardén", "North", ["Arden"]), ("BEL", "Belmar", "South", None)],
        "country_code string, country_name string, region string, aliases array<string>",
    )
    rest = (1, 2, float("nan"), 1.0, 2.0, None, 5, 6)
    rows = [
        (1, "Ardén", "belmar ", 2001, "Work", *rest),
        (1, "Arde\u0301n", "BEL", 2001, "work ", *rest),
        (1, "ARDEN", "Belmar", 2001, "WORK", *rest),
        (2, "Nowhere", "Nowhere", None, None, *rest),
    ]
    out = scratch()
    for _ in range(2):
        records, unknown = standardized_records_job(spark.createDataFrame(rows, RECORD_SCHEMA), profiles, out)
    rest = (1, 2, None, 1.0, 2.0, None, 5, 6)
    expected = {(1, "ARD", "BEL", 2001, "work", *rest), (2, None, None, None, None, *rest)}
    assert records.count() == 2 and {tuple(r) for r in records.collect()} == expected
    assert [tuple(r) for r in unknown.collect()] == [("Nowhere", 2)]
