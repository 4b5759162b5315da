"""Sketched figures lie near the exact ones; streams end with the rows of the batch queries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from flowlens.queries import approx, jobs, profiling, quality, streams

NEAR = 0.02


def test_sketched_fences_and_outliers(spark, sf001):
    exact = {r["column_name"]: r for r in quality.iqr_fences(spark, sf001).collect()}
    found = {r["column_name"]: r for r in approx.approx_iqr_fences(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for name, row in found.items():
        assert (row["q1"], row["q3"]) == pytest.approx((exact[name]["q1"], exact[name]["q3"]), rel=NEAR)
    outliers = quality.iqr_outlier_records(spark, sf001).count()
    assert approx.approx_outlier_records(spark, sf001).count() == pytest.approx(outliers, rel=NEAR)


def test_sketched_counts(spark, duck, sf001):
    n, distinct = duck.sql(f"SELECT count(*), (SELECT count(*) FROM ({jobs.QUALITY_JOB_SQL})) FROM migration_records").fetchall()[0]
    row = approx.approx_distinct_records(spark, sf001).first()
    assert row["n_raw"] == n and row["n_distinct_estimate"] == pytest.approx(distinct, rel=NEAR)
    pairs, origins = duck.sql(
        "SELECT count(DISTINCT (origin, destination)) FILTER (origin IS NOT NULL AND destination IS NOT NULL), "
        "count(DISTINCT origin) FROM migration_records"
    ).fetchall()[0]
    row = approx.approx_distinct_corridors(spark, sf001).first()
    assert (row["corridors_estimate"], row["origins_estimate"]) == pytest.approx((pairs, origins), rel=2 * NEAR)


def test_sketched_heavy_corridors(spark, duck, sf001):
    counts = duck.sql("SELECT origin, destination, count(*) FROM migration_records GROUP BY ALL").fetchall()
    exact = {(o, d): n for o, d, n in counts if o is not None and d is not None}
    least = sorted(exact.values())[-10]
    found = approx.approx_top_corridors(spark, sf001).collect()
    assert len(found) == 10
    assert all(exact[r["origin"], r["destination"]] >= (1 - NEAR) * least for r in found)


def test_sketched_medians_and_box(spark, duck, sf001):
    values = duck.sql(
        f"SELECT origin, destination, list(gdp_destination ORDER BY gdp_destination) FROM ({jobs.QUALITY_JOB_SQL}) "
        "WHERE origin IS NOT NULL AND destination IS NOT NULL AND gdp_destination IS NOT NULL GROUP BY ALL"
    ).fetchall()
    found = {(r["origin"], r["destination"]): r["median_gdp"] for r in approx.approx_corridor_median_gdp(spark, sf001).collect()}
    assert len(found) == len(values)
    for o, d, ordered in values:
        # A median between the places that a rank error of one in a thousand allows.
        low, high = bisect_left(ordered, found[o, d]), bisect_right(ordered, found[o, d])
        assert high > low and low - 1 <= len(ordered) * 0.501 and high + 1 >= len(ordered) * 0.499
    box, want = approx.approx_gdp_destination_box(spark, sf001).first(), profiling.gdp_destination_box(spark, sf001).first()
    assert [box[c] for c in ("q1", "median", "q3")] == pytest.approx([want[c] for c in ("q1", "median", "q3")], rel=NEAR)


def test_first_rows_are_clean_records(spark, sf001):
    shown = profiling.preview_rows(spark, sf001)
    assert shown.count() == 5 and shown.exceptAll(jobs.quality_job(spark, sf001)).isEmpty()
