"""Exact and approximate quantiles of many numeric columns at once.

Exact quantiles use distributed selection, so no task ever holds a whole
column. All columns are unpivoted into one long ``(k, v)`` table. For every
wanted rank the search keeps a value band ``[lo, hi]`` known to contain it and
the number of values below the band. Each round sketches the quantiles of
every open band, takes the two around the rank, and counts what lies below,
at and between them. Bands thus narrow by rank, whatever the values are.
Once a band holds at most ``max_band`` values it is sorted inside a single
bounded group and the ranked values are picked on the executors. Only
sketches of ``bins`` values, counts and the picked values reach the driver.

Approximate quantiles use Spark's ``percentile_approx`` sketch, which is
mergeable and bounded in memory; its results are actual column values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import nan_to_null

DEFAULT_BINS = 256
DEFAULT_MAX_BAND = 1 << 18


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row ``(k, v)`` per non-missing value; ``k`` indexes ``cols``."""
    pairs = [
        F.struct(F.lit(i).alias("k"), nan_to_null(df, c).cast("double").alias("v"))
        for i, c in enumerate(cols)
    ]
    return (
        df.select(F.explode(F.array(*pairs)).alias("kv"))
        .select("kv.k", "kv.v")
        .where(F.col("v").isNotNull())
    )


@dataclass
class _Band:
    k: int
    lo: float
    hi: float
    below: int
    size: int
    ranks: list[int] = field(default_factory=list)
    #: The wider band that ``lo`` and ``hi`` were chosen from.
    outer: tuple[float, float] | None = None


def _band_table(spark, bands: list[_Band]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("band", T.IntegerType(), False),
            T.StructField("k", T.IntegerType(), False),
            T.StructField("lo", T.DoubleType(), False),
            T.StructField("hi", T.DoubleType(), False),
            T.StructField("pos", T.ArrayType(T.IntegerType(), False), False),
        ]
    )
    rows = [
        (i, b.k, b.lo, b.hi, [r - b.below + 1 for r in b.ranks])
        for i, b in enumerate(bands)
    ]
    # At most (columns x ranks) rows: a bounded broadcast side.
    return F.broadcast(spark.createDataFrame(rows, schema))


def _in_bands(values: DataFrame, bands: DataFrame) -> DataFrame:
    return values.join(bands, "k").where(
        (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    )


def _count_narrow(values: DataFrame, narrow: list[_Band]) -> DataFrame:
    """Per band the values it holds, those at its two ends, the range between
    the ends, and the number of values of its outer band below it."""
    rows = [(i, b.k, *b.outer, b.lo, b.hi) for i, b in enumerate(narrow)]
    schema = "band int, k int, lo double, hi double, first double, last double"
    inside = _in_bands(values, F.broadcast(values.sparkSession.createDataFrame(rows, schema)))
    between = F.when((F.col("v") > F.col("first")) & (F.col("v") < F.col("last")), F.col("v"))
    return inside.groupBy("band").agg(
        F.count_if(F.col("v") < F.col("first")).alias("n_below"),
        F.count_if((F.col("v") >= F.col("first")) & (F.col("v") <= F.col("last"))).alias("n"),
        F.count_if(F.col("v") == F.col("first")).alias("n_first"),
        F.count_if(F.col("v") == F.col("last")).alias("n_last"),
        F.min(between).alias("least"),
        F.max(between).alias("most"),
    )


def exact_ranked_values(
    values: DataFrame,
    wanted: dict[int, list[int]],
    stats: dict[int, tuple[int, float, float]],
    bins: int = DEFAULT_BINS,
    max_band: int = DEFAULT_MAX_BAND,
) -> dict[tuple[int, int], float]:
    """Values at 0-based ``ranks`` of each column ``k`` of a long table."""
    spark = values.sparkSession
    found: dict[tuple[int, int], float] = {}
    open_bands: list[_Band] = []
    for k, ranks in wanted.items():
        n, lo, hi = stats[k]
        if lo == hi:
            for r in ranks:
                found[(k, r)] = lo
        else:
            open_bands.append(_Band(k, lo, hi, 0, n, sorted(set(ranks))))

    while big := [b for b in open_bands if b.size > max_band]:
        open_bands = [b for b in open_bands if b.size <= max_band]
        sketches = dict(
            _in_bands(values, _band_table(spark, big))
            .groupBy("band")
            .agg(F.percentile_approx("v", [i / bins for i in range(bins + 1)], 10 * bins))
            .collect()
        )
        # Around each rank, values whose ranks are surely lower and higher.
        narrow = []
        for i, band in enumerate(big):
            for r in band.ranks:
                at = (r - band.below) / band.size * bins
                lo, hi = sketches[i][max(0, math.floor(at) - 1)], sketches[i][min(bins, math.ceil(at) + 1)]
                narrow.append(_Band(band.k, lo, hi, band.below, band.size, [r], (band.lo, band.hi)))
        for row in _count_narrow(values, narrow).collect():
            band = narrow[row["band"]]
            r, below = band.ranks[0], band.below + row["n_below"]
            inner = row["n"] - row["n_first"] - row["n_last"]
            if band.lo == band.hi or r < below + row["n_first"]:
                found[(band.k, r)] = band.lo
            elif r >= below + row["n_first"] + inner:
                found[(band.k, r)] = band.hi
            elif row["least"] == row["most"]:
                found[(band.k, r)] = row["least"]
            else:
                open_bands.append(_Band(band.k, row["least"], row["most"], below + row["n_first"], inner, [r]))

    if open_bands:
        table = _band_table(spark, open_bands)
        picked = (
            _in_bands(values, table)
            .groupBy("band", "pos")
            .agg(F.sort_array(F.collect_list("v")).alias("vs"))
            .select("band", F.transform("pos", lambda p: F.element_at("vs", p)).alias("picked"))
        )
        for row in picked.collect():
            band = open_bands[row["band"]]
            for r, v in zip(band.ranks, row["picked"]):
                found[(band.k, r)] = v
    return found


def column_stats(values: DataFrame) -> dict[int, tuple[int, float, float]]:
    rows = values.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    return {r["k"]: (r["n"], r["lo"], r["hi"]) for r in rows.collect()}


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    bins: int = DEFAULT_BINS,
    max_band: int = DEFAULT_MAX_BAND,
) -> dict[str, tuple[int, list[float | None]]]:
    """Linearly interpolated quantiles at position ``(n-1)p`` of the sorted
    non-missing values of each column, as pandas and SQL ``quantile_cont``.

    Returns ``{column: (n, [quantile per prob])}``; quantiles are None when a
    column has no value.
    """
    cols = list(cols)
    values = long_values(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = column_stats(values)
        wanted: dict[int, list[int]] = {}
        for k, (n, _, _) in stats.items():
            ranks = []
            for p in probs:
                h = (n - 1) * p
                lo = math.floor(h)
                ranks += [lo, min(lo + 1, n - 1)]
            wanted[k] = ranks
        found = exact_ranked_values(values, wanted, stats, bins, max_band)
    finally:
        values.unpersist()
    out: dict[str, tuple[int, list[float | None]]] = {}
    for k, name in enumerate(cols):
        if k not in stats:
            out[name] = (0, [None] * len(probs))
            continue
        n = stats[k][0]
        qs = []
        for p in probs:
            h = (n - 1) * p
            lo = math.floor(h)
            a, b = found[(k, lo)], found[(k, min(lo + 1, n - 1))]
            qs.append(a if a == b else a + (h - lo) * (b - a))
        out[name] = (n, qs)
    return out


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    accuracy: int = 10000,
) -> dict[str, tuple[int, list[float | None]]]:
    """Quantiles from a bounded-memory sketch with rank error about
    ``n / accuracy``; every result is an actual value of the column."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(df, c).cast("double")
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(
            F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")
        )
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        qs = row[f"q{i}"]
        out[c] = (n, list(qs) if qs is not None and n > 0 else [None] * len(probs))
    return out
