"""Profiling operators: shape, column profile, sizes, moments, describe,
frequencies, correlations, box statistics, histograms and scatter grids.

Per-column statistics are computed in one wide aggregation (one scan, one
partial/final aggregate) and reshaped into one row per column with
``inline``; nothing is computed per column in a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import is_missing, nan_to_null, numeric_columns, qcol, type_name
from flowlens.operators.quantiles import approx_quantiles, exact_quantiles
from flowlens.operators.ranking import ordered_index


def _long_table(wide: DataFrame, entries: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*entries)))


def table_shape(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Row count, column count and whether the table is under ``min_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        (F.col("n_rows") < F.lit(min_rows)).alias("too_small"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows: any ``n`` rows, or the first in ``order_by``
    (a per-partition top-n followed by a merge of at most ``n`` rows each)."""
    if order_by:
        return df.orderBy(*[qcol(c) for c in order_by]).limit(n)
    return df.limit(n)


def column_profile(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Position, name, type, declared nullability and non-missing count of
    every column. ``schema`` supplies the declared nullability."""
    schema = schema or df.schema
    wide = df.agg(*[F.count_if(~is_missing(df, f.name)).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)])
    entries = []
    for i, f in enumerate(df.schema.fields):
        nullable = schema[f.name].nullable if f.name in schema.names else f.nullable
        entries.append(
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                F.lit(bool(nullable)).alias("nullable"),
                F.col(f"_c{i}").alias("non_missing"),
            )
        )
    return _long_table(wide, entries)


_WIDTHS = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.BooleanType: 1,
    T.DateType: 4,
    T.TimestampType: 8,
}


def _width(dtype: T.DataType) -> int:
    for cls, w in _WIDTHS.items():
        if isinstance(dtype, cls):
            return w
    raise TypeError(f"no fixed width for {dtype.simpleString()}")


def column_sizes(df: DataFrame) -> DataFrame:
    """Logical bytes per column: UTF-8 bytes of strings, width times the
    non-null count for fixed-width types (NaN counts)."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = qcol(f.name)
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("long").alias(f"_s{i}"))
        else:
            aggs.append((F.count(c) * F.lit(_width(f.dataType))).cast("long").alias(f"_s{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_s{i}").alias("bytes"))
        for i, f in enumerate(df.schema.fields)
    ]
    return _long_table(wide, entries)


def _column_keys(spark, cols: Sequence[str]) -> DataFrame:
    """One row ``(k, column_name)`` per column: a fixed-size broadcast side
    that keeps every column in the output even when it has no values."""
    return F.broadcast(spark.createDataFrame(list(enumerate(cols)), "k int, column_name string"))


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(k, v)`` per row and column, NaN as NULL.

    Statistics are grouped by ``k`` over this long table instead of being
    computed in one very wide aggregate: a handful of aggregation buffers
    per key stays within whole-stage code generation, and the partial
    aggregate still leaves only one row per column per task."""
    pairs = F.array(
        *[F.struct(F.lit(i).alias("k"), nan_to_null(df, c).cast("double").alias("v")) for i, c in enumerate(cols)]
    )
    return df.select(F.inline(pairs))


def column_moments(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column over non-missing values: n, mean, sample stddev,
    min, max, sample variance, bias-corrected skewness and excess kurtosis.

    Moments that need more values than there are are NULL (variance n < 2,
    skewness n < 3, kurtosis n < 4); a constant column has them all 0.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    stats = _long(df, cols).groupBy("k").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("_mean"),
        F.var_samp("v").alias("_var"),
        F.skewness("v").alias("_g1"),
        F.kurtosis("v").alias("_g2"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    joined = _column_keys(df.sparkSession, cols).join(stats, "k", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    constant = F.col("min") == F.col("max")
    # Spark's skewness and kurtosis are the population forms g1, g2;
    # the sample forms correct them for bias.
    skew = F.when(n < 3, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    )
    kurt = F.when(n < 4, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return joined.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(n > 0, F.col("_mean")).alias("mean"),
        F.when(n >= 2, F.sqrt(F.col("_var"))).cast("double").alias("stddev"),
        F.col("min"),
        F.col("max"),
        F.when(n >= 2, F.when(constant, F.lit(0.0)).otherwise(F.col("_var"))).cast("double").alias("variance"),
        skew.cast("double").alias("skewness"),
        kurt.cast("double").alias("kurtosis"),
    ).orderBy("k")


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of numeric columns; count,
    least and greatest value (code-point order) of string columns."""
    cols = list(cols) if cols is not None else df.columns
    numeric = [c for c in cols if isinstance(df.schema[c].dataType, T.NumericType)]
    text = [c for c in cols if c not in numeric]
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    moments = column_moments(df, numeric).select(
        "column_name",
        "n",
        "mean",
        "stddev",
        F.col("min").alias("min_num"),
        F.col("max").alias("max_num"),
        null_s.alias("min_text"),
        null_s.alias("max_text"),
    )
    aggs, entries = [], []
    for i, c in enumerate(text):
        v = qcol(c).cast("string")
        aggs += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("n"),
                null_d.alias("mean"),
                null_d.alias("stddev"),
                null_d.alias("min_num"),
                null_d.alias("max_num"),
                F.col(f"_min{i}").alias("min_text"),
                F.col(f"_max{i}").alias("max_text"),
            )
        )
    if not entries:
        return moments
    strings = _long_table(df.agg(*aggs), entries)
    return moments.unionByName(strings)


def value_counts(df: DataFrame, col: str, name: str = "n", rank: str | None = "rank") -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first; ``rank``
    orders by count descending, then value ascending (code-point order)."""
    counts = df.where(qcol(col).isNotNull()).groupBy(qcol(col)).agg(F.count(F.lit(1)).alias(name))
    if rank is None:
        return counts
    ranked = ordered_index(counts, [F.col(name).desc(), qcol(col).asc()], rank)
    return ranked.withColumn(rank, F.col(rank).cast("int"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, diagonal included, on
    pairwise-complete rows. NULL with fewer than two such rows or when either
    column is constant on them.

    Each row is unpivoted into one ``(pair, x, y)`` entry per unordered pair
    and the centred sums are aggregated per pair; the mirror half is filled
    from the same numbers, so the matrix is exactly symmetric."""
    cols = list(cols)
    vals = {c: nan_to_null(df, c).cast("double") for c in cols}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(
        *[F.struct(F.lit(p).alias("p"), vals[cols[i]].alias("x"), vals[cols[j]].alias("y")) for p, (i, j) in enumerate(pairs)]
    )
    sums = df.select(F.inline(entries)).groupBy("p").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    ordered = [(p, i, j) for p, (i, j) in enumerate(pairs)] + [(p, j, i) for p, (i, j) in enumerate(pairs) if i != j]
    # Fixed size: one row per ordered pair of the given columns.
    keys = F.broadcast(
        df.sparkSession.createDataFrame(
            [(p, cols[a], cols[b], a == b) for p, a, b in ordered], "p int, col_a string, col_b string, diag boolean"
        )
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    return keys.join(sums, "p", "left").select(
        "col_a", "col_b", F.when(ok, F.when(F.col("diag"), F.lit(1.0)).otherwise(r)).cast("double").alias("corr")
    )


def box_stats(df: DataFrame, col: str, k: float = 1.5, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Quartiles, median, whiskers and the count beyond the fences.

    Whiskers are the furthest values inside ``[Q1 - k*IQR, Q3 + k*IQR]``,
    never inside the box. ``exact=False`` takes the quartiles from the
    bounded sketch.
    """
    probs = (0.25, 0.5, 0.75)
    if exact:
        n, (q1, med, q3) = exact_quantiles(df, [col], probs)[col]
    else:
        n, (q1, med, q3) = approx_quantiles(df, [col], probs, accuracy)[col]
    d = F.lit(None).cast("double")
    if q1 is None:
        return df.sparkSession.range(1).select(
            d.alias("q1"), d.alias("median"), d.alias("q3"), d.alias("iqr"),
            d.alias("lower_whisker"), d.alias("upper_whisker"), F.lit(0).cast("long").alias("n_beyond"),
        )
    iqr = q3 - q1
    lo, hi = q1 - k * iqr, q3 + k * iqr
    v = nan_to_null(df, col).cast("double")
    flo, fhi = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    return df.agg(
        F.min(F.when(v >= flo, v)).alias("_lw"),
        F.max(F.when(v <= fhi, v)).alias("_uw"),
        F.count_if((v < flo) | (v > fhi)).alias("n_beyond"),
    ).select(
        F.lit(q1).cast("double").alias("q1"),
        F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.lit(iqr).cast("double").alias("iqr"),
        F.least(F.col("_lw"), F.lit(q1).cast("double")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.lit(q3).cast("double")).alias("upper_whisker"),
        F.col("n_beyond").cast("long").alias("n_beyond"),
    )


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of ``v``: bin b holds ``lo+(b-1)w <= v < lo+b*w`` with
    ``w = (hi-lo)/bins``; the maximum goes in the last bin and a constant
    range puts everything in bin 1. The first guess from a division is
    corrected against the stated edges so rounding cannot move a value."""
    if lo == hi:
        return F.lit(1)
    w = (hi - lo) / bins
    flo, fw = F.lit(lo).cast("double"), F.lit(w).cast("double")
    guess = F.least(F.greatest(F.floor((v - flo) / fw).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower_edge = flo + (guess - 1).cast("double") * fw
    upper_edge = flo + guess.cast("double") * fw
    fixed = (
        F.when((guess > 1) & (v < lower_edge), guess - 1)
        .when((guess < bins) & (v >= upper_edge), guess + 1)
        .otherwise(guess)
    )
    return fixed.cast("int")


def _range(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(df, c).cast("double")
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"_lo{i}"], row[f"_hi{i}"]) for i, c in enumerate(cols)}


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over the non-missing values; one row per
    non-empty bin with its edges and count."""
    (lo, hi), = _range(df, [col]).values()
    v = nan_to_null(df, col).cast("double")
    schema = "bin int, lower double, upper double, n bigint"
    if lo is None:
        return df.sparkSession.createDataFrame([], schema)
    w = (hi - lo) / bins
    counted = (
        df.where(v.isNotNull())
        .groupBy(equal_width_bin(v, lo, hi, bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flo, fw = F.lit(lo).cast("double"), F.lit(w).cast("double")
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        (flo + (F.col("bin") - 1).cast("double") * fw).alias("lower"),
        (flo + F.col("bin").cast("double") * fw).alias("upper"),
        "n",
    )


def scatter_grid(df: DataFrame, x: str, y: str, by: str | None = None, bins: int = 20) -> DataFrame:
    """Counts and centroids of ``(x, y)`` on a ``bins`` x ``bins`` grid of
    equal-width cells, per value of ``by`` (NULL its own group)."""
    vx, vy = nan_to_null(df, x).cast("double"), nan_to_null(df, y).cast("double")
    both = df.where(vx.isNotNull() & vy.isNotNull())
    rng = _range(both, [x, y])
    (xlo, xhi), (ylo, yhi) = rng[x], rng[y]
    keys = [qcol(by)] if by else []
    if xlo is None:
        schema = (f"`{by}` string, " if by else "") + "x_bin int, y_bin int, n bigint, mean_x double, mean_y double"
        return df.sparkSession.createDataFrame([], schema)
    return both.groupBy(
        *keys,
        equal_width_bin(vx, xlo, xhi, bins).alias("x_bin"),
        equal_width_bin(vy, ylo, yhi, bins).alias("y_bin"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(vx).alias("mean_x"),
        F.avg(vy).alias("mean_y"),
    )
