"""Flow analysis: corridor and country volumes, top-k rankings and growth
over years.

Counts are plain aggregations with map-side partial counts, so a hot origin
or corridor is reduced on each executor before the shuffle. Year-over-year
growth uses a window over the already-aggregated (corridor, year) table,
whose partitions hold at most one row per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import qcol
from flowlens.sources.sql import sql_query


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n", drop_null_keys: bool = False) -> DataFrame:
    """Rows per combination of ``keys``; NULL keys form their own groups
    unless ``drop_null_keys``."""
    if drop_null_keys:
        for k in keys:
            df = df.where(qcol(k).isNotNull())
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k.

    ``orderBy`` + ``limit`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition; the numbering window then
    runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_values(df: DataFrame, col: str, k: int = 5, name: str = "n", rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent values of ``col`` (NULL is a value), ties by
    value ascending with NULL last."""
    counts = count_by(df, [col], name)
    ranked = top_k(counts, [F.col(name).desc(), qcol(col).asc_nulls_last()], k, rank)
    return ranked.select(rank, col, name)


def top_corridors(df: DataFrame, origin: str = "origin", destination: str = "destination", k: int = 10) -> DataFrame:
    """The ``k`` largest origin -> destination pairs by row count."""
    counts = count_by(df, [origin, destination], "n", drop_null_keys=True)
    order = [F.col("n").desc(), qcol(origin).asc(), qcol(destination).asc()]
    return top_k(counts, order, k).select("rank", origin, destination, "n")


def country_volumes(df: DataFrame, origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Outbound, inbound and net row counts per country; a row whose origin
    equals its destination counts both ways."""
    roles = F.array(
        F.struct(qcol(origin).alias("country"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(qcol(destination).alias("country"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (
        df.select(F.inline(roles))
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("o").cast("long").alias("outbound"), F.sum("i").cast("long").alias("inbound"))
        .withColumn("net", F.col("inbound") - F.col("outbound"))
    )


def yearly_growth(df: DataFrame, keys: Sequence[str], year: str = "year") -> DataFrame:
    """Rows per (keys, year) with the count of the previous calendar year
    (NULL when that year has no rows) and the growth over it."""
    counts = count_by(df, [*keys, year], "n", drop_null_keys=True)
    w = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(qcol(year))
    prev_year = F.lag(qcol(year)).over(w)
    prev_n = F.when(prev_year == qcol(year) - 1, F.lag("n").over(w))
    return counts.withColumn("prev_n", prev_n).withColumn(
        "growth", ((F.col("n") - F.col("prev_n")) / F.col("prev_n")).cast("double")
    )


def fastest_growing(
    df: DataFrame,
    keys: Sequence[str] = ("origin", "destination"),
    year: str = "year",
    span: int = 10,
    k: int = 10,
) -> DataFrame:
    """Groups whose row count grew most between the first and the last year
    of the final ``span`` years of the data (ratio of last to first).

    Groups need at least one row in the first year. Ties by the last count
    descending, then by the keys ascending.
    """
    present = df
    for c in [*keys, year]:
        present = present.where(qcol(c).isNotNull())
    last = present.agg(F.max(qcol(year))).collect()[0][0]
    cols = [*keys]
    schema_first = [*keys]
    if last is None:
        empty = present.select(
            F.lit(0).cast("int").alias("rank"), *[qcol(c) for c in schema_first],
            F.lit(0).cast("long").alias("n_first"), F.lit(0).cast("long").alias("n_last"),
            F.lit(0.0).alias("ratio"),
        )
        return empty.limit(0)
    first = last - (span - 1)
    ends = (
        present.where(qcol(year).isin(first, last))
        .groupBy(*[qcol(c) for c in cols])
        .agg(
            F.count_if(qcol(year) == F.lit(first)).alias("n_first"),
            F.count_if(qcol(year) == F.lit(last)).alias("n_last"),
        )
        .where(F.col("n_first") > 0)
        .withColumn("ratio", (F.col("n_last") / F.col("n_first")).cast("double"))
    )
    order = [F.col("ratio").desc(), F.col("n_last").desc(), *[qcol(c).asc() for c in cols]]
    return top_k(ends, order, k).select("rank", *cols, "n_first", "n_last", "ratio")


def label_rates(df: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """Rows, labelled rows and their share per group (NULL keys dropped)."""
    present = df
    for c in keys:
        present = present.where(qcol(c).isNotNull())
    return (
        present.groupBy(*[qcol(c) for c in keys])
        .agg(F.count(F.lit(1)).alias("n"), F.sum(qcol(label)).cast("long").alias("n_label"))
        .withColumn("rate", (F.col("n_label") / F.col("n")).cast("double"))
    )


def label_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label value 0 and 1 (both always present) and their share."""
    row = df.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(qcol(label) == 0).alias("_n0"),
        F.count_if(qcol(label) == 1).alias("_n1"),
    )

    def share(n: str) -> Column:
        return F.coalesce(F.try_divide(F.col(n).cast("double"), F.col("_all")), F.lit(0.0))

    entries = F.array(
        F.struct(F.lit(0).alias("label"), F.col("_n0").alias("n"), share("_n0").alias("share")),
        F.struct(F.lit(1).alias("label"), F.col("_n1").alias("n"), share("_n1").alias("share")),
    )
    return row.select(F.inline(entries))


def loaded_late(year: F.Column, loaded: F.Column) -> F.Column:
    """Whether a row was loaded on or after 1 January of the year after next."""
    return F.year(loaded) - 2 >= year


def new_year(year: F.Column, later: int) -> F.Column:
    """The day number of 1 January so many years later, from 1 January 1970.

    Decimals hold it for every year that a long can hold, far beyond dates.
    """
    before = year.cast("decimal(20,0)") + (later - 1)
    leap_days = F.floor(before / 4) - F.floor(before / 100) + F.floor(before / 400)
    return (before - 1969) * 365 + leap_days - 477


def corridor_shares(df: DataFrame, origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Per corridor its rows ``n``, its origin's rows ``origin_n`` and their ratio.

    Rows without a destination count for their origin only.
    """
    counts = df.where(qcol(origin).isNotNull()).groupBy(origin, destination).agg(F.count(F.lit(1)).alias("n"))
    totals = F.sum("n").over(Window.partitionBy(origin))
    return (
        counts.withColumn("origin_n", totals)
        .where(qcol(destination).isNotNull())
        .withColumn("share", F.col("n") / F.col("origin_n"))
    )


def late_arrivals(df: DataFrame, year: str = "year", loaded: str = "ingested_at") -> DataFrame:
    """Per movement year: rows, rows loaded on or after 1 January of year+2,
    their percentage, and the greatest whole days from 1 January of year+1
    to the load time (negative if earlier)."""
    y = qcol(year)
    last_day = F.floor(F.unix_micros(F.max(qcol(loaded))) / F.lit(86_400_000_000))
    return (
        df.where(y.isNotNull())
        .groupBy(y.alias(year))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(loaded_late(y, qcol(loaded))).alias("n_late"),
            last_day.alias("_last_day"),
        )
        .withColumn("max_lag_days", (F.col("_last_day") - new_year(qcol(year), 1)).try_cast("long"))
        .select(
            year,
            "n_rows",
            "n_late",
            (F.lit(100.0) * F.col("n_late") / F.col("n_rows")).alias("late_pct"),
            "max_lag_days",
        )
    )


def yearly_forecast(counts: DataFrame, keys: Sequence[str], year: str = "year", n: str = "n") -> DataFrame:
    """Next year's count per key from the line through its last ten years.

    ``counts`` has one row per key and year; absent years count 0. ``backtest``
    is what the ten years before the latest one foretold for it. Keys without
    a row in the last ten years are left out.
    """
    latest = counts.agg(F.max(year)).first()[0]
    age = F.lit(latest) - qcol(year)
    recent = counts.where(age <= 10)

    def total(weight: Column, first_age: int) -> Column:
        return F.sum(F.when(age.between(first_age, first_age + 9), weight * qcol(n)).otherwise(0))

    # Least squares over ten equal steps: slope and next value are weighted sums.
    sums = recent.groupBy(*[qcol(k) for k in keys]).agg(
        F.sum(F.when(age == 0, qcol(n)).otherwise(0)).alias("n_last"),
        (total(9 - 2 * age, 0) / 165).alias("slope"),
        (total(6 - age, 0) / 15).alias("forecast"),
        (total(7 - age, 1) / 15).alias("backtest"),
        F.min(age).alias("_age"),
    )
    return sums.where("_age < 10").select(
        *[qcol(k) for k in keys],
        "n_last",
        F.round("slope", 3).alias("slope"),
        *(F.round(F.greatest(F.col(c), F.lit(0.0)), 3).alias(c) for c in ("forecast", "backtest")),
    )


def label_cube(rows: DataFrame, view: str, columns: Sequence[str], label: str = "label") -> DataFrame:
    """Count rows, and those with label 1, by every subset of ``columns``.

    ``by`` names a row's subset; the other columns are NULL. The rows stay open to
    further SQL as the temporary view ``view``. They are counted once by all
    columns, and only those counts are summed up for the smaller subsets.
    """
    names = ", ".join(columns)
    by = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in columns)
    return sql_query(
        rows,
        view,
        f"""
        SELECT concat_ws(',', {by}) AS by, {names}, sum(n) AS n, sum(n_label) AS n_label
        FROM (SELECT {names}, count(*) AS n, count_if({label} = 1) AS n_label FROM {view} GROUP BY {names})
        GROUP BY CUBE({names})
        """,
    )
