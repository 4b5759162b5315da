"""Data-quality operators: missing values, exact duplicates, IQR outliers.

Everything that depends on how often a record occurs starts from one
aggregation, :func:`record_multiplicity`, which groups raw rows by all record
columns with a map-side partial count. Grouping treats NULL as equal to NULL
and NaN as equal to NaN, which is the equality the quality checks need, and a
hot record (one repeated millions of times) is pre-aggregated before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import any_missing, is_missing, nan_to_null, numeric_columns, qcol
from flowlens.operators.quantiles import approx_quantiles, exact_quantiles
from flowlens.schema import RECORD_COLUMNS

# Rows generated per task when a repeated record is expanded back into copies.
EXPAND_CHUNK = 1 << 20


def distinct_records(df: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One copy of each distinct combination of ``cols`` (the clean table)."""
    return df.select(*[qcol(c) for c in cols]).distinct()


def null_records(df: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Rows with a missing value (NULL, or NaN in a double) in any of ``cols``.

    A narrow filter: copies each appear, nothing is shuffled.
    """
    return df.where(any_missing(df, cols)).select(*[qcol(c) for c in cols])


def record_multiplicity(
    df: DataFrame,
    cols: Sequence[str] = RECORD_COLUMNS,
    *extra: Column,
    count_name: str = "n_copies",
) -> DataFrame:
    """Distinct records of ``cols`` with how many raw rows carry each."""
    return df.groupBy(*[qcol(c) for c in cols]).agg(
        F.count(F.lit(1)).alias(count_name), *extra
    )


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, then drop that column.

    Large counts are first cut into chunks of :data:`EXPAND_CHUNK` rows that
    are spread over tasks, so one very frequent record is not generated by a
    single task.
    """
    n = F.col(count_col)
    chunks = df.select(
        "*",
        F.explode(
            F.sequence(F.lit(0), ((n - 1) / F.lit(EXPAND_CHUNK)).cast("long"))
        ).alias("_chunk"),
    ).withColumn(
        "_rows",
        F.least(F.lit(EXPAND_CHUNK).cast("long"), n - F.col("_chunk") * F.lit(EXPAND_CHUNK)),
    )
    spread = chunks.repartition(*[F.col(c) for c in chunks.columns if c not in (count_col, "_rows")])
    return spread.select(
        "*", F.explode(F.array_repeat(F.lit(0), F.col("_rows").cast("int"))).alias("_copy")
    ).drop(count_col, "_chunk", "_rows", "_copy")


def duplicate_records(df: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Every row whose ``cols`` values occur more than once, all copies,
    the first included. Rows sharing only some columns are not duplicates."""
    repeated = record_multiplicity(df, cols).where(F.col("n_copies") > 1)
    return expand_copies(repeated, "n_copies")


def duplicate_groups(
    raw: DataFrame,
    cols: Sequence[str] = RECORD_COLUMNS,
    file_col: str = "source_file",
    time_col: str = "ingested_at",
) -> DataFrame:
    """Each repeated record once, with its copies, the files they came from
    and the first and last load time.

    Two aggregation levels: per (record, file) and then per record, so the
    distinct file count needs no per-group set.
    """
    keys = [qcol(c) for c in cols]
    per_file = raw.groupBy(*keys, qcol(file_col)).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(qcol(time_col)).alias("_first"),
        F.max(qcol(time_col)).alias("_last"),
    )
    return (
        per_file.groupBy(*keys)
        .agg(
            F.sum("_n").alias("n_copies"),
            F.count(F.lit(1)).alias("n_files"),
            F.min("_first").alias("first_ingested_at"),
            F.max("_last").alias("last_ingested_at"),
        )
        .where(F.col("n_copies") > 1)
    )


def conflicting_ids(
    raw: DataFrame,
    cols: Sequence[str] = RECORD_COLUMNS,
    id_col: str = "id",
    time_col: str = "ingested_at",
) -> DataFrame:
    """Ids delivered with two or more distinct sets of record values."""
    versions = raw.groupBy(*[qcol(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(qcol(time_col)).alias("_first"),
        F.max(qcol(time_col)).alias("_last"),
    )
    return (
        versions.groupBy(qcol(id_col))
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("_n").alias("n_rows"),
            F.min("_first").alias("first_ingested_at"),
            F.max("_last").alias("last_ingested_at"),
        )
        .where(F.col("n_versions") > 1)
    )


def defects_by_file(
    raw: DataFrame,
    cols: Sequence[str] = RECORD_COLUMNS,
    file_col: str = "source_file",
) -> DataFrame:
    """Per delivered file: rows, rows with a missing value and rows whose
    record occurs more than once anywhere in the table."""
    from pyspark.sql import Window

    keys = [qcol(c) for c in cols]
    per_file = raw.groupBy(*keys, qcol(file_col)).agg(
        F.count(F.lit(1)).alias("_n"),
    )
    per_file = per_file.withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*keys))
    ).withColumn("_missing", any_missing(per_file, cols))
    return per_file.groupBy(qcol(file_col)).agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_missing"), F.col("_n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("_total") > 1, F.col("_n")).otherwise(0)).alias("n_duplicate"),
    )


def null_counts(raw: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Per column: rows where it is missing and their share (percent) of all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(raw, c)).alias(f"_m{i}") for i, c in enumerate(cols)
    ]
    wide = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").alias("n_missing"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select("_rows", F.inline(entries)).select(
        "column_name",
        "n_missing",
        F.coalesce(
            F.try_divide(F.col("n_missing") * F.lit(100.0), F.col("_rows")), F.lit(0.0)
        ).alias("pct"),
    )


@dataclass(frozen=True)
class Fence:
    column: str
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1


def iqr_fences(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    k: float = 1.5,
    upper: str = "tukey",
    exact: bool = True,
    accuracy: int = 10000,
) -> list[Fence]:
    """Quartiles and fences of each numeric column over its non-missing values.

    ``exact=True`` interpolates at ``(n-1)p`` like pandas; ``exact=False``
    uses the bounded sketch. ``upper="tukey"`` puts the upper fence at
    ``Q3 + k*IQR``; ``upper="legacy"`` at ``Q3 - k*IQR``, a variant whose
    upper fence lies below Q1 and flags almost every row.
    """
    if cols is None:
        cols = numeric_columns(df)
    if upper not in ("tukey", "legacy"):
        raise ValueError(f"unknown fence rule: {upper}")
    if exact:
        qs = exact_quantiles(df, cols, (0.25, 0.75))
    else:
        qs = approx_quantiles(df, cols, (0.25, 0.75), accuracy)
    fences = []
    for c in cols:
        n, (q1, q3) = qs[c]
        if q1 is None:
            fences.append(Fence(c, n, None, None, None, None))
            continue
        iqr = q3 - q1
        hi = q3 + k * iqr if upper == "tukey" else q3 - k * iqr
        fences.append(Fence(c, n, q1, q3, q1 - k * iqr, hi))
    return fences


def fences_frame(spark, fences: Sequence[Fence]) -> DataFrame:
    """The fences as a table, one row per column."""
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("q1", T.DoubleType(), True),
            T.StructField("q3", T.DoubleType(), True),
            T.StructField("iqr", T.DoubleType(), True),
            T.StructField("lower_fence", T.DoubleType(), True),
            T.StructField("upper_fence", T.DoubleType(), True),
        ]
    )
    rows = [(f.column, f.q1, f.q3, f.iqr, f.lower, f.upper) for f in fences]
    return spark.createDataFrame(rows, schema)


def _bounded(value: float | None) -> Column:
    return F.lit(value).cast("double")


def below_fence(df: DataFrame, fence: Fence) -> Column:
    if fence.lower is None:
        return F.lit(False)
    return F.coalesce(nan_to_null(df, fence.column) < _bounded(fence.lower), F.lit(False))


def above_fence(df: DataFrame, fence: Fence) -> Column:
    if fence.upper is None:
        return F.lit(False)
    return F.coalesce(nan_to_null(df, fence.column) > _bounded(fence.upper), F.lit(False))


def outside_fences(df: DataFrame, fences: Sequence[Fence]) -> Column:
    """True where any column lies strictly outside its fences; a missing
    value never flags. Fences are literals, so no join is needed."""
    cond = F.lit(False)
    for f in fences:
        cond = cond | below_fence(df, f) | above_fence(df, f)
    return cond


def outlier_records(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Rows of ``df`` with any value strictly outside its column's fences."""
    return df.where(outside_fences(df, fences))


def outlier_counts(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Per column: fences and how many values fall below and above them."""
    aggs = []
    for i, f in enumerate(fences):
        aggs.append(F.count_if(below_fence(df, f)).alias(f"_b{i}"))
        aggs.append(F.count_if(above_fence(df, f)).alias(f"_a{i}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.column).alias("column_name"),
                _bounded(f.lower).alias("lower_fence"),
                _bounded(f.upper).alias("upper_fence"),
                F.col(f"_b{i}").alias("n_below"),
                F.col(f"_a{i}").alias("n_above"),
            )
            for i, f in enumerate(fences)
        ]
    )
    return wide.select(F.inline(entries))
