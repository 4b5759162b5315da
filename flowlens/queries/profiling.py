"""Profiling queries over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowlens.functions.columns import numeric_columns, type_name
from flowlens.operators import profile as P
from flowlens.queries.common import CLEAN_SQL, clean_records, raw_records, stored_clean_records
from flowlens.schema import RECORD_SCHEMA

_NUMERIC = (
    "id", "year", "gdp_origin", "gdp_destination", "unemployment_origin",
    "unemployment_destination", "education_origin", "education_destination",
    "population_origin", "population_destination",
)
_DOUBLES = ("unemployment_origin", "unemployment_destination", "education_origin", "education_destination")
# Correlations leave out the identifier and the year.
CORRELATION_COLUMNS = tuple(c for c in _NUMERIC if c not in ("id", "year"))


def _value_sql(c: str) -> str:
    """The column as DOUBLE with NaN as NULL."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def numeric_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the raw table in schema order (schema only)."""
    raw = raw_records(spark, data_dir)
    positions = {f.name: i + 1 for i, f in enumerate(raw.schema.fields)}
    rows = [(positions[c], c, type_name(raw.schema[c].dataType)) for c in numeric_columns(raw)]
    schema = "position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


NUMERIC_COLUMNS_QUERY_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE WHEN data_type = 'BIGINT' THEN 'bigint' ELSE 'double' END AS data_type
FROM (SELECT ordinal_position AS column_index, column_name, data_type
      FROM information_schema.columns WHERE table_name = 'migration_records')
WHERE data_type IN ('BIGINT', 'DOUBLE')
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the clean table; flags tables under ten rows."""
    return P.table_shape(clean_records(spark, data_dir))


TABLE_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns, count(*) < 10 AS too_small
FROM ({CLEAN_SQL})
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, nullability and non-missing count per column."""
    return P.column_profile(clean_records(spark, data_dir), RECORD_SCHEMA)


COLUMN_PROFILE_SQL = f"WITH c AS ({CLEAN_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{type_name(f.dataType)}' AS data_type, {str(f.nullable).lower()} AS nullable, "
    f"count({_value_sql(f.name) if f.name in _DOUBLES else f.name}) AS non_missing FROM c"
    for i, f in enumerate(RECORD_SCHEMA.fields)
)


def column_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes held by each column of the clean table."""
    return P.column_sizes(clean_records(spark, data_dir))


COLUMN_SIZES_SQL = f"WITH c AS ({CLEAN_SQL}) " + " UNION ALL ".join(
    (
        f"SELECT '{f.name}' AS column_name, CAST(coalesce(sum(octet_length(encode({f.name}))), 0) AS BIGINT) AS bytes FROM c"
        if isinstance(f.dataType, T.StringType)
        else f"SELECT '{f.name}' AS column_name, CAST(8 * count({f.name}) AS BIGINT) AS bytes FROM c"
    )
    for f in RECORD_SCHEMA.fields
)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance, skewness and excess kurtosis of numeric columns."""
    moments = P.column_moments(clean_records(spark, data_dir))
    return moments.select("column_name", "n", "variance", "skewness", "kurtosis")


def _moments_select(c: str) -> str:
    v = _value_sql(c)
    return (
        f"SELECT '{c}' AS column_name, count({v}) AS n, "
        f"CASE WHEN count({v}) < 2 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 ELSE var_samp({v}) END AS variance, "
        f"CASE WHEN count({v}) < 3 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 ELSE skewness({v}) END AS skewness, "
        f"CASE WHEN count({v}) < 4 THEN NULL WHEN min({v}) = max({v}) THEN 0.0 ELSE kurtosis({v}) END AS kurtosis "
        f"FROM c"
    )


COLUMN_MOMENTS_SQL = f"WITH c AS ({CLEAN_SQL}) " + " UNION ALL ".join(_moments_select(c) for c in _NUMERIC)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every record column."""
    return P.describe_columns(clean_records(spark, data_dir))


def _describe_select(f: T.StructField) -> str:
    if isinstance(f.dataType, T.StringType):
        return (
            f"SELECT '{f.name}' AS column_name, count({f.name}) AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
            f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min({f.name}) AS min_text, max({f.name}) AS max_text FROM c"
        )
    v = _value_sql(f.name)
    return (
        f"SELECT '{f.name}' AS column_name, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
        f"min({v}) AS min_num, max({v}) AS max_num, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM c"
    )


DESCRIBE_COLUMNS_SQL = f"WITH c AS ({CLEAN_SQL}) " + " UNION ALL ".join(
    _describe_select(f) for f in RECORD_SCHEMA.fields
)


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per stated reason, ranked most frequent first."""
    return P.value_counts(clean_records(spark, data_dir), "reason").select("reason", "n", "rank")


REASON_COUNTS_SQL = f"""
WITH c AS (SELECT reason, count(*) AS n FROM ({CLEAN_SQL}) WHERE reason IS NOT NULL GROUP BY reason)
SELECT reason, n, CAST(row_number() OVER (ORDER BY n DESC, reason) AS INTEGER) AS rank FROM c
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every numeric column pair except id and year."""
    return P.correlation_matrix(clean_records(spark, data_dir), CORRELATION_COLUMNS)


def _corr_select(a: str, b: str) -> str:
    va, vb = _value_sql(a), _value_sql(b)
    r = "1.0" if a == b else f"greatest(-1.0, least(1.0, regr_sxy({vb}, {va}) / sqrt(regr_sxx({vb}, {va}) * regr_syy({vb}, {va}))))"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({vb}, {va}) >= 2 "
        f"AND regr_sxx({vb}, {va}) > 0 AND regr_syy({vb}, {va}) > 0 THEN {r} END AS corr FROM c"
    )


CORRELATION_MATRIX_SQL = f"WITH c AS ({CLEAN_SQL}) " + " UNION ALL ".join(
    _corr_select(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)


def gdp_destination_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of destination GDP over the clean table."""
    return P.box_stats(stored_clean_records(spark, data_dir), "gdp_destination")


GDP_DESTINATION_BOX_SQL = f"""
WITH c AS (SELECT CAST(gdp_destination AS DOUBLE) AS v FROM ({CLEAN_SQL}) WHERE gdp_destination IS NOT NULL),
     q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                  quantile_cont(v, 0.75) AS q3 FROM c),
     f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.median, f.q3, f.iqr,
       least(min(v) FILTER (WHERE v >= f.lo), f.q1) AS lower_whisker,
       greatest(max(v) FILTER (WHERE v <= f.hi), f.q3) AS upper_whisker,
       count(v) FILTER (WHERE v < f.lo OR v > f.hi) AS n_beyond
FROM f LEFT JOIN c ON true GROUP BY f.q1, f.median, f.q3, f.iqr
"""


def gdp_destination_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of destination GDP."""
    return P.histogram(stored_clean_records(spark, data_dir), "gdp_destination", 20)


def _bin_sql(v: str, lo: str, w: str, same: str, bins: int = 20) -> str:
    guess = f"least(greatest(CAST(floor(({v} - {lo}) / {w}) AS INTEGER) + 1, 1), {bins})"
    return (
        f"CASE WHEN {same} THEN 1 "
        f"WHEN {guess} > 1 AND {v} < {lo} + ({guess} - 1) * {w} THEN {guess} - 1 "
        f"WHEN {guess} < {bins} AND {v} >= {lo} + {guess} * {w} THEN {guess} + 1 "
        f"ELSE {guess} END"
    )


GDP_DESTINATION_HISTOGRAM_SQL = f"""
WITH c AS (SELECT CAST(gdp_destination AS DOUBLE) AS v FROM ({CLEAN_SQL}) WHERE gdp_destination IS NOT NULL),
     r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM c),
     b AS (SELECT CAST({_bin_sql("v", "lo", "w", "lo = hi")} AS INTEGER) AS bin, lo, w FROM c, r)
SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS n
FROM b GROUP BY bin, lo, w
"""


def gdp_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin against destination GDP by reason on a 20 x 20 grid."""
    return P.scatter_grid(stored_clean_records(spark, data_dir), "gdp_origin", "gdp_destination", "reason", 20)


GDP_SCATTER_GRID_SQL = f"""
WITH c AS (SELECT reason, CAST(gdp_origin AS DOUBLE) AS x, CAST(gdp_destination AS DOUBLE) AS y
           FROM ({CLEAN_SQL}) WHERE gdp_origin IS NOT NULL AND gdp_destination IS NOT NULL),
     r AS (SELECT min(x) AS xlo, max(x) AS xhi, (max(x) - min(x)) / 20 AS xw,
                  min(y) AS ylo, max(y) AS yhi, (max(y) - min(y)) / 20 AS yw FROM c),
     b AS (SELECT reason, x, y,
                  CAST({_bin_sql("x", "xlo", "xw", "xlo = xhi")} AS INTEGER) AS x_bin,
                  CAST({_bin_sql("y", "ylo", "yw", "ylo = yhi")} AS INTEGER) AS y_bin FROM c, r)
SELECT reason, x_bin, y_bin, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y
FROM b GROUP BY reason, x_bin, y_bin
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clean records (any five), all if fewer."""
    return P.preview(clean_records(spark, data_dir), 5)

