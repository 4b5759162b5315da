"""Data-quality queries over ``migration_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.columns import numeric_columns
from flowlens.operators import quality as Q
from flowlens.queries.common import CLEAN_SQL, RECORD_LIST, clean_records, raw_records, stored_clean_records
from flowlens.schema import RECORD_COLUMNS
from flowlens.sources.tables import record_view

_NUMERIC = (
    "id", "year", "gdp_origin", "gdp_destination", "unemployment_origin",
    "unemployment_destination", "education_origin", "education_destination",
    "population_origin", "population_destination",
)
_DOUBLES = ("unemployment_origin", "unemployment_destination", "education_origin", "education_destination")


def _missing_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    parts = [f"{p}{c} IS NULL" for c in RECORD_COLUMNS] + [f"isnan({p}{c})" for c in _DOUBLES]
    return "(" + " OR ".join(parts) + ")"


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table: one copy of each distinct record."""
    return clean_records(spark, data_dir)


DISTINCT_RECORDS_SQL = CLEAN_SQL


def null_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a missing record value, copies kept."""
    return Q.null_records(record_view(raw_records(spark, data_dir)))


NULL_RECORDS_SQL = f"SELECT {RECORD_LIST} FROM migration_records WHERE {_missing_sql()}"


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row whose record values occur more than once."""
    return Q.duplicate_records(record_view(raw_records(spark, data_dir)))


DUPLICATE_RECORDS_SQL = f"""
WITH counted AS (
  SELECT {RECORD_LIST}, count(*) AS c FROM migration_records GROUP BY ALL)
SELECT {RECORD_LIST} FROM counted, range(c) WHERE c > 1
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated record with copies, files and first/last load time."""
    return Q.duplicate_groups(raw_records(spark, data_dir))


DUPLICATE_GROUPS_SQL = f"""
SELECT {RECORD_LIST}, count(*) AS n_copies, count(DISTINCT source_file) AS n_files,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM migration_records GROUP BY ALL HAVING count(*) > 1
"""


def conflicting_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered with more than one distinct set of record values."""
    return Q.conflicting_ids(raw_records(spark, data_dir))


CONFLICTING_RECORD_IDS_SQL = f"""
WITH v AS (SELECT DISTINCT {RECORD_LIST} FROM migration_records),
     nv AS (SELECT id, count(*) AS n_versions FROM v GROUP BY id HAVING count(*) > 1)
SELECT m.id, nv.n_versions, count(*) AS n_rows,
       min(m.ingested_at) AS first_ingested_at, max(m.ingested_at) AS last_ingested_at
FROM migration_records m JOIN nv ON m.id = nv.id
GROUP BY m.id, nv.n_versions
"""


def defects_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, rows with missing values, repeated rows."""
    return Q.defects_by_file(raw_records(spark, data_dir))


DEFECTS_BY_SOURCE_FILE_SQL = f"""
WITH r AS (
  SELECT source_file, {_missing_sql()} AS missing,
         count(*) OVER (PARTITION BY {RECORD_LIST}) AS copies
  FROM migration_records)
SELECT source_file, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS n_duplicate
FROM r GROUP BY source_file
"""


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record column: raw rows where it is missing, and their share."""
    return Q.null_counts(record_view(raw_records(spark, data_dir)))


NULL_COUNTS_BY_COLUMN_SQL = (
    "WITH t AS (SELECT count(*) AS n_all, "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''}) AS m_{c}"
        for c in RECORD_COLUMNS
    )
    + " FROM migration_records) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, m_{c} AS n_missing, "
        f"CASE WHEN n_all = 0 THEN 0.0 ELSE 100.0 * m_{c} / n_all END AS pct FROM t"
        for c in RECORD_COLUMNS
    )
)


def _fences(clean: DataFrame, upper: str = "tukey", exact: bool = True) -> list[Q.Fence]:
    return Q.iqr_fences(clean, numeric_columns(clean), upper=upper, exact=exact)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, IQR and Tukey fences of each numeric clean column."""
    return Q.fences_frame(spark, _fences(clean_records(spark, data_dir)))


_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"quantile_cont(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0.25) AS q1, "
    f"quantile_cont(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0.75) AS q3 FROM clean"
    for c in _NUMERIC
)

IQR_FENCES_SQL = f"""
WITH clean AS ({CLEAN_SQL}), q AS ({_QUARTILES_SQL})
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""


def _outlier_select(upper_sign: str) -> str:
    """SELECT of flagged clean rows; expects CTEs ``clean`` and ``q``."""
    conds = " OR ".join(
        f"(NOT isnan(CAST(c.{c} AS DOUBLE)) AND (c.{c} < f_{c}.q1 - 1.5 * (f_{c}.q3 - f_{c}.q1) "
        f"OR c.{c} > f_{c}.q3 {upper_sign} 1.5 * (f_{c}.q3 - f_{c}.q1)))"
        for c in _NUMERIC
    )
    joins = " ".join(f"JOIN q f_{c} ON f_{c}.column_name = '{c}'" for c in _NUMERIC)
    cols = ", ".join(f"c.{c}" for c in RECORD_COLUMNS)
    return f"SELECT {cols} FROM clean c {joins} WHERE {conds}"


def _outlier_sql(upper_sign: str) -> str:
    return f"WITH clean AS ({CLEAN_SQL}), q AS ({_QUARTILES_SQL}) {_outlier_select(upper_sign)}"


def iqr_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with any numeric value strictly outside its Tukey fences."""
    clean = stored_clean_records(spark, data_dir)
    return Q.outlier_records(clean, _fences(clean))


IQR_OUTLIER_RECORDS_SQL = _outlier_sql("+")


def iqr_outlier_records_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers under the fence variant whose upper fence is Q3 - 1.5 IQR."""
    clean = stored_clean_records(spark, data_dir)
    return Q.outlier_records(clean, _fences(clean, upper="legacy"))


IQR_OUTLIER_RECORDS_LEGACY_SQL = _outlier_sql("-")


def outlier_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: Tukey fences and values below and above them."""
    clean = stored_clean_records(spark, data_dir)
    return Q.outlier_counts(clean, _fences(clean))


OUTLIER_COUNTS_BY_COLUMN_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), q AS ({_QUARTILES_SQL}), "
    "f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, f.lo AS lower_fence, f.hi AS upper_fence, "
        f"count(*) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND {c} < f.lo) AS n_below, "
        f"count(*) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND {c} > f.hi) AS n_above "
        f"FROM clean, f WHERE f.column_name = '{c}' GROUP BY f.lo, f.hi"
        for c in _NUMERIC
    )
)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, duplicate and outlier row counts against the raw row count."""
    from flowlens.plans.quality_job import quality_figures

    return quality_figures(record_view(raw_records(spark, data_dir)))


QUALITY_SUMMARY_SQL = f"""
WITH counted AS (SELECT {RECORD_LIST}, count(*) AS c FROM migration_records GROUP BY ALL),
     clean AS (SELECT {RECORD_LIST} FROM counted),
     q AS ({_QUARTILES_SQL}),
     o AS (SELECT count(*) AS n FROM ({_outlier_select("+")})),
     t AS (SELECT sum(c) AS n_raw,
                  sum(c) FILTER (WHERE {_missing_sql()}) AS n_null,
                  sum(c) FILTER (WHERE c > 1) AS n_dup FROM counted)
SELECT 'nulls' AS check_name, CAST(coalesce(n_null, 0) AS BIGINT) AS n_rows,
       CASE WHEN coalesce(n_raw, 0) = 0 THEN 0.0 ELSE 100.0 * coalesce(n_null, 0) / n_raw END AS pct FROM t
UNION ALL
SELECT 'duplicates', CAST(coalesce(n_dup, 0) AS BIGINT),
       CASE WHEN coalesce(n_raw, 0) = 0 THEN 0.0 ELSE 100.0 * coalesce(n_dup, 0) / n_raw END FROM t
UNION ALL
SELECT 'outliers', CAST(o.n AS BIGINT),
       CASE WHEN coalesce(n_raw, 0) = 0 THEN 0.0 ELSE 100.0 * o.n / n_raw END FROM t, o
"""


def scaler_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling advice when outliers exceed 3 percent of raw rows."""
    from flowlens.plans.quality_job import scaler_advice as advice

    return advice(quality_summary(spark, data_dir))


SCALER_ADVICE_SQL = f"""
WITH s AS ({QUALITY_SUMMARY_SQL})
SELECT pct AS outlier_pct, CASE WHEN pct > 3.0 THEN 'robust' ELSE 'standard' END AS advice
FROM s WHERE check_name = 'outliers'
"""
