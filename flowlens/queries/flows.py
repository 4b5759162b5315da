"""Flow-analysis queries: rankings, volumes, trends and label rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import flows as FL
from flowlens.queries.common import CLEAN_SQL, LABEL_SQL, clean_records, labelled_records, raw_records


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five origins sending the most clean records (NULL is a group)."""
    return FL.top_values(clean_records(spark, data_dir), "origin", 5)


TOP_ORIGINS_SQL = f"""
WITH c AS (SELECT origin, count(*) AS n FROM ({CLEAN_SQL}) GROUP BY origin)
SELECT CAST(row_number() OVER (ORDER BY n DESC, origin ASC NULLS LAST) AS INTEGER) AS rank, origin, n
FROM c ORDER BY n DESC, origin ASC NULLS LAST LIMIT 5
"""


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five destinations receiving the most clean records."""
    return FL.top_values(clean_records(spark, data_dir), "destination", 5)


TOP_DESTINATIONS_SQL = f"""
WITH c AS (SELECT destination, count(*) AS n FROM ({CLEAN_SQL}) GROUP BY destination)
SELECT CAST(row_number() OVER (ORDER BY n DESC, destination ASC NULLS LAST) AS INTEGER) AS rank, destination, n
FROM c ORDER BY n DESC, destination ASC NULLS LAST LIMIT 5
"""


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest origin -> destination corridors by clean records."""
    return FL.top_corridors(clean_records(spark, data_dir))


TOP_CORRIDORS_SQL = f"""
WITH c AS (SELECT origin, destination, count(*) AS n FROM ({CLEAN_SQL})
           WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination)
SELECT CAST(row_number() OVER (ORDER BY n DESC, origin, destination) AS INTEGER) AS rank, origin, destination, n
FROM c ORDER BY n DESC, origin, destination LIMIT 10
"""


def country_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound, inbound and net clean records per country spelling."""
    return FL.country_volumes(clean_records(spark, data_dir))


COUNTRY_VOLUMES_SQL = f"""
WITH c AS ({CLEAN_SQL}),
     r AS (SELECT origin AS country, 1 AS o, 0 AS i FROM c WHERE origin IS NOT NULL
           UNION ALL SELECT destination, 0, 1 FROM c WHERE destination IS NOT NULL)
SELECT country, CAST(sum(o) AS BIGINT) AS outbound, CAST(sum(i) AS BIGINT) AS inbound,
       CAST(sum(i) - sum(o) AS BIGINT) AS net
FROM r GROUP BY country
"""


def corridor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records per corridor and year with growth over the year before."""
    return FL.yearly_growth(clean_records(spark, data_dir), ["origin", "destination"])


CORRIDOR_TRENDS_SQL = f"""
WITH c AS (SELECT origin, destination, year, count(*) AS n FROM ({CLEAN_SQL})
           WHERE origin IS NOT NULL AND destination IS NOT NULL AND year IS NOT NULL
           GROUP BY ALL)
SELECT a.origin, a.destination, a.year, a.n, b.n AS prev_n,
       CAST(a.n - b.n AS DOUBLE) / b.n AS growth
FROM c a LEFT JOIN c b ON a.origin = b.origin AND a.destination = b.destination AND b.year = a.year - 1
"""


def origin_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records per origin and year with growth over the year before."""
    return FL.yearly_growth(clean_records(spark, data_dir), ["origin"])


ORIGIN_TRENDS_SQL = f"""
WITH c AS (SELECT origin, year, count(*) AS n FROM ({CLEAN_SQL})
           WHERE origin IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT a.origin, a.year, a.n, b.n AS prev_n, CAST(a.n - b.n AS DOUBLE) / b.n AS growth
FROM c a LEFT JOIN c b ON a.origin = b.origin AND b.year = a.year - 1
"""


def records_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records per year of movement (NULL year its own row)."""
    return FL.count_by(clean_records(spark, data_dir), ["year"])


RECORDS_PER_YEAR_SQL = f"SELECT year, count(*) AS n FROM ({CLEAN_SQL}) GROUP BY year"


def fastest_growing_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten corridors with the largest growth over the last decade."""
    return FL.fastest_growing(clean_records(spark, data_dir))


FASTEST_GROWING_CORRIDORS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_SQL})
           WHERE origin IS NOT NULL AND destination IS NOT NULL AND year IS NOT NULL),
     y AS (SELECT max(year) AS last FROM c),
     g AS (SELECT origin, destination,
                  count(*) FILTER (WHERE year = y.last - 9) AS n_first,
                  count(*) FILTER (WHERE year = y.last) AS n_last
           FROM c, y GROUP BY origin, destination),
     r AS (SELECT origin, destination, n_first, n_last, CAST(n_last AS DOUBLE) / n_first AS ratio
           FROM g WHERE n_first > 0)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, n_last DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, n_first, n_last, ratio
FROM r ORDER BY ratio DESC, n_last DESC, origin, destination LIMIT 10
"""


def label_rate_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean records per corridor that meet the success label."""
    return FL.label_rates(labelled_records(spark, data_dir), ["origin", "destination"])


LABEL_RATE_BY_CORRIDOR_SQL = f"""
WITH c AS (SELECT origin, destination, {LABEL_SQL} AS label FROM ({CLEAN_SQL}))
SELECT origin, destination, count(*) AS n, CAST(sum(label) AS BIGINT) AS n_label,
       CAST(sum(label) AS DOUBLE) / count(*) AS rate
FROM c WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records per label value, with their share."""
    return FL.label_balance(labelled_records(spark, data_dir))


LABEL_BALANCE_SQL = f"""
WITH c AS (SELECT {LABEL_SQL} AS label FROM ({CLEAN_SQL})),
     t AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE label = 0) AS n0,
                  count(*) FILTER (WHERE label = 1) AS n1 FROM c)
SELECT 0 AS label, n0 AS n, CASE WHEN n_all = 0 THEN 0.0 ELSE CAST(n0 AS DOUBLE) / n_all END AS share FROM t
UNION ALL
SELECT 1, n1, CASE WHEN n_all = 0 THEN 0.0 ELSE CAST(n1 AS DOUBLE) / n_all END FROM t
"""


def label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean record with its rule-based success label."""
    return labelled_records(spark, data_dir)


LABEL_RECORDS_SQL = f"SELECT *, {LABEL_SQL} AS label FROM ({CLEAN_SQL})"


def late_arrivals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movement year, raw rows loaded more than a year after it ended."""
    return FL.late_arrivals(raw_records(spark, data_dir))


LATE_ARRIVALS_BY_YEAR_SQL = """
WITH r AS (
  SELECT year, epoch_us(ingested_at) AS t,
         epoch_us(make_timestamp(CAST(year + 1 AS BIGINT), 1, 1, 0, 0, 0.0)) AS s1,
         epoch_us(make_timestamp(CAST(year + 2 AS BIGINT), 1, 1, 0, 0, 0.0)) AS s2
  FROM migration_records WHERE year IS NOT NULL)
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE t >= s2) AS n_late,
       100.0 * count(*) FILTER (WHERE t >= s2) / count(*) AS late_pct,
       CAST(max(floor((t - s1) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM r GROUP BY year
"""


def corridor_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corridor's share of its origin's clean records."""
    return FL.corridor_shares(clean_records(spark, data_dir))


CORRIDOR_SHARE_BY_ORIGIN_SQL = f"""
WITH c AS ({CLEAN_SQL}),
     o AS (SELECT origin, count(*) AS origin_n FROM c GROUP BY origin)
SELECT c.origin, c.destination, count(*) AS n, origin_n, count(*) / origin_n AS share
FROM c JOIN o ON o.origin = c.origin
WHERE c.destination IS NOT NULL GROUP BY c.origin, c.destination, origin_n
"""
