"""Country-name queries: spelling variants and flows between mapped countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.labels import success_label
from flowlens.operators import countries as C
from flowlens.operators.flows import label_cube, yearly_forecast
from flowlens.plans import country_panel as P
from flowlens.plans.standardize_job import standardized_records_job as standardize
from flowlens.queries.common import CLEAN_SQL, LABEL_SQL, clean_records, raw_records
from flowlens.session import checkpointed, job_dir
from flowlens.sources.tables import read_country_profiles, record_view


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings that differ only in case, outer spaces or Unicode form."""
    return C.name_variants(raw_records(spark, data_dir))


# Normalized form in SQL: NFC, trimmed, lower-cased.
def _norm_sql(c: str) -> str:
    return f"lower(trim(nfc_normalize({c})))"


COUNTRY_NAME_VARIANTS_SQL = f"""
WITH v AS (SELECT origin AS variant FROM migration_records WHERE origin IS NOT NULL
           UNION ALL SELECT destination FROM migration_records WHERE destination IS NOT NULL),
     c AS (SELECT variant, count(*) AS n FROM v GROUP BY variant)
SELECT {_norm_sql("variant")} AS normalized, variant, n,
       count(*) OVER (PARTITION BY {_norm_sql("variant")}) AS n_variants
FROM c
"""

_LOOKUP_SQL = f"""
lookup AS (
  SELECT k AS norm, min(country_code) AS country_code, arg_min(region, country_code) AS region
  FROM (SELECT country_code, region, {_norm_sql("key")} AS k
        FROM country_profiles, unnest(list_concat([country_name, country_code], aliases)) AS u(key)
        WHERE key IS NOT NULL)
  GROUP BY k)
"""


def normalized_corridor_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records per corridor of country codes after spelling mapping."""
    clean = clean_records(spark, data_dir)
    corridors = clean.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("_n"))
    lookup = C.country_lookup(read_country_profiles(spark, data_dir))
    mapped = C.map_corridors(corridors, lookup)
    return mapped.groupBy("origin_code", "destination_code").agg(F.sum("_n").cast("long").alias("n"))


NORMALIZED_CORRIDOR_VOLUMES_SQL = f"""
WITH {_LOOKUP_SQL},
     c AS ({CLEAN_SQL})
SELECT o.country_code AS origin_code, d.country_code AS destination_code, count(*) AS n
FROM c LEFT JOIN lookup o ON o.norm = {_norm_sql("c.origin")}
       LEFT JOIN lookup d ON d.norm = {_norm_sql("c.destination")}
GROUP BY ALL
"""


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records and labelled records between world regions."""
    clean = clean_records(spark, data_dir)
    labelled = clean.withColumn("label", success_label(clean))
    corridors = labelled.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_l")
    )
    lookup = C.country_lookup(read_country_profiles(spark, data_dir))
    mapped = C.map_corridors(corridors, lookup)
    return mapped.groupBy("origin_region", "destination_region").agg(
        F.sum("_n").cast("long").alias("n"), F.sum("_l").cast("long").alias("n_label")
    )


REGION_FLOWS_SQL = f"""
WITH {_LOOKUP_SQL},
     c AS (SELECT origin, destination, {LABEL_SQL} AS label FROM ({CLEAN_SQL}))
SELECT o.region AS origin_region, d.region AS destination_region, count(*) AS n,
       CAST(sum(label) AS BIGINT) AS n_label
FROM c LEFT JOIN lookup o ON o.norm = {_norm_sql("c.origin")}
       LEFT JOIN lookup d ON d.norm = {_norm_sql("c.destination")}
GROUP BY ALL
"""


def normalized_country_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound, inbound and net clean records per mapped country code."""
    corridors = clean_records(spark, data_dir).groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("_n"))
    mapped = C.map_corridors(corridors, C.country_lookup(read_country_profiles(spark, data_dir)))
    zero = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("origin_code").alias("country_code"), F.col("_n").alias("o"), zero.alias("i")),
        F.struct(F.col("destination_code").alias("country_code"), zero.alias("o"), F.col("_n").alias("i")),
    )
    volumes = mapped.select(F.inline(roles)).groupBy("country_code")
    volumes = volumes.agg(F.sum("o").alias("outbound"), F.sum("i").alias("inbound"))
    return volumes.withColumn("net", F.col("inbound") - F.col("outbound"))


NORMALIZED_COUNTRY_VOLUMES_SQL = f"""
WITH {_LOOKUP_SQL},
     c AS ({CLEAN_SQL}),
     r AS (SELECT origin AS name, 1 AS o, 0 AS i FROM c UNION ALL SELECT destination, 0, 1 FROM c)
SELECT country_code, CAST(sum(o) AS BIGINT) AS outbound, CAST(sum(i) AS BIGINT) AS inbound,
       CAST(sum(i) - sum(o) AS BIGINT) AS net
FROM r LEFT JOIN lookup ON norm = {_norm_sql("name")}
GROUP BY country_code
"""


def corridor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corridor's records in the coming year, from the trend of its last ten."""
    clean = clean_records(spark, data_dir).where("year is not null")
    corridors = clean.groupBy("origin", "destination", "year").agg(F.count(F.lit(1)).alias("_n"))
    mapped = C.map_corridors(corridors, C.country_lookup(read_country_profiles(spark, data_dir)))
    known = mapped.where("origin_code is not null and destination_code is not null")
    yearly = known.groupBy("origin_code", "destination_code", "year").agg(F.sum("_n").alias("n"))
    return yearly_forecast(checkpointed(yearly), ["origin_code", "destination_code"])


CORRIDOR_FORECAST_SQL = f"""
WITH {_LOOKUP_SQL},
     c AS ({CLEAN_SQL}),
     m AS (SELECT o.country_code AS origin_code, d.country_code AS destination_code, year, count(*) AS n
           FROM c JOIN lookup o ON o.norm = {_norm_sql("c.origin")} JOIN lookup d ON d.norm = {_norm_sql("c.destination")}
           WHERE year IS NOT NULL GROUP BY ALL),
     y AS (SELECT max(year) AS latest FROM m),
     k AS (SELECT DISTINCT origin_code, destination_code, latest FROM m, y WHERE year > latest - 10),
     g AS (SELECT k.*, t.x, coalesce(m.n, 0) AS n
           FROM k CROSS JOIN range(-10, 1) AS t(x)
           LEFT JOIN m ON m.origin_code = k.origin_code AND m.destination_code = k.destination_code AND m.year = latest + t.x)
SELECT origin_code, destination_code, CAST(sum(n) FILTER (x = 0) AS BIGINT) AS n_last,
       round(regr_slope(n, x) FILTER (x > -10), 3) AS slope,
       round(greatest(0, regr_intercept(n, x - 1) FILTER (x > -10)), 3) AS forecast,
       round(greatest(0, regr_intercept(n, x) FILTER (x < 0)), 3) AS backtest
FROM g GROUP BY origin_code, destination_code
"""


def standardized_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with country codes and uniform reasons instead of raw spellings."""
    records = record_view(raw_records(spark, data_dir))
    out = job_dir(spark, "standardized_records_job", data_dir)
    return standardize(records, read_country_profiles(spark, data_dir), out)[0]


STANDARDIZED_RECORDS_JOB_SQL = f"""
WITH {_LOOKUP_SQL}
SELECT DISTINCT id, o.country_code AS origin, d.country_code AS destination, year,
       {_norm_sql("reason")} AS reason, gdp_origin, gdp_destination,
       CASE WHEN NOT isnan(unemployment_origin) THEN unemployment_origin END AS unemployment_origin,
       CASE WHEN NOT isnan(unemployment_destination) THEN unemployment_destination END AS unemployment_destination,
       CASE WHEN NOT isnan(education_origin) THEN education_origin END AS education_origin,
       CASE WHEN NOT isnan(education_destination) THEN education_destination END AS education_destination,
       population_origin, population_destination
FROM migration_records r LEFT JOIN lookup o ON o.norm = {_norm_sql("r.origin")}
                         LEFT JOIN lookup d ON d.norm = {_norm_sql("r.destination")}
"""


CUBE_COLUMNS = ("origin_region", "destination_region", "year", "reason")


def flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records between regions by year and reason, with all subtotals; the input stays the view ``flow_records``."""
    profiles = read_country_profiles(spark, data_dir)
    records, _ = standardize(record_view(raw_records(spark, data_dir)), profiles, job_dir(spark, "flow_cube", data_dir))
    labelled = records.withColumn("label", success_label(records))
    return label_cube(C.add_regions(labelled, profiles), "flow_records", CUBE_COLUMNS)


_BY_SQL = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_COLUMNS)

FLOW_CUBE_SQL = f"""
WITH s AS ({STANDARDIZED_RECORDS_JOB_SQL}),
     r AS (SELECT o.region AS origin_region, d.region AS destination_region, year, reason,
                  CASE WHEN gdp_destination > 2 * gdp_origin AND unemployment_destination < unemployment_origin
                       THEN 1 ELSE 0 END AS label
           FROM s LEFT JOIN (SELECT DISTINCT country_code, region FROM country_profiles) o ON o.country_code = s.origin
                  LEFT JOIN (SELECT DISTINCT country_code, region FROM country_profiles) d ON d.country_code = s.destination)
SELECT concat_ws(',', {_BY_SQL}) AS by, {", ".join(CUBE_COLUMNS)},
       count(*) AS n, CAST(sum(label) AS BIGINT) AS n_label
FROM r GROUP BY CUBE({", ".join(CUBE_COLUMNS)})
"""


def _standardized(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    records, _ = standardize(record_view(raw_records(spark, data_dir)), read_country_profiles(spark, data_dir), f"{out}/standardized")
    return records


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, typical indicators and net migration rate of each country and year."""
    return P.country_year_panel(_standardized(spark, data_dir, job_dir(spark, "country_year_panel", data_dir)))


_ROLES_SQL = " UNION ALL ".join(
    f"SELECT {role} AS country_code, year, {o} AS o, {1 - o} AS i, "
    + ", ".join(f"{c}_{role} AS {c}" for c in P.INDICATORS)
    + f" FROM s WHERE {role} IS NOT NULL AND year IS NOT NULL"
    for role, o in (("origin", 1), ("destination", 0))
)
_PANEL_SQL = f"""
s AS ({STANDARDIZED_RECORDS_JOB_SQL}),
p AS (SELECT country_code, year, CAST(sum(o) AS BIGINT) AS outbound, CAST(sum(i) AS BIGINT) AS inbound,
             {", ".join(f"quantile_disc({c}, 0.5) AS {c}" for c in P.INDICATORS)}
      FROM ({_ROLES_SQL}) GROUP BY ALL)
"""

COUNTRY_YEAR_PANEL_SQL = f"""
WITH {_PANEL_SQL}
SELECT country_code, year, outbound, inbound, inbound - outbound AS net, gdp, unemployment, education, population,
       CASE WHEN population > 0 THEN 1e6 * (inbound - outbound) / population END AS net_per_million
FROM p
"""


def impute_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized records with missing indicators filled from the same country and year."""
    out = job_dir(spark, "impute_records_job", data_dir)
    return P.impute_records_job(_standardized(spark, data_dir, out), out)[0]


_FILLED = [(f"{c}_{role}", f"{role[0]}.{c}") for c in P.INDICATORS for role in P.ROLES]

IMPUTE_RECORDS_JOB_SQL = f"""
WITH {_PANEL_SQL}
SELECT s.* REPLACE ({", ".join(f"coalesce(s.{c}, {m}) AS {c}" for c, m in _FILLED)}),
       {" + ".join(f"CAST(s.{c} IS NULL AND {m} IS NOT NULL AS INT)" for c, m in _FILLED)} AS n_filled
FROM s LEFT JOIN p o ON o.country_code = s.origin AND o.year = s.year
       LEFT JOIN p d ON d.country_code = s.destination AND d.year = s.year
"""
