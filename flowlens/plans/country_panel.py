"""Country indicators per year, and records completed from them.

Both take standardized records, where countries are codes and NaN is NULL.
A country's indicators stand in its records twice, under ``_origin`` and
under ``_destination``; here each record gives one row for either role.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.distributions import group_medians
from flowlens.sources.parquet_store import write_parquet

INDICATORS = ("gdp", "unemployment", "education", "population")
ROLES = ("origin", "destination")


def country_roles(records: DataFrame) -> DataFrame:
    """(country_code, year, role, indicators) for each known country of a record with a year."""
    sides = [
        F.struct(F.col(role).alias("country_code"), "year", F.lit(role).alias("role"), *(F.col(f"{i}_{role}").alias(i) for i in INDICATORS))
        for role in ROLES
    ]
    return records.select(F.inline(F.array(*sides))).where("country_code is not null and year is not null")


def country_year_panel(records: DataFrame) -> DataFrame:
    """Per country and year: outbound, inbound and net records, median
    indicators, and net migration per million inhabitants (NULL without
    a population above 0)."""
    roles = country_roles(records)
    keys = ["country_code", "year"]
    flows = roles.groupBy(*keys).agg(
        F.count_if(F.col("role") == "origin").alias("outbound"), F.count_if(F.col("role") == "destination").alias("inbound")
    )
    panel = flows.withColumn("net", F.col("inbound") - F.col("outbound")).join(group_medians(roles, keys, INDICATORS), keys, "left")
    rate = F.when(F.col("population") > 0, F.lit(1e6) * F.col("net") / F.col("population"))
    return panel.select(*keys, "outbound", "inbound", "net", *INDICATORS, rate.alias("net_per_million"))


def impute_records_job(records: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Fill missing indicators with the country's median of that year.

    Stores the completed records, with ``n_filled`` values filled in each, and
    a table of missing, filled and still missing values per column under
    ``out``, replacing earlier copies; returns both. A value stays missing if
    the country or year is unknown, or no record of that year gives one.
    ``records`` is read several times and should be a stored table.
    """
    medians = group_medians(country_roles(records), ["country_code", "year"], INDICATORS)
    medians = write_parquet(medians, f"{out}/medians")
    rows, filled = records, []
    for role in ROLES:
        names = {i: f"_{i}_{role}" for i in INDICATORS}
        known = medians.select(F.col("country_code").alias(role), "year", *(F.col(i).alias(n) for i, n in names.items()))
        rows = rows.join(known, [role, "year"], "left")
        filled += [(f"{i}_{role}", n) for i, n in names.items()]
    used = [(F.col(c).isNull() & F.col(n).isNotNull()).cast("int") for c, n in filled]
    values = {c: F.coalesce(c, n).alias(c) for c, n in filled}
    rows = rows.select(*(values.get(c, F.col(c)) for c in records.columns), reduce(lambda a, b: a + b, used).alias("n_filled"))
    complete = write_parquet(rows, f"{out}/records")
    return complete, write_parquet(_missing_values(records, complete, list(values)), f"{out}/columns")


def _missing_values(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Per column the values missing before, those filled, and those still missing."""

    def missing(df: DataFrame, name: str) -> DataFrame:
        counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
        return counts.unpivot([], columns, "column_name", name)

    both = missing(before, "n_missing").join(missing(after, "n_left"), "column_name")
    return both.select("column_name", "n_missing", (F.col("n_missing") - F.col("n_left")).alias("n_filled"), "n_left")
