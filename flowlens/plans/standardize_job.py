"""The standardizing job: one spelling per country and reason.

Analyses that group by country or reason need one value for each. Raw rows
get country codes and uniform reasons; copies that differed only in spelling
become one record. Names that match no country are stored with their counts,
so that missing aliases can be added to the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import normalized_name
from flowlens.operators.countries import country_lookup, map_spellings, spellings
from flowlens.schema import RECORD_SCHEMA
from flowlens.session import checkpointed
from flowlens.sources.parquet_store import write_parquet


def standardized_records_job(records: DataFrame, profiles: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Store the distinct standardized records and the (spelling, n) rows of
    unknown countries under ``out``, replacing earlier copies; return both."""
    countries = checkpointed(map_spellings(spellings(records), "variant", country_lookup(profiles)))
    reasons = records.select("reason").where("reason is not null").distinct()
    reasons = checkpointed(reasons.withColumn("uniform", normalized_name("reason")))
    rows = records
    for column, names, spelling, value in (
        ("origin", countries, "variant", "country_code"),
        ("destination", countries, "variant", "country_code"),
        ("reason", reasons, "reason", "uniform"),
    ):
        names = names.select(F.col(spelling).alias(column), F.col(value).alias(f"_{column}"))
        rows = rows.join(names, column, "left").drop(column).withColumnRenamed(f"_{column}", column)
    columns = [
        F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in RECORD_SCHEMA.fields
    ]
    unknown = countries.where("country_code is null").select(F.col("variant").alias("spelling"), "n")
    return (
        write_parquet(rows.select(*columns).distinct(), f"{out}/records"),
        write_parquet(unknown, f"{out}/unknown_countries"),
    )
