"""Mapping raw country spellings to canonical countries.

Raw feeds spell one country in many ways: case, outer spaces, decomposed
accents, or its three-letter code. A spelling maps to the profile whose name,
code or alias has the same normalized form (NFC, trimmed, case folded).

Normalization needs Python's Unicode tables, so it runs as a pandas UDF on
*distinct* spellings only; the number of distinct spellings is tiny next to
the number of rows. Joins against the spelling table are left to AQE, which
broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import qcol
from flowlens.functions.text import normalized_name
from flowlens.session import checkpointed


def spellings(df: DataFrame, cols: tuple[str, ...] = ("origin", "destination")) -> DataFrame:
    """Every non-null value of ``cols`` with its occurrences (one count per
    role a row plays)."""
    values = F.array(*[qcol(c) for c in cols])
    return (
        df.select(F.explode(values).alias("variant"))
        .where(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def name_variants(df: DataFrame, cols: tuple[str, ...] = ("origin", "destination")) -> DataFrame:
    """Distinct raw spellings with their normalized form, occurrences and
    how many distinct spellings share that form."""
    from pyspark.sql import Window

    counted = spellings(df, cols).withColumn("normalized", normalized_name(F.col("variant")))
    return counted.withColumn(
        "n_variants", F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    ).select("normalized", "variant", "n", "n_variants")


def country_lookup(profiles: DataFrame) -> DataFrame:
    """Normalized key -> (country_code, region) from each profile's name,
    code and aliases; the least code wins when keys collide."""
    keys = (
        profiles.select(
            "country_code",
            "region",
            F.explode(
                F.array_union(
                    F.array(F.col("country_name"), F.col("country_code")),
                    F.coalesce(F.col("aliases"), F.array().cast("array<string>")),
                )
            ).alias("key"),
        )
        .where(F.col("key").isNotNull())
        .withColumn("norm", normalized_name(F.col("key")))
    )
    return keys.groupBy("norm").agg(
        F.min(F.struct("country_code", "region")).alias("best")
    ).select("norm", F.col("best.country_code").alias("country_code"), F.col("best.region").alias("region"))


def map_spellings(values: DataFrame, value_col: str, lookup: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``region`` to a table of distinct spellings;
    NULL when the spelling matches no profile."""
    normalized = values.withColumn("_norm", normalized_name(qcol(value_col)))
    return normalized.join(lookup, normalized["_norm"] == lookup["norm"], "left").drop("_norm", "norm")


def map_corridors(
    corridors: DataFrame,
    lookup: DataFrame,
    origin: str = "origin",
    destination: str = "destination",
) -> DataFrame:
    """Add origin/destination code and region to a table keyed by raw
    (origin, destination) spellings.

    Callers pre-aggregate rows to one row per raw corridor first, so the
    mapping joins touch one row per corridor, not one per record.
    """
    names = (
        corridors.select(F.explode(F.array(qcol(origin), qcol(destination))).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .distinct()
    )
    # One small table (one row per distinct spelling) serves both roles.
    mapped = checkpointed(map_spellings(names, "spelling", lookup))
    o = mapped.select(
        F.col("spelling").alias("_o"),
        F.col("country_code").alias("origin_code"),
        F.col("region").alias("origin_region"),
    )
    d = mapped.select(
        F.col("spelling").alias("_d"),
        F.col("country_code").alias("destination_code"),
        F.col("region").alias("destination_region"),
    )
    return (
        corridors.join(o, qcol(origin) == F.col("_o"), "left")
        .join(d, qcol(destination) == F.col("_d"), "left")
        .drop("_o", "_d")
    )


def add_regions(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``origin_region`` and ``destination_region`` to records that hold country codes."""
    for role in ("origin", "destination"):
        regions = profiles.select(F.col("country_code").alias(role), F.col("region").alias(f"{role}_region"))
        records = records.join(regions.dropDuplicates([role]), role, "left")
    return records
