"""The profiling job: every profile table of the clean table, stored.

Each statistic is a single aggregation over the clean table. A dozen of them
read it, so it should be a stored table and not a plan that runs each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.functions.columns import numeric_columns
from flowlens.operators import flows as FL
from flowlens.operators import profile as P
from flowlens.schema import RECORD_SCHEMA
from flowlens.sources.parquet_store import write_parquet

# Correlations leave out the identifier and the year.
NOT_CORRELATED = ("id", "year")


def profile_job(clean: DataFrame, out: str, preview_rows: int = 5) -> DataFrame:
    """Write shape, column profile, reason frequencies, top origins,
    correlations, destination-GDP box and histogram, GDP scatter grid and a
    preview under ``out``; return the per-column moments table (also
    stored)."""
    numeric = numeric_columns(clean)
    tables = {
        "table_shape": P.table_shape(clean),
        "column_profile": P.column_profile(clean, RECORD_SCHEMA),
        "column_sizes": P.column_sizes(clean),
        "reason_counts": P.value_counts(clean, "reason"),
        "top_origins": FL.top_values(clean, "origin", 5),
        "gdp_destination_box": P.box_stats(clean, "gdp_destination"),
        "gdp_destination_histogram": P.histogram(clean, "gdp_destination", 20),
        "gdp_scatter_grid": P.scatter_grid(clean, "gdp_origin", "gdp_destination", "reason", 20),
        "describe": P.describe_columns(clean),
        "preview": clean.limit(preview_rows),
    }
    if len(numeric) >= 2:
        tables["correlation_matrix"] = P.correlation_matrix(
            clean, [c for c in numeric if c not in NOT_CORRELATED]
        )
    for name, table in tables.items():
        write_parquet(table, f"{out}/{name}")
    return write_parquet(P.column_moments(clean, numeric), f"{out}/column_moments")
