"""How many records recent years will have once late deliveries are in.

Records of a movement year arrive over the following years. Earlier years
show by how much the records known after some years still grow; a recent
year's count is carried forward by that growth (the chain-ladder method).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import utc_date
from flowlens.schema import RECORD_COLUMNS
from flowlens.sources.parquet_store import write_parquet

LONGEST_LAG = 9


def rows_by_lag(raw: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """(year, lag, n): distinct records by movement year and years until they first arrived.

    Records that arrive before their year, or more than ``longest`` years after it, are left out.
    """
    first = raw.groupBy(*RECORD_COLUMNS).agg(F.min("ingested_at").alias("_first"))
    arrival = first.select("year", F.year(utc_date(F.col("_first"))).cast("long").alias("_arrival"))
    # Compared before it is subtracted, so that no year is too great or too small.
    near = arrival.where(F.col("year").between(F.col("_arrival") - longest, F.col("_arrival")))
    return near.groupBy("year", (F.col("_arrival") - F.col("year")).cast("int").alias("lag")).agg(F.count("*").alias("n"))


def estimate_years(lags: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """Per year its records ``n``, the ``estimate`` of their final number, and how complete they are in per cent.

    The growth from one lag to the next is that of all years old enough to
    show it, taken together; it is 1 if there are none.
    """
    known = [F.coalesce(F.sum(F.when(F.col("lag") <= k, F.col("n"))), F.lit(0)).alias(f"n_{k}") for k in range(longest + 1)]
    years = lags.groupBy("year").agg(*known)
    latest = lags.agg(F.max(F.col("year") + F.col("lag"))).first()[0]
    steps = range(longest)
    old = [F.col("year") <= F.lit(latest) - k - 1 for k in steps]
    sums = years.agg(*(F.sum(F.when(old[k], F.col(f"n_{k + i}"))).alias(f"s_{k}_{i}") for k in steps for i in (0, 1))).first()
    growth = [sums[f"s_{k}_1"] / sums[f"s_{k}_0"] if sums[f"s_{k}_0"] else 1.0 for k in steps]
    ahead = (F.when(F.lit(latest) - F.col("year") <= k, F.lit(growth[k])).otherwise(1.0) for k in steps)
    n = F.col(f"n_{longest}")
    estimated = years.select("year", n.alias("n"), reduce(lambda a, b: a * b, ahead, n.cast("double")).alias("estimate"))
    return estimated.withColumn("pct_complete", 100 * F.col("n") / F.col("estimate"))


def nowcast_job(raw: DataFrame, out: str) -> DataFrame:
    """Store the records per year and lag and the estimates under ``out``,
    replacing earlier copies; return the estimates."""
    lags = write_parquet(rows_by_lag(raw), f"{out}/lags")
    return write_parquet(estimate_years(lags), f"{out}/estimates")
