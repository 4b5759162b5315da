"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
The operators here number rows across the whole table while the work
stays spread over the cluster:

* :func:`ordered_index` numbers rows in any total order: a range-partitioned
  sort, one small count per partition, and per-partition offsets.
* :func:`hash_index` numbers rows in a pseudo-random order fixed by a seeded
  hash of their values. The hash's top bits pick one of up to 2**20 buckets
  that are contiguous in hash order; offsets come from the bucket counts and
  each bucket is numbered on its own. Membership and numbering depend only on
  the rows' values and the seed, never on how the input is partitioned.
* :func:`first_by_hash` tells which rows come first in that order. Only the
  bucket that holds the last of them is sorted; no other row moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import qcol
from flowlens.session import checkpointed

MAX_BUCKET_BITS = 20
ROWS_PER_BUCKET = 1 << 13


def ordered_index(df: DataFrame, order: Sequence[Column], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    Each sorted row is stored with its partition id and its position in the
    partition (a table in the shared checkpoint folder), so the counts and
    the numbering read the same fixed values.
    """
    sorted_rows = checkpointed(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    counts = {r["_pid"]: r["count"] for r in sorted_rows.groupBy("_pid").count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), F.col("_pid") + 1)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return sorted_rows.withColumn(name, offset + position + 1).drop("_pid", "_mid")


def order_hash(cols: Sequence[str], seed: int) -> Column:
    """Seeded 64-bit hash of the values of ``cols``."""
    return F.xxhash64(F.lit(int(seed)), *[qcol(c) for c in cols])


def bucket_bits(n: int) -> int:
    if n <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n / ROWS_PER_BUCKET)))


def in_buckets(df: DataFrame, cols: Sequence[str], seed: int, n: int | None) -> DataFrame:
    """Add each row's hash ``_h`` and its bucket ``_b``; buckets follow the order of the hashes."""
    bits = bucket_bits(df.count() if n is None else n)
    return df.withColumn("_h", order_hash(cols, seed)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    )


def bucket_offsets(keyed: DataFrame) -> DataFrame:
    """Per bucket its rows ``_c`` and the rows of all buckets before it, ``_off``."""
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most 2**MAX_BUCKET_BITS rows: a single ordered pass.
    before = F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("_b", "_c", F.coalesce(before, F.lit(0)).alias("_off"))


def place_in_bucket(cols: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy("_b").orderBy("_h", *[qcol(c).asc_nulls_first() for c in cols]))


def hash_index(
    df: DataFrame,
    cols: Sequence[str],
    seed: int = 42,
    name: str = "row_index",
    n: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in the order of ``(hash(seed, cols), cols)``.

    ``cols`` must identify rows uniquely (e.g. all columns of a distinct
    table) so the order is total. ``n`` is the row count if already known.
    """
    keyed = in_buckets(df, cols, seed, n)
    return (
        keyed.join(F.broadcast(bucket_offsets(keyed).drop("_c")), "_b")
        .withColumn(name, F.col("_off") + place_in_bucket(cols))
        .drop("_h", "_b", "_off")
    )


def first_by_hash(
    df: DataFrame,
    cols: Sequence[str],
    first: int,
    seed: int = 42,
    name: str = "is_first",
    n: int | None = None,
) -> DataFrame:
    """Add ``name``: whether :func:`hash_index` numbers the row ``first`` or lower."""
    keyed = in_buckets(df, cols, seed, n)
    last = bucket_offsets(keyed).where((F.col("_off") < first) & (F.col("_off") + F.col("_c") >= first)).first()
    if last is None:
        return df.withColumn(name, F.lit(first > 0))
    whole = keyed.where(F.col("_b") != last["_b"]).withColumn(name, F.col("_b") < last["_b"])
    cut = keyed.where(F.col("_b") == last["_b"]).withColumn(name, place_in_bucket(cols) <= first - last["_off"])
    return whole.unionByName(cut).drop("_h", "_b")
