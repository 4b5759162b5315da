"""How operators deal a corpus out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 4 << 20
BROADCAST_ROWS = 1_000_000


def text_column(docs: DataFrame, text: str) -> F.Column:
    """The column as UTF-8 bytes counted by Spark; missing texts have none."""
    return F.coalesce(F.octet_length(docs[text]), F.lit(0))


def part_count(docs: DataFrame, text: str, part_bytes: int = PART_BYTES) -> int:
    """How many parts of about ``part_bytes`` the texts make.

    There are at least as many as shuffle partitions, so that no task of a
    small input stays without rows.
    """
    total = docs.agg(F.sum(text_column(docs, text).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_bytes))


def without(docs: DataFrame, *names: str) -> DataFrame:
    """The table without columns that a result column of the same name replaces."""
    taken = {n.lower() for n in names}
    return docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in taken])


def small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of a few numbers a row if its rows are few; otherwise a join shuffles."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
