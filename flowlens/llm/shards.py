"""Deal documents to shards through a fixed set of virtual slots.

A document's slot depends on its id alone. Which shard holds a slot is
written in a map with versions; keeping shards even means editing that map,
so only the documents of the edited slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.layout import text_column as text_bytes
from flowlens.session import checkpointed
from flowlens.sources.parquet_store import is_stored

SLOTS = 8192
ROW_BYTES = 8


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """(id, size, text_crc32, virtual_slot) of every document.

    ``size`` is the text's bytes plus a fixed part for the row. A missing
    text has no bytes, and the checksum 0 of no bytes.
    """
    return docs.select(
        docs[id_column].alias("id"),
        (text_bytes(docs, text_column) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(docs[text_column]), F.lit(0).cast("long")).alias("text_crc32"),
        F.pmod(F.xxhash64(docs[id_column]), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(measured: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot; never more entries than there are slots."""
    return dict(measured.groupBy("virtual_slot").agg(F.sum("size")).collect())


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map: the largest slot left goes to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for new sizes or more shards, moving few slots.

    Slots leave shards that no longer exist, then the fullest shard gives
    slots to the emptiest until both are within ``tolerance`` of the mean or
    no slot's move would help.
    """
    placed = dict(placed)
    loads = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
    for slot in sorted((s for s, shard in placed.items() if shard >= shards), key=lambda s: -sizes.get(s, 0)):
        placed[slot] = min(loads, key=loads.get)
        loads[placed[slot]] += sizes.get(slot, 0)
    allowed = tolerance * sum(loads.values()) / shards
    held: dict[int, list[int]] = {shard: [] for shard in loads}
    for slot, shard in placed.items():
        held[shard].append(slot)
    while True:
        full, empty = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[full] - loads[empty]
        movable = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if gap <= 2 * allowed or not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[empty].append(slot)
        placed[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def store_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> DataFrame:
    """Add a version of the map to the table at ``path`` and read it back."""
    rows = ",".join(f"({slot},{shard})" for slot, shard in sorted(placed.items()))
    table = spark.sql(f"select {version} as version, * from values {rows} as t(virtual_slot, shard)")
    table.coalesce(1).write.mode("append").parquet(path)
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, shard) of one version; the latest if none is named."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == version).select("virtual_slot", "shard")


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The latest version's number and map, or 0 and no map if none is stored."""
    if not is_stored(spark, path):
        return 0, {}
    version = spark.read.parquet(path).agg(F.max("version")).first()[0]
    return version, dict(load_map(spark, path, version).collect())


def place_documents(measured: DataFrame, placed: DataFrame) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there, gapless from 0.

    Documents are numbered within their virtual slot, after those of the
    shard's lower slots, so no task numbers a whole shard.
    """
    counts = measured.groupBy("virtual_slot").count()
    below = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.join(counts, "virtual_slot").withColumn("first", F.coalesce(F.sum("count").over(below), F.lit(0)))
    order = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    return (
        measured.withColumn("number", F.row_number().over(order) - 1)
        .join(F.broadcast(first.select("virtual_slot", "shard", "first")), "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("number"))
        .drop("number", "first")
    )


def shard_documents(
    docs: DataFrame, shards: int, map_path: str, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS
) -> DataFrame:
    """Deal documents to shards of nearly equal bytes by the slot map at ``map_path``.

    The first run stores version 1 of the map. Later runs edit the latest
    version for the bytes and shards that they find, so few documents move, and
    store the result as the next version if anything changed.

    Returns (id, size, text_crc32, virtual_slot, shard, slot). Rows that
    repeat an id share its virtual slot; a missing id has one as well.
    """
    spark = docs.sparkSession
    measured = checkpointed(measure(docs, id_column, text_column, slots))
    sizes = slot_sizes(measured)
    version, before = latest_map(spark, map_path)
    if version and len(before) != slots:
        raise ValueError(f"the map at {map_path} has {len(before)} slots, not {slots}")
    placed = rebalance(before, sizes, shards) if version else assign_slots(sizes, shards, slots)
    if placed != before:
        version += 1
        store_map(spark, placed, map_path, version)
    return place_documents(measured, load_map(spark, map_path, version))
