"""Pack tokenized documents into sequences of equal capacity.

Texts are cut and counted where they lie. Which sizes share a sequence is
decided on the histogram of sizes alone, which never has more entries than
the capacity. Bin completion fills sequences around the largest size left:
it branches over fillings that no other filling dominates, prunes those that
must waste more than the best one found, and starts from best fit.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tokens import token_ids
from flowlens.session import checkpointed

SLICES = 1024


def pieces_of(folder: str, capacity: int, end_id: int):
    """A task that cuts each text's ids into pieces; only the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            owner: list[int] = []
            for number, ids in enumerate(token_ids(batch.column(1), folder)):
                ids = np.append(ids, end_id).astype("<u4")
                ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end])))
                    owner.append(number)
                    start = end
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32))]
                + [pa.array(np.ascontiguousarray(x)) for x in (start, length, crc)],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def best_fit(counts: np.ndarray, room: int) -> list[int]:
    """Fill ``room`` with the largest size that fits, again and again."""
    filling = []
    left = counts.copy()
    while room > 0 and (fits := np.flatnonzero(left[: room + 1])).size:
        size = int(fits[-1])
        filling.append(size)
        left[size] -= 1
        room -= size
    return filling


def completion(counts: np.ndarray, room: int, most: int = 3, effort: int = 2000) -> list[int]:
    """The sizes that waste least of ``room``, few and large ones first.

    A filling is dominated if one of its sizes could be swapped for a larger
    one that still fits, so the last size of each filling is the largest that
    fits. Branches end where even a full sequence can't beat the incumbent.
    ``effort`` bounds the branches tried; best fit stands if none is better.
    """
    incumbent = best_fit(counts, room)
    waste = room - sum(incumbent)
    sizes = np.flatnonzero(counts[: room + 1])[::-1]
    tried = 0

    def branch(chosen: list[int], left: int, first: int) -> None:
        nonlocal incumbent, waste, tried
        used = {s: chosen.count(s) for s in chosen}
        for at in range(first, len(sizes)):
            size = int(sizes[at])
            # What follows is no larger, so this much room stays empty at least.
            if waste == 0 or tried >= effort or left - size * (most - len(chosen)) >= waste:
                return
            if size > left or counts[size] <= used.get(size, 0):
                continue
            tried += 1
            rest = left - size
            if rest < waste:
                incumbent, waste = [*chosen, size], rest
            if len(chosen) + 1 < most:
                branch([*chosen, size], rest, at)

    if waste:
        branch([], room, 0)
    return incumbent


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How many sequences to fill with which sizes, until no size is left."""
    left = counts.astype(np.int64).copy()
    plan = []
    for size in range(capacity, 0, -1):
        while left[size]:
            left[size] -= 1
            filling = [size, *completion(left, capacity - size)]
            left[size] += 1
            times = min(int(left[s]) // filling.count(s) for s in filling)
            for s in filling:
                left[s] -= times
            plan.append((times, filling))
    return plan


@lru_cache(maxsize=4)
def _places(plan: tuple[tuple[int, tuple[int, ...]], ...]) -> tuple[np.ndarray, ...]:
    """Per run of equal pieces: its key, first sequence and offset.

    The pieces of one size are numbered; each filling takes a run of numbers
    for each place it has for the size.
    """
    given: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for size in filling:
            rows.append(((size << 44) + given.get(size, 0), sequence, offset))
            given[size] = given.get(size, 0) + times
            offset += size
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence.

    A document's ids are those of its text, then ``end_id``. Only a document
    longer than ``capacity`` is cut; all its pieces but the first are full.
    Returns one row per piece: the id column, ``piece``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A missing text counts as empty and takes one place. Repeated
    rows are packed as often as they occur.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = docs.schema[id_column].dataType.simpleString()
    cut = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(
        pieces_of(folder, capacity, end_id), f"id {kind}, piece int, start long, length long, ids_crc32 long"
    )
    pieces = checkpointed(cut.withColumn("slice", F.pmod(F.xxhash64("id", "piece"), F.lit(SLICES))))
    counts = pieces.groupBy("length", "slice").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    plan = tuple((times, tuple(filling)) for times, filling in plan_sequences(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = _places(plan)
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            key = (length << 44) + number
            run = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[run] + key - keys[run]), pa.array(offsets[run])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("length", "slice").orderBy("id", "piece")
    first = counts.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(first, ["length", "slice"]).select(
        "id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first") + F.row_number().over(within) - 1).alias("number"),
    )
    placed = numbered.mapInArrow(
        place,
        f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return placed.withColumnRenamed("id", id_column)
