"""Mine hard negatives: rows of other labels that score almost like a positive.

Anchors meet all candidates in blocks. Within a block, a spanning tree links
each anchor with a near one. If a parent's score for a candidate is known, the
child's differs by the length of the edge times the candidate's norm at most.
Only candidates whose bounds overlap a window of wanted scores are scored.

The first pass finds each anchor's positives among its own label. Their scores
give the windows in which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import checkpointed

# Anchors per tree; candidates scored at once, fewer at first to learn what good scores are.
TREE, SLICE, FIRST_SLICE = 256, 8192, 128
# Entries of the vectors of a block on either side.
BLOCK = 1 << 21
# Whole numbers up to here are exact in single and double precision.
EXACT_SINGLE, EXACT = 1 << 24, 1 << 53


class Rows(NamedTuple):
    """Vectors with their ids, labels and norms."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @staticmethod
    def of(table: pa.Table, dims: int) -> Rows:
        column = table["vector"].combine_chunks()
        lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
        vectors = np.zeros((len(table), dims))
        vectors[np.arange(dims) < lengths[:, None]] = values
        norms = np.sqrt((vectors**2).sum(axis=1))
        return Rows(table["id"].to_numpy(), table["label"].to_numpy(), vectors, norms)

    def take(self, chosen: np.ndarray | slice) -> Rows:
        return Rows(*(x[chosen] for x in self))


def spanning_tree(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A minimum spanning tree by levels: nodes, their parents and the edges' lengths."""
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    nearest, parent, level = np.full(n, np.inf), np.full(n, -1), np.zeros(n, int)
    left = np.ones(n, bool)
    at = 0
    for _ in range(n):
        left[at] = False
        if parent[at] >= 0:
            level[at] = level[parent[at]] + 1
        distance = np.maximum(squares + squares[at] - 2 * vectors @ vectors[at], 0)
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(left, nearest, np.inf)))
    levels = [np.flatnonzero(level == depth) for depth in range(level.max(initial=0) + 1)]
    return [(nodes, parent[nodes], np.sqrt(nearest[nodes])) for nodes in levels]


class Best:
    """For each anchor and window, the candidates found with the highest scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int) -> None:
        self.low, self.high, self.most = low.copy(), high, most
        self.found = np.zeros((0, 4), np.int64)

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Candidates may be added once; windows shrink to what can still enter."""
        rows = [self.found]
        for window in range(self.low.shape[1]):
            inside = (scores >= self.low[anchor, window]) & (scores <= self.high[anchor, window])
            some = np.full(int(inside.sum()), window)
            rows.append(np.stack([anchor[inside], some, scores[inside].astype(np.int64), ids[inside]], axis=1))
        rows = np.concatenate(rows)
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        slot = rows[:, 0] * self.low.shape[1] + rows[:, 1]
        rank = np.arange(len(rows)) - np.searchsorted(slot, slot)
        self.found = rows[rank < self.most]
        last = rows[rank == self.most - 1]
        self.low[last[:, 0], last[:, 1]] = last[:, 2]


def search(anchors: Rows, candidates: Rows, low: np.ndarray, high: np.ndarray, most: int, same: bool) -> np.ndarray:
    """(anchor, window, score, id) of the best candidates in each anchor's windows.

    ``same`` looks among rows of the anchor's label except itself, otherwise
    among those of other labels. Windows have a row per anchor.
    """
    found = [np.zeros((0, 4), np.int64)]
    for first in range(0, len(anchors.ids), TREE):
        part = slice(first, first + TREE)
        best = search_tree(anchors.take(part), candidates, Best(low[part], high[part], most), same)
        found.append(best + [first, 0, 0, 0])
    return np.concatenate(found)


def search_tree(anchors: Rows, candidates: Rows, best: Best, same: bool) -> np.ndarray:
    # Norms bound every partial sum of a product, so smaller ones are exact in single precision.
    largest = anchors.norms.max(initial=0) * candidates.norms.max(initial=0)
    kind = np.float32 if largest < EXACT_SINGLE else np.float64
    slack = kind(1e-4 * largest)  # covers the rounding of bounds
    queries = anchors.vectors.astype(kind)
    levels = spanning_tree(anchors.vectors)
    edges = [0, *range(FIRST_SLICE, len(candidates.ids), SLICE), len(candidates.ids)]
    for start, stop in zip(edges, edges[1:]):
        part = candidates.take(slice(start, stop))
        vectors, norms = part.vectors.T.astype(kind), part.norms.astype(kind)
        least = np.empty((len(queries), len(norms)), kind)
        greatest = np.empty_like(least)
        for nodes, parents, lengths in levels:
            lowest = best.low[nodes].min(axis=1).astype(kind)[:, None]
            highest = best.high[nodes].max(axis=1).astype(kind)[:, None]
            columns = np.arange(len(norms))
            if parents[0] >= 0:
                reach = lengths.astype(kind)[:, None] * norms + slack
                least[nodes], greatest[nodes] = least[parents] - reach, greatest[parents] + reach
                columns = np.flatnonzero(((greatest[nodes] >= lowest) & (least[nodes] <= highest)).any(axis=0))
            scores = queries[nodes] @ vectors[:, columns]
            least[np.ix_(nodes, columns)] = greatest[np.ix_(nodes, columns)] = scores
            node, column = np.nonzero((scores >= lowest) & (scores <= highest))
            anchor, candidate = nodes[node], columns[column]
            alike = anchors.labels[anchor] == part.labels[candidate]
            fits = alike & (anchors.ids[anchor] != part.ids[candidate]) if same else ~alike
            best.add(anchor[fits], part.ids[candidate[fits]], scores[node[fits], column[fits]])
    return best.found


def first_ranks(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Rank each key's (score, id) rows by falling score and rising id."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_negatives(
    table: DataFrame,
    is_anchor: F.Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Find rows of other labels that score up to as high as an anchor's positives.

    Vectors are rounded down to steps of 1 / ``scale``; a score is their inner
    product in steps. An anchor's positives are the ``positives`` best rows of
    its label besides itself. For each of them come the ``negatives`` best rows
    of other labels with at least ``percent`` % of its score and at most all of
    it. Ties go to smaller ids. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on the columns of ``table``. Rows without id, label or
    vector, and those whose vector has an entry that is missing or not finite,
    take no part. Of rows that repeat an id, the one with the smallest label and
    vector counts. Shorter vectors are filled up with zeros. Norms in steps must
    stay below 2**26, so that scores are exact.
    """
    finite = F.forall(vector_column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = table.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    first = F.min(F.struct("label", "vector", "is_anchor")).alias("first")
    rows = checkpointed(usable.groupBy("id").agg(first).select("id", "first.*"))
    count, dims, norm = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c * c))
    ).first()
    if norm and norm > EXACT:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")
    dims = dims or 0
    anchors = rows.where("is_anchor").drop("is_anchor")
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * dims // BLOCK)
    anchor_blocks = anchors.count() * dims // BLOCK + 1

    def place(count: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def meet(queries: DataFrame, search_block: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Bring every block of anchors together with every block of candidates."""
        own = queries.withColumn("q", place(anchor_blocks)).withColumn("c", every(blocks))
        others = rows.drop("is_anchor").withColumn("c", place(blocks)).withColumn("q", every(anchor_blocks))
        return own.groupBy("q", "c").cogroup(others.groupBy("q", "c")).applyInArrow(search_block, schema)

    def find_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        asking, candidates = Rows.of(own, dims), Rows.of(others, dims)
        found = []
        for label in np.unique(asking.labels):
            some = asking.take(asking.labels == label)
            top = np.full((len(some.ids), 1), np.inf)
            best = search(some, candidates.take(candidates.labels == label), -top, top, positives, same=True)
            best[:, 0] = some.ids[best[:, 0]]
            found.append(best)
        found = np.concatenate([np.zeros((0, 4), np.int64), *found])
        return pa.table({"anchor": found[:, 0], "score": found[:, 2], "id": found[:, 3]})

    def find_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        asking = Rows.of(own, dims)
        low, high = np.full((2, len(own), positives), [[[np.inf]], [[-np.inf]]])
        for i, scores in enumerate(own["scores"].to_pylist()):
            high[i, : len(scores)] = scores
            low[i, : len(scores)] = [-(-score * percent // 100) for score in scores]
        found = search(asking, Rows.of(others, dims), low, high, negatives, same=False)
        top = high[found[:, 0], found[:, 1]].astype(np.int64)
        return pa.table({"anchor": asking.ids[found[:, 0]], "top": top, "score": found[:, 2], "id": found[:, 3]})

    best = meet(anchors, find_positives, "anchor long, score long, id long")
    best = checkpointed(first_ranks(best, ["anchor"], positives))
    windows = best.groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("scores"))
    asking = checkpointed(anchors.join(windows.withColumnRenamed("anchor", "id"), "id"))
    near = meet(asking, find_negatives, "anchor long, top long, score long, id long")
    near = first_ranks(near, ["anchor", "top"], negatives)
    best = best.select("anchor", F.col("score").alias("top"), F.col("id").alias("positive_id"))
    return near.join(best, ["anchor", "top"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        F.col("top").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
