"""Join documents whose sets of word shingles overlap, and find what is connected.

The join is exact. All shingles have one order, rarest first, and sets as
similar as asked share one within the first few places of both. An index lists
which documents have a shingle in those places. Lists of one document, which is
most of them, are never built: parts of the corpus first tell each other how
many of them have a shingle.

Documents of a list are told apart by a bitmap that bounds how much two sets
differ. What may be similar is compared by full sets. There, index lists are cut
by position, so that all places which can't start a match are skipped at once.
A set's overlaps with all others are derived from those of a very similar set:
only shingles that one of the two lacks are looked up.

Copies take part once, and documents already connected are not compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.components import components
from flowlens.llm.layout import part_count, small, without
from flowlens.llm.near_duplicates import shingle_sets
from flowlens.llm.passages import PART, messages
from flowlens.llm.words import member, mix, repeated, seeds
from flowlens.session import checkpointed

RESULTS = ("n_shingles", "component_id")
KEY_BYTES = 5
LEAST_BITS = 256


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """In how many first places similar sets share a shingle at least."""
    return np.where(n > 0, n + (-percent * n) // 100 + 1, 0)


def flat_sets(column: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes, and per shingle the number of its text and its hash."""
    sets = shingle_sets(column, length)
    sizes = np.array([len(s) for s in sets], np.int64)
    return sizes, np.repeat(np.arange(len(sets)), sizes), np.concatenate([np.zeros(0, np.uint64), *sets])


def asked_keys(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in the order in which their buckets get them, and the buckets."""
    keys = np.unique(hashes)
    bucket = (keys >> np.uint64(8 * KEY_BYTES)) % np.uint64(parts)
    order = np.argsort(bucket, kind="stable")
    return keys[order], bucket[order]


def bitmaps(sizes: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """Per set a bitmap in which every shingle flips one bit.

    Two bitmaps differ in as many bits as the sets in shingles at most. They
    have about a bit per shingle; folding the longer one makes lengths equal.
    """
    bits = np.maximum(LEAST_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(bits)])
    at = first[owner] + (hashes & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=first[-1]) & 1).astype(np.uint8), bitorder="little")
    return [packed[a // 8 : b // 8].tobytes() for a, b in zip(first, first[1:])]


def may_be_similar(maps: list[bytes], size: np.ndarray, known: np.ndarray, percent: int) -> np.ndarray:
    """Per document of a list the number of its cluster of possibly similar ones.

    Documents with equal numbers in ``known`` are not compared.
    """
    cluster = np.arange(len(size))
    width = np.array([len(m) for m in maps])
    for w in np.unique(width):
        here = np.flatnonzero((width == w) | (width == 2 * w))
        rows = [np.frombuffer(maps[i], np.uint64) for i in here]
        table = np.stack([r if len(r) * 8 == w else r[: len(r) // 2] ^ r[len(r) // 2 :] for r in rows])
        folded = width[here] > w
        for i in range(len(here) - 1):
            a, rest = here[i], here[i + 1 :]
            total = size[rest] + size[a]
            fits = (cluster[rest] != cluster[a]) & (known[rest] != known[a]) & ~(folded[i] & folded[i + 1 :])
            fits &= 100 * np.minimum(size[rest], size[a]) >= percent * np.maximum(size[rest], size[a])
            at = np.flatnonzero(fits)
            differ = np.bitwise_count(table[i + 1 + at] ^ table[i]).sum(axis=1, dtype=np.int64)
            at = at[(100 + percent) * differ <= (100 - percent) * total[at]]
            if len(at):
                cluster[member(cluster, np.unique(cluster[rest[at]]))] = cluster[a]
    return cluster


class LocalIndex:
    """Index lists over the sets of one cluster."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.size)
        _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.lexsort((token, holders[token], owner))
        ends = np.cumsum(self.size)
        place = np.arange(len(order)) - np.repeat(ends - self.size, self.size)
        prefix = prefix_length(self.size, percent)
        self.tokens = np.split(token[order], ends[:-1])  # rarest first
        self.prefixes = [t[:p] for t, p in zip(self.tokens, prefix)]
        # Every list starts with the documents that have the shingle in a first place.
        late = place >= prefix[owner]
        by_list = np.lexsort((late, token[order]))
        self.holders = owner[by_list]
        self.first = np.concatenate([[0], np.cumsum(holders)])
        self.cut = self.first[:-1] + np.bincount(token[order][~late], minlength=len(holders))

    def entries(self, tokens: np.ndarray, until: np.ndarray) -> np.ndarray:
        """The documents in the lists of these shingles, each list up to its bound."""
        first, length = self.first[tokens], until[tokens] - self.first[tokens]
        skip = np.cumsum(length) - length
        return self.holders[np.repeat(first - skip, length) + np.arange(length.sum())]

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.entries(tokens, self.first[1:]), minlength=len(self.size))


def connect(sets: list[np.ndarray], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect."""
    index = LocalIndex(sets, percent)
    group = np.unique(known, return_inverse=True)[1]
    model, shared = np.full(len(sets), -1), np.zeros(len(sets), np.int64)
    overlaps: dict[int, np.ndarray] = {}
    links = []
    for i, tokens in enumerate(index.tokens):
        if (group == group[i]).all():
            break
        near = np.unique(index.entries(index.prefixes[i], index.cut))
        near = near[group[near] != group[i]]
        if not len(near):
            continue
        like = model[i]
        if like >= 0 and 4 * (index.size[i] + index.size[like] - 2 * shared[i]) < index.size[i]:
            more = np.setdiff1d(tokens, index.tokens[like], assume_unique=True)
            less = np.setdiff1d(index.tokens[like], tokens, assume_unique=True)
            overlaps[i] = overlaps[like] + index.overlaps(more) - index.overlaps(less)
        else:
            overlaps[i] = index.overlaps(tokens)
        closer = overlaps[i] > shared
        model[closer], shared[closer] = i, overlaps[i][closer]
        both = overlaps[i][near]
        for j in near[100 * both >= percent * (index.size[i] + index.size[near] - both)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def by_node(rows: pa.Table) -> list[np.ndarray]:
    """Row numbers of every node."""
    node = rows["node"].to_numpy()
    order = np.argsort(node, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(node[order])) + 1) if len(order) else []


def divide(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Replace nodes by their clusters of two or more; equal clusters get equal numbers."""

    def clusters(rows: pa.Table) -> pa.Table:
        ids, known, size = (rows[c].to_numpy() for c in ("id", "component", "n_shingles"))
        maps = rows["bits"].to_pylist()
        cluster, first = np.zeros(len(ids), np.int64), 0
        for members in by_node(rows):
            found = may_be_similar([maps[m] for m in members], size[members], known[members], percent)
            cluster[members] = first + found
            first += len(members)
        number = np.zeros(first, np.uint64)
        np.bitwise_xor.at(number, cluster, mix(ids.view(np.uint64) + seeds(1, 15)[0]))
        several = np.bincount(cluster, minlength=first)[cluster] > 1
        return pa.table(
            {"node": number[cluster].view(np.int64)[several], "id": ids[several], "component": known[several]}
        )

    return clusters


def compare(length: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def links(rows: pa.Table) -> pa.Table:
        ids, known = rows["id"].to_numpy(), rows["component"].to_numpy()
        sets = shingle_sets(rows["text"], length)
        found = []
        for members in by_node(rows):
            pairs = connect([sets[m] for m in members], known[members], percent)
            found += [(ids[members[a]], ids[members[b]]) for a, b in pairs]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links


def one_text_each(rows: pa.Table) -> pa.Table:
    """Of rows that repeat an id, the one whose text comes last in order."""
    if pc.count_distinct(rows["id"]).as_py() == len(rows):
        return rows
    rows = rows.sort_by([("id", "ascending"), ("text", "descending")])
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])


def describe_sets(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Each document's set size, key and bitmap, and its rarest shingles that others may have.

    ``texts`` has (id, text) rows.
    """
    parts = part_count(texts, "text")
    dealt = texts.withColumn(PART, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        keys, bucket = asked_keys(flat_sets(one_text_each(rows)["text"], length)[2], parts)
        short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        return messages(key[0].as_py(), bucket, keys=short)

    def count_holders(rows: pa.Table) -> pa.Table:
        """Answer with the number of parts that have each key, as eighths of its logarithm."""
        sent = rows["keys"].to_pylist()
        short = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, KEY_BYTES)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, :KEY_BYTES] = short
        _, same, holders = np.unique(keys.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
        spread = np.ceil(8 * np.log2(holders)).astype(np.uint8)[same]
        ends = np.cumsum([len(x) // KEY_BYTES for x in sent])[:-1]
        answers = pa.array([x.tobytes() for x in np.split(spread, ends)], pa.binary())
        return pa.table({"bucket": rows["bucket"], "part": rows["part"], "spread": answers})

    def describe(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = one_text_each(rows)
        sizes, owner, hashes = flat_sets(rows["text"], length)
        keys, _ = asked_keys(hashes, parts)
        spread = np.frombuffer(b"".join(answers.sort_by("bucket")["spread"].to_pylist()), np.uint8)
        by_key = np.argsort(keys)
        spread = spread[by_key][np.searchsorted(keys[by_key], hashes)]
        order = np.lexsort((hashes, spread, owner))
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(order)) - np.repeat(first, sizes)
        shared = (spread > 0) | member(hashes, repeated(hashes))
        chosen = (place < prefix_length(sizes, percent)[owner]) & shared[order]
        counts = np.bincount(owner[chosen], minlength=len(sizes))
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        set_keys = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
        for stream, out in enumerate(set_keys):
            np.bitwise_xor.at(out, owner, mix(hashes * seeds(2, 16)[stream]))
        return pa.table(
            {
                "id": rows["id"],
                "n_shingles": sizes,
                "key_a": set_keys[0].view(np.int64),
                "key_b": set_keys[1].view(np.int64),
                "bits": pa.array([b if c else None for b, c in zip(bitmaps(sizes, owner, hashes), counts)], pa.binary()),
                "tokens": pa.ListArray.from_arrays(offsets, hashes[order][chosen].view(np.int64)),
                "places": pa.ListArray.from_arrays(offsets, place[chosen].astype(np.int32)),
            }
        )

    asked = dealt.groupBy(PART).applyInArrow(ask, "bucket int, part int, keys binary")
    answers = asked.groupBy("bucket").applyInArrow(count_holders, "bucket int, part int, spread binary")
    return (
        dealt.groupBy(PART)
        .cogroup(answers.groupBy("part"))
        .applyInArrow(
            describe,
            "id long, n_shingles long, key_a long, key_b long, bits binary, tokens array<long>, places array<int>",
        )
    )


def deal_out(lists: DataFrame, most: int) -> DataFrame:
    """Deal the (node, n, id, place) rows of long lists to several nodes with common pivots.

    Pivots are documents that have the fewest rarer shingles: of many versions
    of a text, the one that the others come from.
    """
    at_place = lists.groupBy("node", "place").agg(F.count("*").alias("here"))
    before = F.sum("here").over(Window.partitionBy("node").orderBy("place")) - F.col("here")
    at_place = at_place.withColumn("before", before)
    groups = F.ceil(F.col("n") * 2 / most)
    chance = (most // 4 - F.col("before")) / F.col("here")
    pivot = F.pmod(F.xxhash64("node", "id"), F.lit(1 << 20)) / (1 << 20) < chance
    own = F.array(F.pmod(F.xxhash64("id", "node"), groups))
    target = F.when(pivot, F.sequence(F.lit(0).cast("long"), groups - 1)).otherwise(own)
    dealt = lists.join(at_place.where(F.col("before") < most // 4), ["node", "place"], "left")
    return dealt.withColumn("group", F.explode(target)).select(F.xxhash64("node", "group").alias("node"), "id")


def nodes_apart(lists: DataFrame, most: int) -> DataFrame:
    """(node, id, component) rows that compare what long lists have left apart.

    ``lists`` has (node, id, component) rows. Blocks of documents outside a
    list's largest component meet all blocks of the list, so no pair is left out.
    """
    nodes = (
        lists.groupBy("node", "component")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("who"))
        .groupBy("node")
        .agg(
            F.sum("n").alias("n"),
            F.max("n").alias("largest"),
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.expr("bit_xor(who)").alias("who"),
        )
        .where("largest < n")
        .dropDuplicates(["n", "who"])
    )
    blocks = F.ceil(F.col("n") * 2 / most)
    apart = F.ceil((F.col("n") - F.col("largest")) * 2 / most)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), apart - 1), lambda i: F.struct(i.alias("a"), F.col("b").alias("b")))
    as_apart = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda i: F.struct(F.pmod(F.xxhash64("node", "id"), apart).alias("a"), i.alias("b")),
    )
    met = F.when(F.col("component") == F.col("main"), pairs).otherwise(F.array_union(pairs, as_apart))
    return (
        lists.join(nodes, "node")
        .withColumn("b", F.pmod(F.xxhash64("id", "node"), blocks))
        .withColumn("met", F.explode(met))
        .select(F.xxhash64("node", "met.a", "met.b").alias("node"), "id", "component")
    )


def join_sets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 4,
    percent: int = 85,
    node_size: int = 1024,
) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns the rows of ``docs`` with ``n_shingles`` and ``component_id``, the
    smallest id that links reach, itself included; input columns of these names
    are replaced. A text with fewer than ``shingle`` words is one shingle. A text
    that is missing or has no words is linked with nothing. Ids must be whole
    numbers. Rows that repeat an id count as one document, with the text that comes
    last in order; rows without an id have neither result.

    Index lists of more than ``node_size`` documents are compared in blocks;
    the result is the same.
    """
    spark = docs.sparkSession
    docs = without(docs, *RESULTS)
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).where("id is not null")
    described = checkpointed(describe_sets(texts, shingle, percent))
    same_set = ["key_a", "key_b", "n_shingles"]
    classes = described.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("class_id"))
    classed = checkpointed(
        described.select("id", *same_set).join(classes, same_set, "left").select("id", "n_shingles", "class_id")
    )
    firsts = classed.where("id = class_id").select("id")
    sets = described.where("size(tokens) > 0").join(firsts, "id", "left_semi")
    sets = checkpointed(sets.select("id", "n_shingles", "bits", "tokens", "places"))

    entries = sets.select("id", F.explode(F.arrays_zip("tokens", "places")).alias("entry"))
    entries = entries.select(F.col("entry.tokens").alias("node"), "id", F.col("entry.places").alias("place"))
    lists = entries.groupBy("node").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("who"))
    lists = lists.where("n > 1").groupBy("n", "who").agg(F.min("node").alias("node")).drop("who")
    entries = checkpointed(entries.join(lists, "node"))
    long_lists = entries.where(F.col("n") > node_size)
    crowded = not long_lists.isEmpty()

    def in_shards(rows: DataFrame, shards: int):
        """Group whole nodes, in ``shards`` groups or one per shuffle partition."""
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards)
        return rows.withColumn("shard", F.pmod("node", F.lit(shards))).groupBy("shard")

    def links(nodes: DataFrame) -> DataFrame:
        nodes = checkpointed(nodes)
        mapped = nodes.join(sets.select("id", "n_shingles", "bits"), "id")
        clusters = in_shards(mapped, nodes.count() // 20000).applyInArrow(
            divide(percent), "node long, id long, component long"
        )
        clusters = checkpointed(clusters.distinct())
        wanted = small(checkpointed(clusters.select("id").distinct()))  # spares most texts the shuffle
        wanted = texts.join(wanted, "id", "left_semi").groupBy("id").agg(F.max("text").alias("text"))
        return in_shards(clusters.join(wanted, "id"), clusters.count() // 2000).applyInArrow(
            compare(shingle, percent), "a long, b long"
        )

    nodes = entries.where(F.col("n") <= node_size).select("node", "id")
    if crowded:
        nodes = nodes.union(deal_out(long_lists, node_size))
    reached = components(links(nodes.withColumn("component", F.col("id"))))
    if crowded:
        apart = long_lists.join(reached.withColumnRenamed("node", "id"), "id", "left")
        apart = checkpointed(apart.select("node", "id", F.coalesce("component", "id").alias("component")))
        reached = components(reached.union(links(nodes_apart(apart, node_size))))
    result = classed.join(reached, classed["class_id"] == reached["node"], "left").select(
        F.col("id").alias("__id"), "n_shingles", F.coalesce("component", "class_id", "id").alias("component_id")
    )
    return docs.join(result, docs[id_column].cast("long") == result["__id"], "left").drop("__id")
