"""Find near-duplicate documents by a chosen-path similarity join.

A document is its set of word shingles, and a row of minwise tokens stands
for the set. Starting from a few independent trees, every node picks some
positions of that row and hands each document on to the child that its token
there names. Similar documents share most tokens and keep meeting; others
part. A node with few documents compares them all: first by one byte of each
token, which leaves small clusters of likely duplicates, then by full sets.
Most nodes find the same clusters, so a text is sent to few places.

Documents with equal sets take part as one, so copies cost nothing. A node
never sends out its pairs, only as many links as join what belongs together.

Where very many documents are nearly alike, no choice divides them. Comparing
each with a few common ones connects most. What is still apart meets all others
that agree with it in several tokens at once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flowlens.llm.components import components
from flowlens.llm.layout import small, without
from flowlens.llm.words import LOWER_ASCII, Texts, mix, range_hashes, seeds, slices, split_words
from flowlens.session import checkpointed

TOKENS = 64
# Below the roots: more children than one over the similarity, so that pairs survive.
FURTHER_BRANCHES = 2
# In how many of its crowds a document is dealt out; a second look at all crowds finds what that leaves apart.
CROWDS_EACH = 3
# In that second look: how often documents choose again, and how many tokens at once.
CROWD_CHOICES = 24
CROWD_TOKENS = 6
RESULTS = ("n_shingles", "component_id", "kept")


def shingle_sets(column: pa.Array | pa.ChunkedArray, length: int) -> list[np.ndarray]:
    """Per text the ordered distinct hashes of its ``length``-word shingles.

    Letters A-Z count as small ones. A shorter text is one shingle; a text
    without words has none.
    """
    texts = Texts.of(column)
    texts = texts._replace(data=LOWER_ASCII[texts.data])
    words = split_words(texts)
    values = range_hashes(texts.data, words.start, words.end)
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    ends = np.cumsum(shingles)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - shingles, shingles)
    start = np.repeat(words.first[:-1], shingles) + place
    stop = np.minimum(start + length, np.repeat(words.first[1:], shingles))
    hashes = range_hashes(values, start, stop, 5)
    return [np.unique(x) for x in np.split(hashes, ends[:-1])] if len(ends) else []


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders, the top bits of the set's first shingle."""
    return ((shingles[None, :] * seeds(TOKENS, 6)[:, None]).min(axis=1) >> np.uint64(32)).astype(np.uint32)


def least_agreement(percent: int) -> float:
    """How many tokens sets of that similarity share at least, but for chances below 1e-7."""
    return TOKENS * (percent / 100 - 0.3)


def describe_sets(length: int):
    def describe(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            sets = shingle_sets(batch.column(1), length)
            tokens = [minwise_tokens(s).view(np.int32) if len(s) else None for s in sets]
            sketches = [None if t is None else t.astype(np.uint8).tobytes() for t in tokens]
            keys = [int(np.bitwise_xor.reduce(s * seeds(1, 7)[0] ^ (s >> np.uint64(29)))) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(tokens, pa.list_(pa.int32())),
                    pa.array(sketches, pa.binary()),
                ],
                ["id", "n_shingles", "set_key", "tokens", "sketch"],
            )

    return describe


def hand_on(members: DataFrame, branches: int) -> DataFrame:
    """Send each (node, n, id, tokens) row to ``branches`` children of its node.

    A child's rows name the size of the node ``above``.
    """
    at = F.expr(f"cast(pmod(pmod(node, {TOKENS}) * {branches} + branch, {TOKENS}) as int)")
    return (
        members.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))))
        .withColumn("at", at)
        .select(F.xxhash64("node", "at", F.get("tokens", F.col("at"))).alias("node"), "id", F.col("n").alias("above"))
    )


def small_nodes(
    sets: DataFrame, node_size: int, trees: int, branches: int, depth: int
) -> tuple[DataFrame, DataFrame | None]:
    """(node, id) rows of the nodes to compare: two to ``node_size`` documents each.

    Larger nodes choose again. Where a choice hardly divides a node, or after
    ``depth`` choices, its documents are a crowd. Crowds are dealt to several
    nodes each, and some documents, the pivots, go to every one, which connects what
    is alike. The ids of all crowds are returned too, if there are any.
    """
    roots = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long")))
    members = sets.select("id", "tokens", F.lit(None).cast("long").alias("n"), roots.alias("node"))
    found, crowds = [], []
    for level in range(depth):
        children = checkpointed(hand_on(members, FURTHER_BRANCHES if level else branches))
        sizes = checkpointed(
            children.groupBy("node")
            .agg(F.count("*").alias("n"), F.max("above").alias("above"), F.expr("bit_xor(xxhash64(id))").alias("who"))
            .where("n > 1")
            .groupBy("n", "who")  # nodes with the same documents need one comparison
            .agg(F.min("node").alias("node"), F.max("above").alias("above"))
        )
        rows = children.select("node", "id")
        fits = F.col("n") <= node_size
        alike = F.lit(True) if level == depth - 1 else F.coalesce(F.col("n") * 2 > F.col("above"), F.lit(False))
        found.append(rows.join(sizes.where(fits).select("node"), "node"))
        if sizes.where(~fits).isEmpty():
            break
        crowds.append(rows.join(sizes.where(~fits & alike).select("node", "n"), "node"))
        members = rows.join(sizes.where(~fits & ~alike).select("node", "n"), "node").join(
            sets.select("id", "tokens"), "id"
        )
    if crowds:
        largest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "node"))
        crowd = reduce(DataFrame.unionByName, crowds).withColumn("rank", largest)
        crowd = checkpointed(crowd.where(F.col("rank") <= CROWDS_EACH).drop("rank"))
        if not crowd.isEmpty():
            nodes = reduce(DataFrame.unionByName, [*found, deal_out(crowd, node_size)])
            return nodes, checkpointed(crowd.select("id").distinct())
    return reduce(DataFrame.unionByName, found), None


def deal_out(crowd: DataFrame, node_size: int) -> DataFrame:
    """Deal the (node, n, id) rows of crowded nodes to nodes with common pivots."""
    groups = F.ceil(F.col("n") * 2 / node_size)
    pivot = F.pmod(F.xxhash64("node", "id"), F.col("n")) < node_size // 4
    own = F.pmod(F.xxhash64("id", "node"), groups)
    target = F.when(pivot, F.sequence(F.lit(0).cast("long"), groups - 1)).otherwise(F.array(own))
    return crowd.withColumn("group", F.explode(target)).select(F.xxhash64("node", "group").alias("node"), "id")


def nodes_of_crowds(crowds: DataFrame, node_size: int) -> DataFrame:
    """(node, id, component) rows that compare what is not connected yet.

    ``crowds`` has (id, tokens, component) rows. Documents that agree in
    several tokens at once form a node, unless all are one component already.
    A node's largest component needs no comparison within itself, only with
    the documents apart from it. Of nodes above ``node_size``, every block of
    those meets every block of the node, so no pair is left out.
    """
    places = F.sequence(F.lit(0), F.lit(CROWD_TOKENS - 1))
    chosen = F.transform(
        places, lambda i: F.get("tokens", F.pmod(F.col("choice") * 11 + i * (F.col("choice") * 2 + 1), F.lit(TOKENS)))
    )
    rows = checkpointed(
        crowds.withColumn("choice", F.explode(F.sequence(F.lit(0), F.lit(CROWD_CHOICES - 1)))).select(
            F.xxhash64("choice", chosen).alias("node"), "id", "component"
        )
    )
    nodes = checkpointed(
        rows.groupBy("node", "component")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("who"))
        .groupBy("node")
        .agg(
            F.sum("n").alias("n"),
            F.max("n").alias("most"),
            F.max_by("component", "n").alias("main"),
            F.expr("bit_xor(who)").alias("who"),
        )
        .where("most < n")
        .dropDuplicates(["n", "who"])  # nodes with the same documents need one comparison
    )
    fits = F.col("n") <= node_size
    blocks = F.when(fits, 1).otherwise(F.ceil(F.col("n") * 2 / node_size))
    apart = F.when(fits, 1).otherwise(F.ceil((F.col("n") - F.col("most")) * 2 / node_size))
    every = F.transform(F.sequence(F.lit(0).cast("long"), apart - 1), lambda i: F.struct(i.alias("a"), F.col("b").alias("b")))
    as_apart = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda i: F.struct(F.pmod(F.xxhash64("node", "id"), apart).alias("a"), i.alias("b")),
    )
    met = F.when(F.col("component") == F.col("main"), every).otherwise(F.array_union(every, as_apart))
    return (
        rows.join(nodes, "node")
        .withColumn("b", F.pmod(F.xxhash64("id", "node"), blocks))
        .withColumn("met", F.explode(met))
        .select(F.xxhash64("node", "met.a", "met.b").alias("node"), "id", "component")
    )


def likely_clusters(sketches: np.ndarray, size: np.ndarray, known: np.ndarray, percent: int) -> np.ndarray:
    """Per member of a node the number of its cluster.

    Members that may be similar, and are not connected by an equal number in
    ``known``, are in one cluster.
    """
    cluster = np.arange(len(size))
    least = least_agreement(percent)
    for i in range(len(size) - 1):
        rest = np.flatnonzero((cluster[i + 1 :] != cluster[i]) & (known[i + 1 :] != known[i])) + i + 1
        rest = rest[100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])]
        rest = rest[(sketches[rest] == sketches[i]).sum(axis=1) >= least]
        if len(rest):
            cluster[np.isin(cluster, cluster[rest])] = cluster[i]
    return cluster


def divide_nodes(percent: int):
    """Replace nodes by their clusters of two or more; equal clusters get equal numbers."""

    def divide(rows: pa.Table) -> pa.Table:
        node, ids, known, size = (rows[c].to_numpy() for c in ("node", "id", "component", "n_shingles"))
        sketches = Texts.of(rows["sketch"]).data.reshape(-1, TOKENS)
        order = np.argsort(node, kind="stable")
        cluster = np.empty(len(order), np.int64)
        first = 0
        for members in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            cluster[members] = first + likely_clusters(sketches[members], size[members], known[members], percent)
            first += len(members)
        number = np.zeros(first, np.uint64)
        np.bitwise_xor.at(number, cluster, mix(ids.view(np.uint64) + seeds(1, 8)[0]))
        several = np.bincount(cluster, minlength=first)[cluster] > 1
        named = number[cluster].view(np.int64)
        return pa.table({"node": named[several], "id": ids[several], "component": known[several]})

    return divide


def node_links(sets: list[np.ndarray], percent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    Sets already connected, here or by an equal number in ``known``, are not
    compared again. Tokens rule out pairs that are far from similar; full sets
    decide about the others.
    """
    tokens = np.stack([minwise_tokens(s) for s in sets])
    size = np.array([len(s) for s in sets])
    group = np.unique(known, return_inverse=True)[1]
    links = []
    least = least_agreement(percent)
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        rest = rest[100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])]
        rest = rest[(tokens[rest] == tokens[i]).sum(axis=1) >= least]
        for j in rest:
            if group[j] == group[i]:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def compare_nodes(length: int, percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        node = rows["node"].to_numpy()
        order = np.argsort(node, kind="stable")
        ids = rows["id"].to_numpy()
        known = rows["component"].to_numpy()
        sets = shingle_sets(rows["text"], length)
        found = []
        for members in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            links = node_links([sets[m] for m in members], percent, known[members])
            found += [(ids[members[a]], ids[members[b]]) for a, b in links]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 5,
    percent: int = 80,
    node_size: int = 1024,
    trees: int = 2,
    branches: int = 4,
    depth: int = 4,
) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    Returns the rows of ``docs`` with ``n_shingles``, ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether the row has that id);
    input columns of these names are replaced. A text that is missing or has
    no words is linked with nothing. Ids must be whole numbers; rows that
    repeat an id get the same result. Rows without an id are kept, without the
    other results.

    Two sets of similarity s miss each other in all trees with probability
    (1 - s) ** (trees * branches) where nodes are small: 3e-6 at 0.8. In crowds
    it is about (1 - s ** 6) ** 24: 7e-4 at 0.8, 1e-5 at 0.85.
    """
    spark = docs.sparkSession
    docs = without(docs, *RESULTS)
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).where("id is not null")
    described = checkpointed(
        texts.mapInArrow(
            describe_sets(shingle), "id long, n_shingles long, set_key long, tokens array<int>, sketch binary"
        )
    )
    classes = described.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("id").alias("class_id"))
    classed = checkpointed(
        described.drop("tokens", "sketch").join(classes, ["set_key", "n_shingles"], "left").select("id", "n_shingles", "class_id")
    )
    sets = described.join(classed.where("id = class_id").select("id"), "id", "left_semi").dropDuplicates(["id"])
    sets = checkpointed(sets)  # every level of the trees reads them

    def in_shards(rows: DataFrame, shards: int) -> GroupedData:
        """Group whole nodes, in ``shards`` groups or one per shuffle partition."""
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards)
        return rows.withColumn("shard", F.pmod("node", F.lit(shards))).groupBy("shard")

    def links(nodes: DataFrame) -> DataFrame:
        nodes = checkpointed(nodes)
        sketched = nodes.join(sets.select("id", "n_shingles", "sketch"), "id")
        clusters = in_shards(sketched, nodes.count() // 20000).applyInArrow(
            divide_nodes(percent), "node long, id long, component long"
        )
        clusters = checkpointed(clusters.distinct())
        wanted = small(checkpointed(clusters.select("id").distinct()))  # spares most texts the shuffle
        wanted = texts.join(wanted, "id", "left_semi").dropDuplicates(["id"])
        return in_shards(clusters.join(wanted, "id"), clusters.count() // 2000).applyInArrow(
            compare_nodes(shingle, percent), "a long, b long"
        )

    nodes, crowded = small_nodes(sets, node_size, trees, branches, depth)
    reached = components(links(nodes.withColumn("component", F.col("id"))))
    if crowded is not None:
        crowds = sets.join(crowded, "id").join(reached.withColumnRenamed("node", "id"), "id", "left")
        crowds = crowds.select("id", "tokens", F.coalesce("component", "id").alias("component"))
        reached = components(reached.union(links(nodes_of_crowds(crowds, node_size))))
    result = (
        classed.join(reached, classed["class_id"] == reached["node"], "left")
        .select(
            F.col("id").alias("__id"),
            "n_shingles",
            F.coalesce("component", "class_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col("__id"))
        .dropDuplicates(["__id"])
    )
    joined = docs.join(result, docs[id_column].cast("long") == result["__id"], "left").drop("__id")
    return joined.withColumn("kept", F.coalesce("kept", F.lit(True)))
