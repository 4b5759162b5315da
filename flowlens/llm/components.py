"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is its smallest node.

    ``links`` has two columns of whole numbers. Every round first hangs each
    node's larger neighbours on its smallest neighbour, then does the same
    with the smaller ones. Chains shorten by half or more, so the number of
    rounds grows with the logarithm of the longest chain. No node's
    neighbours are ever gathered in one row.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = checkpointed(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node <> to").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = checkpointed(large.distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        joined = large.join(least, "node")
        small = joined.select(F.col("to").alias("node"), F.col("least").alias("to")).union(
            joined.select("node", F.col("least").alias("to"))
        )
        edges = checkpointed(small.where("node <> to").distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots)
