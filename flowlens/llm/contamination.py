"""Find passages of test items in training documents.

A positional index of the documents keeps every place of every word that the
test items use. A phrase is looked up from its rarest word: each place of
that word says where the phrase would begin, and only documents with such a
place have their other postings read and compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.layout import small, without
from flowlens.session import checkpointed

# Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULTS = ("n_words", "n_hit", "items", "near_items", "contaminated")


def split_terms(text: Column) -> Column:
    """The words, with A-Z as small letters; the first and last may be empty."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.coalesce(lower, F.lit("")), SEPARATORS)


def item_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(item, place, term, n_terms): the words of every test item that has any."""
    terms = F.filter(split_terms(items[text_column]), lambda t: t != "")
    rows = items.where(items[id_column].isNotNull()).select(items[id_column].alias("item"), terms.alias("terms"))
    return checkpointed(
        rows.distinct().select("item", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("place", "term"))
    )


def index_documents(docs: DataFrame, terms: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, n_words, place, term): the places of the wanted terms.

    Each document also has one row with an empty term, which tells its length
    even if it has none of the terms.
    """
    wanted = checkpointed(terms.select("term").distinct().union(terms.sparkSession.sql("select ''")))
    words = F.filter(split_terms(docs[text_column]), lambda w: w != "")
    return checkpointed(
        docs.select(docs[id_column].alias("id"), words.alias("words"))
        .select(
            "id",
            F.size("words").alias("n_words"),
            F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("place", "term"),
        )
        .join(small(wanted), "term")
    )


def term_counts(index: DataFrame) -> DataFrame:
    """(term, count): how often the documents have each term."""
    return checkpointed(index.where("term <> ''").groupBy("term").count())


def phrase_matches(index: DataFrame, counts: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """(id, place, item): every indexed word inside an occurrence of a phrase.

    A phrase is ``window`` consecutive words of an item, or a shorter item as
    a whole.
    """
    phrase = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "term")).over(phrase)
    anchors = checkpointed(
        terms.join(counts, "term", "left")
        .withColumn("rarest", rarest)
        .where(F.col("place") <= F.greatest(F.col("n_terms") - window, F.lit(0)))
        .select("item", F.col("rarest.place").alias("at"), F.col("rarest.term").alias("term"))
        .distinct()
    )
    begun = checkpointed(
        index.join(small(anchors), "term").select("id", "item", (F.col("place") - F.col("at")).alias("begin")).distinct()
    )
    expected = begun.join(small(terms), "item").select(
        "id", "item", "begin", "n_terms", "term", (F.col("begin") + terms["place"]).alias("place")
    )
    near = index.join(small(checkpointed(begun.select("id").distinct())), "id", "left_semi")
    found = near.drop("n_words").distinct().join(expected, ["id", "place", "term"])
    alignment = Window.partitionBy("id", "item", "begin")
    run = F.col("place") - F.row_number().over(alignment.orderBy("place"))
    length = F.count("*").over(Window.partitionBy("id", "item", "begin", "run"))
    return (
        found.withColumn("run", run)
        .withColumn("length", length)
        .where(F.col("length") >= F.least(F.lit(window), F.col("n_terms")))
        .select("id", "place", "item")
        .distinct()
    )


def proximity_matches(
    index: DataFrame, counts: DataFrame, terms: DataFrame, rare: int = 3, within: int = 20
) -> DataFrame:
    """(id, item, place): where an item's rarest words stand close together.

    ``rare`` different words of the item, or all of a shorter one, occur
    in any order from ``place`` on within ``within`` words. The words are the
    rarest of those that any document has.
    """
    order = Window.partitionBy("item").orderBy("count", "term")
    chosen = (
        terms.select("item", "term")
        .distinct()
        .withColumn("needed", F.least(F.lit(rare), F.count("*").over(Window.partitionBy("item"))))
        .join(counts, "term")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= rare)
        .select("item", "term", "needed")
    )
    ahead = Window.partitionBy("id", "item").orderBy("place").rangeBetween(0, within - 1)
    return (
        index.join(small(checkpointed(chosen)), "term")
        .withColumn("found", F.size(F.collect_set("term").over(ahead)))
        .where("found = needed")
        .select("id", "item", "place")
        .distinct()
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    percent: int = 5,
    within: int = 20,
) -> DataFrame:
    """Mark documents of which test items make up ``percent`` of the words or more.

    Returns the rows of ``docs`` with ``n_words``, ``n_hit`` (words inside an
    occurrence of ``window`` consecutive words of an item, or of a shorter
    item as a whole), ``items`` (ids of those items as ordered strings),
    ``near_items`` (those whose three rarest words stand in any order within ``within``
    words, which finds reworded items) and ``contaminated``, which phrases alone decide;
    input columns of these names are replaced. Missing
    texts have no words, and items without words are never found. Rows that
    repeat an id should repeat the text as well. Rows without an id are kept as
    not contaminated, without the other results.
    """
    docs = without(docs, *RESULTS)
    terms = item_terms(items, item_column, item_text_column)
    index = index_documents(docs, terms, id_column, text_column)
    counts = term_counts(index)
    near = proximity_matches(index, counts, terms, within=within).groupBy("id")
    near = near.agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("near_items"))
    hits = (
        phrase_matches(index, counts, terms, window)
        .groupBy("id", "place")
        .agg(F.collect_set(F.col("item").cast("string")).alias("items"))
        .groupBy("id")
        .agg(F.count("*").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    sizes = index.where("term = ''").select("id", F.col("n_words").cast("long").alias("n_words")).distinct()
    found = sizes.join(hits, "id", "left").join(near, "id", "left").where("id is not null").select(
        F.col("id").alias("__id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )
    share = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    joined = docs.join(found, docs[id_column] == found["__id"], "left").drop("__id")
    return joined.withColumn("contaminated", F.coalesce(share, F.lit(False)))
