"""Named queries over the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.chat import repair_conversations
from flowlens.llm.contamination import find_contamination
from flowlens.llm.language import identify_languages, train_language_models
from flowlens.llm.licenses import find_licenses
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.packing import pack_documents
from flowlens.llm.passages import remove_repeats
from flowlens.llm.quality import judge_quality
from flowlens.llm.repeated_bytes import remove_repeated_bytes
from flowlens.llm.set_join import join_sets
from flowlens.llm.shards import shard_documents
from flowlens.llm.whitening import whiten
from flowlens.session import job_dir
from flowlens.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return remove_repeats(documents(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, one row per piece."""
    return pack_documents(documents(spark, data_dir), capacity=1024)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, in which, and how many it has reworded."""
    found = find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), window=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, by the folder's stored slot map."""
    placed = shard_documents(documents(spark, data_dir), 24, job_dir(spark, "slot_map", data_dir))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    models = train_language_models(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), models).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles or more."""
    found = near_duplicates(documents(spark, data_dir), shingle=5, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("text", "lang", "source")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, one row per document and licence."""
    return find_licenses(documents(spark, data_dir))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles in legal order, as text to train on."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def removed_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    found = remove_repeated_bytes(documents(spark, data_dir), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its four leading principal axes, a row per axis."""
    found = whiten(read_table(spark, data_dir, "embeddings"), components=4, scale=256)
    axes = F.posexplode(F.arrays_zip("whitened", "explained")).alias("axis", "values")
    return found.select("vec_id", "n_fit", "deviation", "identity_error", axes).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.col("n_fit").alias("n"),
        "deviation",
        "values.whitened",
        "values.explained",
        "identity_error",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by sharing 85 % of their four-word shingles or more."""
    return join_sets(documents(spark, data_dir), shingle=4, percent=85).select("doc_id", "n_shingles", "component_id")
