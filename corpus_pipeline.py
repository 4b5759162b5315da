"""Turn raw documents into packed training sequences.

Each stage takes all documents that the stage before it kept. Stages are
stored between, so a lost executor repeats one stage at most. A new run
starts from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.contamination import find_contamination
from flowlens.llm.language import identify_languages, train_language_models
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.packing import pack_documents
from flowlens.llm.passages import remove_repeats
from flowlens.llm.words import measure_texts
from flowlens.session import run_dir
from flowlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language and fill in missing languages."""
    judged = identify_languages(docs, train_language_models(docs)).where("not rejected")
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates(docs).where("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; drop what has no word left."""
    left = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).where("not contaminated").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def stored_stages(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Each stage's name and stored result, in order, begun with the input documents."""
    docs = read_table(spark, data_dir, "documents")
    yield "input", docs
    out = run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    *_, (_, packed) = stored_stages(spark, data_dir)
    return packed


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, words and bytes per language and source, in the input and after each filtering stage.

    Shows which languages and sources the filters remove. Missing texts have
    no words and no bytes.
    """
    totals = []
    for number, (name, docs) in enumerate(islice(stored_stages(spark, data_dir), len(STAGES))):
        docs = docs.select("lang", "source", "text")
        schema = T.StructType([*docs.schema.fields[:2], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_bytes"))])
        totals.append(
            docs.mapInArrow(measure_texts, schema)
            .groupBy(F.lit(number).alias("step"), F.lit(name).alias("stage"), "lang", "source")
            .agg(F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words"), F.sum("n_bytes").alias("n_bytes"))
        )
    return reduce(DataFrame.union, totals)
