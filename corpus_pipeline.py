"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept, and its result is stored
as Parquet before the next one reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm import byte_pairs, language, mixing, near_copies, repeats
from estrella.session import scratch_table_path


# Near copies share at least this much of their word shingles.
SIMILAR_PERCENT = 80
# Bytes of the shortest repeated passage that is cut: some 50 words, even where they are short.
PASSAGE_BYTES = 160


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents whose language the classifier can tell; fill in missing language labels."""
    return language.keep_identified(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs, percent=SIMILAR_PERCENT)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long passages that stand in several places; documents left without text go."""
    cut = repeats.cut_repeats(docs, length=PASSAGE_BYTES)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents of small sources so that the sources' weights are more even."""
    return mixing.mix_sources(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return byte_pairs.encode_texts(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_table_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
