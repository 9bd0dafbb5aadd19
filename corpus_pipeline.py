"""Prepare the documents of a text corpus for training a language model.

``run`` applies the stages in turn. Each stage gets the documents that the one
before it kept, and its result is written as Parquet before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, language_id, near_dedup, source_mixing, token_files
from tessera.session import new_run_dir, write_and_reload


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in one of the labelled languages."""
    return docs.filter(language_id.language_of(docs["text"], docs.select("text", "lang"))["lang_pred"] != language_id.UNKNOWN)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return source_mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token files, and each one's place and checksum in them."""
    return token_files.encode_table(docs)


STAGES = [
    ("languages", in_known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mix", mixed_sources),
    ("token_files", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), new_run_dir(spark, f"corpus-{name}"))
    return docs
