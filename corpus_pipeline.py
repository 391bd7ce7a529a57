"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet
and read again as the next one's documents, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rightsize.llm import jobs, language_id
from rightsize.llm.common import stored
from rightsize.llm.decontamination import drop_leaks
from rightsize.llm.near_duplicates import drop_near_duplicates
from rightsize.llm.packing import pack
from rightsize.llm.surrogates import replace_personal_data


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language, by a model of those that name theirs."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, jobs.table(spark, tables_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_personal_data(docs, jobs.surrogate_key())


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences."""
    return pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identified),
    ("near_duplicates", distinct),
    ("decontamination", decontaminated),
    ("personal_data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
