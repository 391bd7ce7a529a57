"""Corpus jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.llm import language_id, language_model
from rightsize.llm.common import stored
from rightsize.llm.curriculum import cycled_weights, training_order
from rightsize.llm.decontamination import find_leaks
from rightsize.llm.near_duplicates import near_duplicate_groups
from rightsize.llm.packing import pack
from rightsize.llm.repeated_passages import remove_repeated_passages
from rightsize.llm.resampling import resample
from rightsize.llm.surrogates import replace_personal_data
from rightsize.llm.token_alignment import align_tokens, link_support
from rightsize.llm.token_store import token_digest, write_token_files
from rightsize.llm.vector_search import top_k
from rightsize.llm.web_archive import read_archives, write_archives


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret that surrogates are drawn with, from SURROGATE_KEY; a public default serves trial runs."""
    return os.environ.get("SURROGATE_KEY", "trial")


def held_out(folds: int) -> Column:
    """Every ``folds``-th document by a hash of its id is kept from training, and so are those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?  Three-word shingles, at most 3 differing bits."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=3, distance=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document go in training sequences of 2,048 tokens?"""
    return pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do each document's tokens lie in the packed token files, and are they intact?"""
    docs = table(spark, tables_dir, "documents")
    return token_digest(docs, write_token_files(docs, tokenizer_file("byte_bpe_50k.json")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How is each page kept in the web archives: in full, or as a visit of an equal page?"""
    files = write_archives(table(spark, tables_dir, "pages"))
    records = read_archives(spark, [path for path, _ in files], with_payload=False)
    return records.filter("record_type != 'quarantined'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document's text to a language model of the other documents?"""
    scored = language_model.score_texts(table(spark, tables_dir, "documents"), ~held_out(10))
    return scored.withColumn("held_out", held_out(10))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in, and how much of it?"""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(~held_out(5)))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "spans")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 20 words that came earlier, and what is left?"""
    return remove_repeated_passages(table(spark, tables_dir, "documents"), window=20)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten vectors are most similar to every hundredth one?"""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024.0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark?"""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def masked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with surrogates in place of personal data and secrets."""
    return replace_personal_data(table(spark, tables_dir, "documents"), surrogate_key())


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do the ids of two tokenizers correspond in each document, and how usual are its links?"""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = align_tokens(table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = stored(found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "aligned")
    return link_support(aligned, *files)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document does a training mix take whose sources weigh 5, 2 and 1 in turn?"""
    docs = table(spark, tables_dir, "documents")
    order = training_order(docs, cycled_weights(docs, [[5, 5], [2, 2], [1, 1]]), repeats=3)
    return order.filter("pass = 0").select("doc_id", "size", "source_size", "target", "taken")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which twentieth of the documents resembles the benchmark, drawn by importance?"""
    drawn = resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=5, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
