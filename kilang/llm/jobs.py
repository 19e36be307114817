"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilang.llm import (
    boilerplate, bpe, main_text, minhash, mixing, near_duplicates, phrases, quality, surrogates, vantage_points,
)
from kilang.llm.common import words
from kilang.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.judge(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance",
    )


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its site."""
    return boilerplate.drop_frequent_lines(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    counts = mixing.mix_counts(_table(spark, folder, "documents"), F.size(words(F.col("text"))))
    return counts.select(
        "doc_id", "size", "source", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.duplicate_groups(_table(spark, folder, "documents"))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same word pairs, and which of them to keep."""
    return minhash.minhash_groups(_table(spark, folder, "documents"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vantage_points.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "local key") -> DataFrame:
    """Every document with surrogates in place of personal data; give a secret ``key`` in production."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)
