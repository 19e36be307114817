"""From raw documents to training tokens: filter, clean, de-duplicate, mix and encode.

Every stage takes (spark, docs, folder) and works on what the stage before it kept. ``run`` writes
each result as a table in the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilang.llm import boilerplate, bpe, mixing, near_duplicates, quality
from kilang.llm.common import words
from kilang.sources.tables import stored, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the lines out of each text that are boilerplate on its site."""
    cleaned = boilerplate.drop_frequent_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that the sources' words stand in their target proportions."""
    return mixing.mixture(docs, F.size(words(F.col("text"))))


def tokenization(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as token ids; the text itself can be decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, ranks)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("source mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
