"""Shingle sets of documents, and the group ids that links between equal or similar sets give."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang.llm.common import WORD_BREAK

BATCH_ROWS = 500
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def hashed_words(docs: DataFrame) -> DataFrame:
    """doc_id and the 64-bit hashes of each text's words, with A-Z in lower case."""
    plain = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = F.transform(F.array_remove(F.split(plain, WORD_BREAK), ""), lambda word: F.xxhash64(word))
    return docs.select("doc_id", words.alias("words"))


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct 64-bit keys of the runs of ``size`` words; of the whole sequence where it is shorter."""
    keys = np.zeros(max(len(hashes) - size + 1, min(len(hashes), 1)), np.uint64)
    for at in range(min(size, len(hashes))):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(keys)]
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(keys ^ (keys >> np.uint64(32)))


def _signature(keys: np.ndarray) -> int:
    """A number for the set. Two of ten billion different sets agree with a chance of a few in 10^10 each."""
    return int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sets(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, np.ndarray]]]]:
    """Batches of (doc_id, words) with the signature and the shingle keys of each row."""
    for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS)):
        words = batch.column(1)
        flat = pc.list_flatten(words).to_numpy(zero_copy_only=False).view(np.uint64)
        stops = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        sets = [_shingles(part, size) for part in np.split(flat, stops[:-1])]
        yield batch, [(_signature(keys), keys) for keys in sets]


def set_sizes(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set size ``n`` and ``signature``, equal for equal sets, of every row."""
    schema = T.StructType([docs.schema["doc_id"]]).add("n", T.LongType()).add("signature", T.LongType())

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in shingle_sets(batches, size):
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(keys) for _, keys in sets], pa.int64()),
                pa.array([sign for sign, _ in sets], pa.int64()),
            ], names=schema.names)

    return hashed_words(docs).mapInArrow(sizes, schema)


def component_ids(sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``set_sizes``, by the components of sets.

    Rows with empty sets stand alone. Each set is reduced to its smallest doc_id first, so a text
    that makes up a large share of the rows is joined as one.
    """
    firsts = sizes.filter("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first"))
    named = firsts.join(labels.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "component", F.coalesce("component", "signature")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(least, "component").select("signature", "component_id")
    return sizes.join(named, "signature", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
