"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct two-word shingles. One permutation places each shingle on a
ring of 2^32 places, a second one gives every place a value. Turning the second by one more place
for each coordinate yields all coordinates of the signature: the least value found at the document's
places. Two sets agree in a coordinate with a chance equal to their Jaccard similarity.

``BANDS`` groups of ``ROWS`` coordinates serve as buckets. Two documents with a similarity of 80%
share one with a chance of 99.999%. Of documents that share a bucket, those whose signatures agree too
seldom for a similarity of 80% are passed over; the others are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang.llm.linking import similar_groups, spread
from kilang.llm.shingles import component_ids, hashed_words, shingle_sets
from kilang.sources.tables import WorkTables, stored

SHINGLE = 2
PERCENT = 80
BANDS = 30
ROWS = 5
SLICE_KEYS = 1 << 16
# Four bits of each of 144 coordinates, 16 in a number. At 80% similarity 117 agree on average, and
# fewer than 97 with a chance of 1 in 100,000.
SKETCH = 9
MIN_AGREEING = 97


def _value(places: np.ndarray) -> np.ndarray:
    """The second permutation: each of the 2^32 ring places has a value of its own."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        places ^= places >> np.uint32(shift)
        places *= np.uint32(factor)
    places ^= places >> np.uint32(16)
    return places


def signatures(sets: list[np.ndarray], coordinates: int = BANDS * ROWS) -> np.ndarray:
    """One row of coordinates per set of 64-bit keys; sets must not be empty."""
    out = np.empty((len(sets), coordinates), np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sets):  # as many sets as fit the processor's cache, one at least
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + SLICE_KEYS, "right")))
        keys = np.concatenate(sets[start:stop])
        first = np.append(0, np.cumsum(sizes[start:stop])[:-1])
        # The first permutation. Keys are hashes already, so multiplying by an odd number mixes enough.
        ring = ((keys * np.uint64(0xD1342543DE82EF95)) >> np.uint64(32)).astype(np.uint32)
        for turn in range(coordinates):
            out[start:stop, turn] = np.minimum.reduceat(_value(ring + np.uint32(turn)), first)
        start = stop
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    """A 64-bit bucket number for each band of each row."""
    parts = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(ROWS):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row]
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _sketches(values: np.ndarray) -> np.ndarray:
    """The last four bits of the first coordinates, packed into ``SKETCH`` numbers a row."""
    bits = (values[:, : 16 * SKETCH] & np.uint32(15)).astype(np.uint64).reshape(len(values), SKETCH, 16)
    return np.bitwise_or.reduce(bits << (4 * np.arange(16, dtype=np.uint64)), axis=2)


def _agree() -> Column:
    """Whether enough coordinates of the sketches ``place`` and ``place2`` agree."""
    apart = F.lit(0)
    for at in range(SKETCH):
        bits = F.col("place")[f"s{at}"].bitwiseXOR(F.col("place2")[f"s{at}"])
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        bits = bits.bitwiseOR(F.shiftright(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        apart = apart + F.bit_count(bits)
    return apart <= 16 * SKETCH - MIN_AGREEING


def banded_sets(docs: DataFrame) -> DataFrame:
    """doc_id, set size ``n``, ``signature`` of the set, its ``bands`` and its ``sketch``; none for empty sets."""
    schema = T.StructType([docs.schema["doc_id"]]).add("n", T.LongType()).add("signature", T.LongType())
    schema = schema.add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType()))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in shingle_sets(batches, SHINGLE):
            sizes = np.array([len(keys) for _, keys in sets], np.int64)
            full = [keys for _, keys in sets if len(keys)]
            values = signatures(full)
            lists = [
                pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(np.where(sizes > 0, width, 0))).astype(np.int32),
                    pa.array(found.reshape(-1).view(np.int64)),
                ) for width, found in ((BANDS, _bands(values)), (SKETCH, _sketches(values)))
            ]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes), pa.array([sign for sign, _ in sets], pa.int64()), *lists,
            ], names=schema.names)

    return hashed_words(docs).mapInArrow(banded, schema)


def full_sets(docs: DataFrame) -> DataFrame:
    """The sorted shingle ``keys`` of each text, with their count ``n`` and ``spread``."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingle_sets(batches, SHINGLE):
            yield pa.RecordBatch.from_arrays([
                pa.array([sign for sign, _ in sets], pa.int64()), pa.array([len(keys) for _, keys in sets], pa.int64()),
                pa.array([keys.tobytes() for _, keys in sets], pa.binary()),
                pa.array([spread(keys) for _, keys in sets], pa.binary()),
            ], names=["doc", "n", "keys", "spread"])

    return hashed_words(docs).mapInArrow(whole, "doc bigint, n bigint, keys binary, spread binary")


def minhash_groups(docs: DataFrame) -> DataFrame:
    """Connect documents whose sets of two-word shingles have a Jaccard similarity of at least 80%.

    Needs doc_id (a number) and text. Returns doc_id, ``n_shingles``, ``component_id``, the smallest
    doc_id that links lead to, and ``kept``, true for the document with that doc_id. A text of one
    word is one shingle; texts without words, and null texts, have none and are linked with nothing.
    Repeated rows are returned as often as given. A row without doc_id is kept and belongs to the
    group of equal texts that have one; no other row is linked to it. Words are compared with A-Z in
    lower case.
    """
    with WorkTables(docs.sparkSession, "minhash") as work:
        sizes = work.store(banded_sets(docs), "bands")
        distinct = sizes.filter("n > 0 AND doc_id IS NOT NULL").groupBy("signature").agg(
            F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
        sketch = F.struct(*[F.col("sketch")[at].alias(f"s{at}") for at in range(SKETCH)]).alias("place")
        listed = work.store(
            distinct.select("doc_id", F.col("signature").alias("doc"), "n", sketch, F.explode("bands").alias("key")),
            "buckets",
        )
        shared = listed.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
        rows = work.store(listed.join(shared.select("key"), "key", "left_semi"), "shared-buckets")
        wanted = rows.select("doc_id").distinct()
        sets = work.store(full_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["doc"]), "sets")
        sizes_fit = PERCENT * F.greatest("n", "n2") <= 100 * F.least("n", "n2")
        labels = similar_groups(rows.drop("doc_id"), sets, PERCENT, sizes_fit & _agree(), work)
        groups = component_ids(sizes, labels).withColumn(
            "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
        )
        return stored(groups, "groups")
