"""Groups of similar sets: from candidate buckets to connected components.

Sets that fall into one bucket may be similar. A bucket can hold a large share of all sets, so its
pairs are never listed. Round after round, a large bucket is dealt into parts, new ones each time, and each
set is compared with one set of its part, the hub. That ties large groups together with few comparisons and
short ways between their sets. Only buckets with sets not yet known to be connected are looked at again. What
is left is compared whole: small buckets pair by pair, large ones in blocks of sets, where a matrix product
counts what all pairs have in common.
A bucket's largest component isn't compared with itself. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang.operators.graph import components, contracted
from kilang.sources.tables import WorkTables

RANGES = 64
PART_ROWS = 500
# Buckets of more sets are compared in blocks of up to ``TILE``.
LARGE = 32
TILE = 200
COLUMNS = 1 << 13


def spread(keys: np.ndarray) -> bytes:
    """How many of the 64-bit keys lie in each of ``RANGES`` equal ranges."""
    return np.bincount((keys >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype(np.int32).tobytes()


@F.pandas_udf(T.LongType())
def _most_in_common(a: pd.Series, b: pd.Series) -> pd.Series:
    left = np.frombuffer(b"".join(a), np.int32).reshape(-1, RANGES)
    right = np.frombuffer(b"".join(b), np.int32).reshape(-1, RANGES)
    return pd.Series(np.minimum(left, right).sum(axis=1, dtype=np.int64))


@F.pandas_udf(T.LongType())
def _in_common(a: pd.Series, b: pd.Series) -> pd.Series:
    found = []
    for left, right in zip(a, b):
        x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
        found.append(int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum()) if len(x) else 0)
    return pd.Series(found, dtype=np.int64)


def _links(pairs: DataFrame, sets: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """The pairs (doc, doc2) whose sets have ``percent`` of their union in common.

    First a suffix filter: two sets share at most the smaller count of each key range. Then the
    whole sets are compared. ``pairs`` should be a stored table: a few pairs then move a few sets.
    """
    ends = pairs.select(F.explode(F.array("doc", "doc2")).alias("doc"))
    sets = work.store(sets.join(ends, "doc", "left_semi"), "compared")
    for column, common in (("spread", _most_in_common), ("keys", _in_common)):
        own = sets.select("doc", "n", column)
        other = own.withColumnsRenamed({"doc": "doc2", "n": "n2", column: "other"})
        shared = common(column, "other")
        pairs = pairs.join(own, "doc").join(other, "doc2").withColumn("common", shared).filter(
            100 * F.col("common") >= percent * (F.col("n") + F.col("n2") - F.col("common"))
        ).select("doc", "doc2")
    return pairs


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("doc", "doc2").alias("doc"), F.greatest("doc", "doc2").alias("doc2")).distinct()


def _with_hubs(rows: DataFrame, turn: int, reach: Column) -> DataFrame:
    """Each set with the first one of its part of the bucket; buckets are dealt into new parts each time."""
    mixed = F.xxhash64(F.lit(turn), "doc")
    part = Window.partitionBy("key", F.pmod(mixed, F.ceil(F.col("held") / PART_ROWS))).orderBy(mixed, "doc")
    hub = {f"{name}2": F.first(name).over(part) for name in ("doc", "n", "place", "component")}
    return _ordered(rows.withColumns(hub).filter(F.col("component") != F.col("component2")).filter(reach))


def _all_pairs(rows: DataFrame, reach: Column) -> DataFrame:
    """Every pair of sets from different components that share a bucket."""
    groups = rows.select("key", "component").distinct()
    crossing = groups.join(groups.withColumnRenamed("component", "component2"), "key").filter("component < component2")
    second = rows.select("key", *[F.col(name).alias(f"{name}2") for name in ("component", "doc", "n", "place")])
    return _ordered(crossing.join(rows, ["key", "component"]).join(second, ["key", "component2"]).filter(reach))


def _tile_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links in rows of (tile, doc, n, keys) sorted by tile, from one matrix product a tile.

    Each set is tied to the first of the tile's sets that similar ones lead to, so a group of copies
    gives as many links as it has members.
    """

    def compared(rows: pa.Table) -> pa.RecordBatch:
        docs, at = np.unique(rows["doc"].to_numpy(), return_index=True)
        n = rows["n"].to_numpy()[at]
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["keys"].take(pa.array(at))]
        owner = np.repeat(np.arange(len(docs)), list(map(len, keys)))
        _, number, held = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        place = np.cumsum(held > 1) - 1  # only keys of several sets count
        shared = held[number] > 1
        owner, number = owner[shared], place[number[shared]]
        common = np.zeros((len(docs), len(docs)), np.float32)
        order = np.argsort(number)
        owner, number = owner[order], number[order]
        edges = np.searchsorted(number, np.arange(0, int(number[-1]) + 1 + COLUMNS, COLUMNS)) if len(number) else []
        for start, stop in zip(edges, edges[1:]):
            has = np.zeros((len(docs), COLUMNS), np.float32)
            has[owner[start:stop], number[start:stop] % COLUMNS] = 1
            common += has @ has.T
        common = common.astype(np.int64)
        similar = 100 * common >= percent * (n[:, None] + n[None, :] - common)
        np.fill_diagonal(similar, True)
        least, before = np.arange(len(docs)), None
        while before is None or (least != before).any():
            before, least = least, np.where(similar, least[None, :], len(docs)).min(axis=1)
        linked = np.flatnonzero(least != np.arange(len(docs)))
        return pa.RecordBatch.from_arrays([pa.array(docs[least[linked]]), pa.array(docs[linked])], names=["doc", "doc2"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column(0).to_numpy()
        edges = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])).tolist() if len(tile) else []
        for start, stop in zip(edges, [*edges[1:], len(tile)]):
            if held and held[0].column(0)[0].as_py() != tile[start]:
                yield compared(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield compared(pa.Table.from_batches(held))


def _links_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within large buckets. Blocks of sets are compared with each other, so no pairs are listed."""
    sizes = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("c"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("c", "component")).alias("main"), F.sum("c").alias("all"))
    blocks = lambda sets: F.ceil(sets / TILE).cast("int")
    tiled = rows.join(largest, "key").select(
        "key", "doc", (F.col("component") == F.col("main.component")).alias("in_main"), F.xxhash64("doc").alias("mixed"),
        blocks(F.col("main.c")).alias("mains"), blocks(F.col("all") - F.col("main.c")).alias("others"),
    )
    # Blocks of the largest component come first and meet only the other blocks; those meet every block.
    own = F.when(F.col("in_main"), F.pmod("mixed", "mains")).otherwise(F.col("mains") + F.pmod("mixed", "others")).cast("int")
    last = F.col("mains") + F.col("others") - 1
    met = F.when(F.col("in_main"), F.sequence("mains", last)).otherwise(F.array_remove(F.sequence(F.lit(0), last), F.col("own")))
    tiled = tiled.withColumn("own", own).select("key", "doc", "own", F.explode(met).alias("other"))
    tile = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    tiled = tiled.select(tile.alias("tile"), "doc").join(sets.select("doc", "n", "keys"), "doc").select("tile", "doc", "n", "keys")
    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        lambda batches: _tile_links(batches, percent), "doc bigint, doc2 bigint"
    )


def _open(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Rows of the buckets whose sets are not all in one component yet, with the bucket's size ``held``.

    Buckets that hold the same sets become one, with each set's first place in them.
    """
    rows = rows.drop("component", "held")
    if labels is None:
        named = rows.withColumn("component", F.col("doc"))
    else:
        named = rows.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
            "component", F.coalesce("component", "doc")
        )
    content = F.xxhash64(F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc")), F.bit_xor(F.xxhash64("doc", F.lit(1))))
    buckets = named.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("held"),
        content.alias("content"),
    ).filter("least < most")
    return named.join(buckets.select("key", "held", "content"), "key").groupBy(
        F.col("content").alias("key"), "component", "doc", "n"
    ).agg(F.min("place").alias("place"), F.first("held").alias("held"))


def similar_groups(rows: DataFrame, sets: DataFrame, percent: int, reach: Column, work: WorkTables) -> DataFrame:
    """Connect the sets that share a bucket and have at least ``percent`` of their union in common.

    ``rows`` has a bucket ``key``, the set's number ``doc``, its size ``n`` and its ``place`` there, of any type;
    ``sets`` has doc, n, the sorted 64-bit ``keys`` and their ``spread``. ``reach`` is a cheap test on
    n, place, n2 and place2 that every similar pair passes in its first common bucket. Returns
    (node, component) for linked sets.
    """
    links = tried = rows.sparkSession.createDataFrame([], "doc bigint, doc2 bigint")
    rows = work.store(_open(rows, None), "open")
    turn = 0
    while not (large := rows.filter(F.col("held") > TILE)).isEmpty():
        pairs = _with_hubs(large, turn, reach).join(tried, ["doc", "doc2"], "left_anti")
        pairs = work.store(pairs, f"pairs-{turn}")
        found = work.store(_links(pairs, sets, percent, work), f"links-{turn}")
        tried = tried.union(pairs)
        # One step a round: sets with one label are connected, though not all connected ones have one yet.
        links = work.store(contracted(links.union(found), "doc", "doc2"), "contracted")
        labels = links.groupBy(F.col("doc").alias("node")).agg(F.min("doc2").alias("component"))
        rows = work.store(_open(rows, labels), "open")
        if 4 * found.count() <= pairs.count():  # what is left seldom links
            break
        turn += 1
    pairs = _all_pairs(rows.filter(F.col("held") <= LARGE), reach).join(tried, ["doc", "doc2"], "left_anti")
    links = links.union(_links(work.store(pairs, "pairs"), sets, percent, work))
    return components(links.union(_links_in_blocks(rows.filter(F.col("held") > LARGE), sets, percent)), "doc", "doc2")
