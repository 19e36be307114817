"""Phrases that occur more often than their parts suggest, from a weighted de Bruijn graph.

Nodes are runs of four words, edges the runs of five between two overlapping nodes, weighted by how
often they occur. Only the longest run that starts at each word is counted: five words, or fewer where
the piece ends. A shorter phrase's count is then the flow out of its nodes, that is the edges that
begin with it, plus the shorter runs counted at piece ends. Paths without a branch are compacted: a
phrase that always continues the same way is part of the longer phrase and goes.

A phrase can be frequent only if its word pairs are. Pairs are counted first, and a run also ends where
the next pair is rare, which spares most runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilang.sources.tables import WorkTables, stored

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
BLOCK_WORDS = 600_000
RANGE_PAIRS = 4_000_000
MAX_FILTER_BITS = 28

_ENDS = ".,;:!?\x0B\x0C\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pieces(docs: DataFrame) -> DataFrame:
    """lang and the words of each text, with a line break as a word of its own between two pieces."""
    plain = F.translate(F.coalesce("text", F.lit("")), _UPPER + _ENDS + "\t", _LOWER + "\n" * len(_ENDS) + " ")
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.split(F.replace(plain, F.lit("\n"), F.lit(" \n ")), " +").alias("words"))


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class _Block:
    """The words of many texts in a row: their hashes (0 between pieces and texts) and languages."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        lists, langs = rows["words"].chunk(0), rows["lang"].chunk(0)
        self.words = pc.list_flatten(lists)
        coded = self.words.dictionary_encode()
        known = coded.dictionary.to_pandas().to_numpy(object)
        hashes = pd.util.hash_array(known, categorize=False) | np.uint64(1)
        hashes[(known == "\n") | (known == "")] = 0
        self.hashes = np.append(hashes[coded.indices.to_numpy()], np.zeros(LONGEST, np.uint64))
        sizes = pc.list_value_length(lists).to_numpy()
        self.langs = langs.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        number = langs.dictionary_encode()
        lang = pd.util.hash_array(number.dictionary.to_pandas().to_numpy(object), categorize=False)[number.indices.to_numpy()]
        n = len(self.words)
        left, right = self.hashes[:n], self.hashes[1 : n + 1]
        self.joined = (left > 0) & (right > 0)
        self.joined[(np.cumsum(sizes) - 1)[sizes > 0]] = False
        self.pairs = _mixed(left ^ np.repeat(lang, sizes), right)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    held, size = [], 0
    for batch in batches:
        for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
            held.append(part)
            size += len(pc.list_flatten(part.column(1)))
            if size >= BLOCK_WORDS:
                yield _Block(held)
                held, size = [], 0
    if size:
        yield _Block(held)


def _frequent_pairs(docs: DataFrame, ranges: int) -> DataFrame:
    """Hash keys of the word pairs that occur at least ``MIN_COUNT`` times in a language."""
    cuts = (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            keys, counts = np.unique(block.pairs[block.joined], return_counts=True)
            edges = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
            parts = [(at, keys[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes())
                     for at, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            if parts:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*parts))), names=["range", "keys", "counts"])

    def frequent(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = np.add.reduceat(counts.astype(np.int64), first) >= MIN_COUNT
        return pa.table({"key": keys[first[often]].view(np.int64)})

    packed = _pieces(docs).mapInArrow(counted, "range bigint, keys binary, counts binary")
    return packed.groupBy("range").applyInArrow(frequent, "key bigint")


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """One bit for each leading part of a pair's key: lets every frequent pair through and few others.

    It has 32 bits a pair and never more than 2^28 (32 MB). Beyond that more rare pairs pass, which
    are then counted in vain; the result stays the same.
    """
    bits = min(max(int(32 * pairs.count()).bit_length(), 13), MAX_FILTER_BITS)
    place = F.shiftrightunsigned("key", 64 - bits)
    words = pairs.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("bits")
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    for row in words.toLocalIterator():
        out[row["word"]] = np.uint64(row["bits"] & 0xFFFFFFFFFFFFFFFF)
    return out


def _longest_runs(docs: DataFrame, known) -> DataFrame:
    """lang, phrase and count of the longest run of up to five words that starts at each word."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = known.value
        shift = np.uint64(64 - (len(bitmap).bit_length() + 5))
        for block in _blocks(batches):
            n = len(block.words)
            place = block.pairs >> shift
            on = block.joined & ((bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)) > 0)
            on = np.append(on, np.zeros(LONGEST, bool))
            key, length, going = block.pairs * 0 + block.hashes[:n], np.ones(n, np.int64), np.ones(n, bool)
            for more in range(1, LONGEST):
                going = going & on[more - 1 : n + more - 1]
                key = np.where(going, _mixed(key, block.hashes[more : n + more]), key)
                length += going
            starts = np.flatnonzero(block.hashes[:n])
            lang = block.langs.dictionary_encode().indices.to_numpy()[starts].astype(np.uint64)
            _, first, counts = np.unique(_mixed(key[starts], lang), return_index=True, return_counts=True)
            at, size = starts[first], length[starts[first]]
            parts = [
                block.words.take(pa.array(np.minimum(at + more, n - 1), mask=size <= more)) for more in range(LONGEST)
            ]
            phrase = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays(
                [block.langs.take(pa.array(at)), phrase, pa.array(size), pa.array(counts)],
                names=["lang", "phrase", "size", "runs"],
            )

    return _pieces(docs).mapInArrow(runs, "lang string, phrase string, size bigint, runs bigint")


def _part(words: Column) -> Column:
    """The first ``words`` words of the phrase; the last ones where the number is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words.cast("int"))


def collocations(docs: DataFrame) -> DataFrame:
    """The best phrases of two to five words of each language, by how much their parts attract each other.

    Needs lang (null: ``und``) and text (null: empty). ``a`` counts the phrase, ``l`` and ``r`` the two
    parts at its weakest cut, ``n`` all words of the language; ``score`` is 1000 * a * n / (l * r),
    rounded down. Phrases need 100 occurrences; those always part of the same longer phrase are left
    out. Returns the first 2000 of each language by score, count and phrase.
    """
    spark = docs.sparkSession
    with WorkTables(spark, "phrases") as work:
        chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
        pairs = work.store(_frequent_pairs(docs, 1 + chars // (6 * RANGE_PAIRS)), "pairs")
        known = spark.sparkContext.broadcast(_pair_filter(pairs))
        runs = _longest_runs(docs, known).groupBy("lang", "phrase", "size").agg(F.sum("runs").alias("runs"))
        runs = work.store(runs, "runs")
        total = runs.groupBy("lang").agg(F.sum("runs").alias("n"))
        flow = runs.select("lang", "runs", "phrase", F.explode(F.sequence(F.lit(1), F.col("size").cast("int"))).alias("size"))
        flow = flow.select("lang", "runs", "size", _part(F.col("size")).alias("phrase"))
        counted = flow.groupBy("lang", "phrase", "size").agg(F.sum("runs").alias("a")).filter(F.col("a") >= MIN_COUNT)
        counted = work.store(counted, "counts")

        found = counted.filter("size > 1")
        inner = found.filter("size > 2").select("lang", "a", F.explode(
            F.array(_part(F.col("size") - 1), _part(1 - F.col("size")))
        ).alias("phrase")).distinct()
        kept = found.join(inner, ["lang", "phrase", "a"], "left_anti")
        cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), (F.col("size") - 1).cast("int"))))
        cuts = cuts.withColumns({"left": _part(F.col("k")), "right": _part(F.col("k") - F.col("size"))})
        part = counted.select("lang", F.col("phrase"), F.col("a").alias("times"))
        cuts = cuts.join(part.withColumnsRenamed({"phrase": "left", "times": "l"}), ["lang", "left"])
        cuts = cuts.join(part.withColumnsRenamed({"phrase": "right", "times": "r"}), ["lang", "right"]).join(total, "lang")
        score = F.expr("(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
        worst = F.min(F.struct(score.cast("bigint").alias("score"), "k", "l", "r")).alias("worst")
        scored = cuts.groupBy("lang", "phrase", "a", "n").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= TOP)
        return stored(best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")
