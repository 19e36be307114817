"""Near-duplicate documents by an exact n-gram Jaccard self-join.

A document is the set of its distinct five-word shingles. Most shingles of most documents occur
nowhere else, so one pass over all texts counts them first: a document of whose shingles less than
75% are shared has no partner and is done. The others are compared on their shared shingles, which
hold everything two documents can have in common.

Two sets with a Jaccard similarity of at least 75% share a shingle among the rarest of each (prefix
filter). Only such pairs are looked at, and only where sizes (length filter), places of the shared
shingle (positional filter) and counts by hash range (suffix filter) leave the threshold in reach.
Pairs that pass are verified once on their whole sets. Documents with equal sets are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilang.llm.linking import similar_groups, spread
from kilang.llm.shingles import component_ids, hashed_words, set_sizes, shingle_sets
from kilang.sources.tables import WorkTables, stored

SHINGLE = 5
PERCENT = 75
BLOCK_KEYS = 1_000_000
RANGE_KEYS = 3_000_000
# Occurrences are counted up to here: rarer shingles come first, all others are equally common.
COMMON = 16


def _needed(n):
    """Shingles that a set of ``n`` must share with a similar one."""
    return (PERCENT * n + 99) // 100


def _entries(docs: DataFrame, ranges: int) -> DataFrame:
    """All shingles, packed by hash range: each row holds one range of a block of documents.

    ``signatures`` and ``sizes`` describe the row's sets, ``owners`` says for each of ``keys`` which
    set it belongs to. A shingle that ``COMMON`` sets of the block have is sent once, without an
    owner, and those sets get it back in rows of their own (``known``), so a shingle that stands in
    every document makes no range larger than the others.
    """
    cuts = (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64)
    names = ["range", "known", "signatures", "sizes", "owners", "keys"]

    def packed(signs: np.ndarray, sizes: np.ndarray, owners: np.ndarray, keys: np.ndarray, known: bool, at: int):
        used = np.zeros(len(signs) + 1, bool)  # the last place stands for keys without an owner
        used[owners] = True
        used[-1] = False
        place = np.cumsum(used, dtype=np.int32) - 1
        place[-1] = -1
        columns = [signs[used[:-1]], sizes[used[:-1]], place[owners], keys]
        return at, known, *[column.tobytes() for column in columns]

    def rows(sets: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        signs = np.array([sign for sign, _ in sets], np.int64)
        sizes = np.array([len(keys) for _, keys in sets], np.int32)
        keys = np.concatenate([keys for _, keys in sets])
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = np.repeat(np.diff(np.append(first, len(keys))) >= COMMON, np.diff(np.append(first, len(keys))))
        if often.any():
            yield packed(signs, sizes, owners[often], keys[often], True, int(keys[-1] % np.uint64(ranges)))
            once = np.zeros(len(keys), bool)
            once[first] = True
            owners = np.where(often, len(sets), owners)
            keys, owners = keys[~often | once], owners[~often | once]
        edges = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
        for at, (start, stop) in enumerate(zip(edges, edges[1:])):
            if start < stop:
                yield packed(signs, sizes, owners[start:stop], keys[start:stop], False, at)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[int, np.ndarray] = {}
        held = 0
        for _, found in shingle_sets(batches, SHINGLE):
            for sign, keys in found:
                if len(keys) and sign not in block:
                    block[sign] = keys
                    held += len(keys)
            if held >= BLOCK_KEYS:
                yield from batch_of(block)
                block, held = {}, 0
        if block:
            yield from batch_of(block)

    def batch_of(block: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row in rows(list(block.items())):
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=names)

    schema = "range bigint, known boolean, signatures binary, sizes binary, owners binary, keys binary"
    return hashed_words(docs).mapInArrow(blocks, schema)


PART = "part bigint, signatures binary, sizes binary, lengths binary, keys binary, counts binary"


def _by_part(signs, sizes, owners, keys, counts, parts: int) -> list[tuple]:
    """The keys of each set, packed into one row for each of ``parts`` that the sets are dealt to."""
    part = signs.view(np.uint64) % np.uint64(parts)
    sets = np.argsort(part, kind="stable")
    place = np.empty(len(signs), np.int32)
    place[sets] = np.arange(len(signs), dtype=np.int32)
    order = np.argsort(place[owners], kind="stable")
    lengths = np.bincount(place[owners], minlength=len(signs)).astype(np.int32)
    starts = np.searchsorted(part[sets], np.arange(parts + 1, dtype=np.uint64))
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))[starts]
    rows = []
    for at in np.flatnonzero(np.diff(ends)).tolist():
        own, held = slice(starts[at], starts[at + 1]), order[ends[at] : ends[at + 1]]
        used = lengths[own] > 0
        columns = [signs[sets[own]][used], sizes[sets[own]][used], lengths[own][used], keys[held], counts[held]]
        rows.append((at, *[column.tobytes() for column in columns]))
    return rows


def _shared_in_range(rows: pa.Table, parts: int) -> pa.Table:
    """The shingles of one hash range that other sets have too, dealt to ``parts`` by set."""
    out, signs, sizes, owners, keys, at = [], [], [], [], [], 0
    for row in rows.to_batches():
        for _, known, *data in zip(*[column for column in row.columns]):
            own, size, owner, key = [
                np.frombuffer(x.as_buffer(), kind) for x, kind in zip(data, (np.int64, np.int32, np.int32, np.uint64))
            ]
            if known.as_py():
                out += _by_part(own, size, owner, key, np.full(len(key), COMMON, np.uint8), parts)
                continue
            signs.append(own)
            sizes.append(size)
            owners.append(np.where(owner < 0, -1, owner + at))
            keys.append(key)
            at += len(own)
    if keys:
        signs, sizes, owners, keys = map(np.concatenate, (signs, sizes, owners, keys))
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        nobody = len(signs)
        del order
        # Equal sets of several blocks have one number, and one of them speaks for all.
        distinct, chosen, same = np.unique(signs, return_index=True, return_inverse=True)
        which = np.append(same, len(distinct)).astype(np.int32)[owners]  # keys without an owner: a number of their own
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        held = np.diff(np.append(first, len(keys))).astype(np.int32)
        single = np.minimum.reduceat(which, first) == np.maximum.reduceat(which, first)
        del which
        weight = np.add.reduceat(np.where(owners < 0, np.uint8(COMMON), np.uint8(1)), first, dtype=np.int32)
        single = np.repeat(single & (weight < COMMON * held), held)
        weight = np.repeat(np.minimum(weight, COMMON).astype(np.uint8), held)
        del first, held
        speaks = np.zeros(nobody + 1, bool)
        speaks[chosen] = True
        kept = np.flatnonzero(speaks[owners] & ~single)
        out += _by_part(signs, sizes, owners[kept], keys[kept], weight[kept], parts)
    kinds = [pa.int64()] + 5 * [pa.binary()]
    names = ["part", "signatures", "sizes", "lengths", "keys", "counts"]
    return pa.table([pa.array([row[at] for row in out], kind) for at, kind in enumerate(kinds)], names=names)


SETS = {
    "doc": pa.int64(), "n": pa.int64(), "singles": pa.int64(), "keys": pa.binary(), "spread": pa.binary(),
    "leading": pa.list_(pa.int64()),
}


def _whole_sets(rows: pa.Table) -> pa.Table:
    """The sets of one part that share enough shingles to have a partner, put together from all ranges."""
    signs, sizes, lengths, keys, counts = [
        np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (
            ("signatures", np.int64), ("sizes", np.int32), ("lengths", np.int32), ("keys", np.uint64), ("counts", np.uint8)
        )
    ]
    docs, chosen, same = np.unique(signs, return_index=True, return_inverse=True)
    owners = np.repeat(same.astype(np.int32), lengths)
    order = np.lexsort((keys, owners))
    owners, keys, counts = owners[order], keys[order], counts[order]
    once = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))  # copies may send a shingle twice
    owners, keys, counts = owners[once], keys[once], counts[once]
    sizes, shared = sizes[chosen].astype(np.int64), np.bincount(owners, minlength=len(docs))
    ends, found = np.append(0, np.cumsum(shared)), []
    for at in np.flatnonzero(100 * shared >= PERCENT * sizes).tolist():
        own, n = slice(ends[at], ends[at + 1]), int(sizes[at])
        singles = n - int(shared[at])  # shingles that no other set has
        leading = np.lexsort((keys[own], counts[own]))[: max(n - _needed(n) + 1 - singles, 0)]
        found.append((docs[at], n, singles, keys[own].tobytes(), spread(keys[own]), keys[own][leading].view(np.int64)))
    columns = [pa.array([row[at] for row in found], kind) for at, kind in enumerate(SETS.values())]
    return pa.table(columns, names=list(SETS))


def _comparable_sets(docs: DataFrame, ranges: int) -> DataFrame:
    """Sets that share enough shingles to have a partner: doc, n, shared ``keys``, their ``spread``
    and ``leading``, the rarest of them, one of which every partner has too."""
    parts = _entries(docs, ranges).groupBy("range").applyInArrow(lambda rows: _shared_in_range(rows, ranges), PART)
    schema = "doc bigint, n bigint, singles bigint, keys binary, spread binary, leading array<bigint>"
    return parts.groupBy("part").applyInArrow(_whole_sets, schema)


def _in_reach() -> Column:
    """Length and positional filter on two documents at the first leading shingle they share."""
    sizes = PERCENT * F.greatest("n", "n2") <= 100 * F.least("n", "n2")
    most = F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2"))
    # All rarer shingles of both lie outside the common part.
    apart = (100 + PERCENT) * (F.col("place") + F.col("place2")) <= (100 - PERCENT) * (F.col("n") + F.col("n2"))
    return sizes & apart & ((100 + PERCENT) * most >= PERCENT * (F.col("n") + F.col("n2")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of at least 75%.

    Needs doc_id (a number) and text. Returns doc_id, ``n_shingles`` and ``component_id``, the
    smallest doc_id that links lead to. Texts with fewer than five words are one shingle; texts
    without words, and null texts, have none and are linked with nothing. Repeated rows are
    returned as often as given. A row without doc_id belongs to the group its text belongs to; where
    no row of the group has one, component_id is null. Words are compared with A-Z in lower case.
    """
    with WorkTables(docs.sparkSession, "near-duplicates") as work:
        sizes = work.store(set_sizes(docs, SHINGLE), "sizes")
        total = sizes.agg(F.sum("n")).first()[0] or 0
        sets = work.store(_comparable_sets(docs, 1 + total // RANGE_KEYS), "sets")
        rows = sets.select("doc", "n", "singles", F.posexplode("leading").alias("at", "key")).select(
            "key", "doc", "n", (F.col("singles") + F.col("at")).alias("place")
        )
        labels = similar_groups(rows, sets, PERCENT, _in_reach(), work)
        return stored(component_ids(sizes, labels), "groups")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that are the first, by doc_id, of their group of near duplicates.

    Repeated rows of that document stay one row. Rows without doc_id all stay.
    """
    seen = duplicate_groups(docs).filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_held"), F.max(F.col("doc_id") != F.col("component_id")).alias("_lost")
    )
    # Stored, so that the planner knows how few these are and leaves the texts where they lie.
    marked = stored(seen.filter("_lost OR _held > 1"), "marked")
    once = docs.join(marked, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(marked.filter("NOT _lost"), "doc_id", "left_semi").select(*docs.columns)
    return once.union(repeated.dropDuplicates(["doc_id"]))
