"""Groups words that differ by one typing error and names the common form of each.

Two words one edit apart agree in their first or in their last half, so words are dealt into groups by
length and half. Within a group, blocks of words are laid out as padded matrices of code points and
compared block against block: the length of the common beginning and of the common end of every pair
comes from column-wise comparisons. Where both together reach the longer word's length less one, one
inserted, deleted or replaced character separates the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilang.sources.tables import WorkTables, stored

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
TILE = 256
CELLS = 1 << 20


def text_words(docs: DataFrame) -> DataFrame:
    """doc_id and each run of Latin letters in a text, A-Z in lower case; null texts have none."""
    runs = F.split(F.coalesce("text", F.lit("")), "[^A-Za-zÀ-ÿ]+")
    long_runs = F.filter(runs, lambda run: F.length(run) >= MIN_LENGTH)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return docs.select("doc_id", F.explode(long_runs).alias("run")).select(
        "doc_id", F.translate("run", upper, lower).alias("word")
    )


def _tiles(words: DataFrame) -> DataFrame:
    """Every word under each half it may share with a near word, in every pair of blocks to compare.

    ``longer`` is the length of the longer word of a pair: the word's own, or one more.
    """
    longer = F.length("word") + F.col("more")
    half = F.floor(longer / 2).cast("int")
    part = F.when(F.col("ending"), F.right("word", half)).otherwise(F.left("word", half))
    halves = words.withColumn("more", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "ending", F.explode(F.array(F.lit(False), F.lit(True)))
    ).select("word", "n", longer.alias("longer"), "ending", part.alias("part"))
    keys = ["longer", "ending", "part"]
    sizes = halves.groupBy(*keys).agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    placed = halves.join(sizes, keys).withColumn("blocks", F.ceil(F.col("held") / TILE)).withColumn(
        "own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    pair = F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other"))
    right = F.col("own") > F.col("other")
    return placed.select(pair.alias("tile"), "longer", "ending", right.alias("right"), (F.col("own") == F.col("other")).alias("alone"), "word", "n")


def _matrix(words: np.ndarray, lengths: np.ndarray, width: int, pad: int, at_end: bool) -> np.ndarray:
    """Code points of each word, one row a word, aligned at its beginning or its end."""
    codes = words.astype(f"<U{width}").view(np.uint32).reshape(len(words), width)
    if at_end:
        codes = np.take_along_axis(codes, (np.arange(width)[None, :] + lengths[:, None]) % width, axis=1)
        filled = np.arange(width)[None, :] >= width - lengths[:, None]
    else:
        filled = np.arange(width)[None, :] < lengths[:, None]
    return np.where(filled, codes, pad)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal leading columns of every left row with every right row, group by group."""
    found = np.zeros((left.shape[0], left.shape[1], right.shape[1]), np.uint8)
    alike = np.ones(found.shape, bool)
    for at in range(left.shape[2]):
        alike &= left[:, :, None, at] == right[:, None, :, at]
        if not alike.any():
            break
        found += alike
    return found


def _near(words: np.ndarray, longer: np.ndarray, ending: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Pairs of positions in ``words`` one edit apart. Rows of ``left`` and ``right`` are groups; -1 fills them."""
    lengths = np.char.str_len(words)
    width = int(lengths.max())
    sides = []
    for at, pad in ((left, 0), (right, 1)):
        both = [np.where((at < 0)[:, :, None], pad, _matrix(words, lengths, width, pad, end)[at]) for end in (False, True)]
        kind = np.uint8 if max(int(x.max()) for x in both) < 256 else np.uint32
        sides.append([x.astype(kind) for x in both])
    start = _common(sides[0][0], sides[1][0])
    end = _common(sides[0][1][:, :, ::-1], sides[1][1][:, :, ::-1])
    top = longer[left[:, 0]][:, None, None]
    near = start.astype(np.int32) + end >= top - 1
    near &= np.maximum(lengths[left][:, :, None], lengths[right][:, None, :]) == top
    near &= ~ending[left[:, 0]][:, None, None] | (start < top // 2)  # else the other half's group has it
    near &= (left[:, :, None] >= 0) & (right[:, None, :] >= 0) & (left[:, :, None] != right[:, None, :])
    group, i, j = np.nonzero(near)
    return left[group, i], right[group, j]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in rows sorted by tile: how many each word has, and the most frequent of them."""

    def best(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        words = np.array(rows["word"].to_pylist(), str)
        n = rows["n"].to_numpy()
        longer, ending, right, alone = [rows[name].to_numpy() for name in ("longer", "ending", "right", "alone")]
        tile = rows["tile"].to_numpy()
        first = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        sizes = np.diff(np.append(first, len(tile)))
        found = []
        shapes = np.where(alone[first], 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int), 0)
        for shape in np.unique(shapes):
            same = np.flatnonzero(shapes == shape)
            if shape:  # small groups of about one size are compared together
                step = max(1, CELLS // int(shape) ** 2)
                for some in (same[at : at + step] for at in range(0, len(same), step)):
                    places = np.arange(shape)[None, :]
                    grid = np.where(places < sizes[some][:, None], first[some][:, None] + places, -1)
                    found.append(_near(words, longer, ending, grid, grid))
                continue
            for at in same:
                rows_of = np.arange(first[at], first[at] + sizes[at])
                one, two = rows_of[~right[rows_of]][None, :], rows_of[right[rows_of]][None, :]
                if one.size and two.size:
                    i, j = _near(words, longer, ending, one, two)
                    found += [(i, j), (j, i)]
        if not found or not sum(len(i) for i, _ in found):
            return
        i, j = (np.concatenate(side) for side in zip(*found))
        names, number = np.unique(words, return_inverse=True)  # in code-point order
        order = np.lexsort((number[j], -n[j], number[i]))
        i, j = number[i][order], j[order]
        start = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
        yield pa.RecordBatch.from_arrays([
            pa.array(names[i[start]]), pa.array(np.diff(np.append(start, len(i)))),
            pa.array(words[j[start]]), pa.array(n[j[start]]),
        ], names=["word", "n_near", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column(0).to_numpy()
        cut = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on in the next batch
        if cut:
            yield from best(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from best(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number and the most frequent one, the first by code point on ties."""
    tiles = _tiles(words).repartition("tile").sortWithinPartitions("tile")
    found = tiles.mapInArrow(_compare, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def variant_groups(occurrences: DataFrame) -> DataFrame:
    """The common form of every word, from a table with one ``word`` a row for each occurrence.

    Counts words of at least 7 characters that occur twice or more. A word's ``form`` is its most
    frequent near word if that occurs at least 10 times as often; ``root`` follows forms to the last.
    Null and short words don't count. Returns word, n, n_near, form, form_n and root.
    """
    with WorkTables(occurrences.sparkSession, "spelling") as work:
        counted = occurrences.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        words = work.store(counted.filter(F.col("n") >= MIN_COUNT), "words")
        named = words.join(near_words(words), "word", "left")
        common = F.col("near_n") >= RATIO * F.col("n")
        named = work.store(named.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"),
        ), "forms")
        # Each step follows a form at least 10 times as frequent, so a few rounds reach every root.
        roots = work.store(named.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
        while True:
            onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            moved = roots.join(onward, "root", "left")
            if moved.filter("further IS NOT NULL").isEmpty():
                break
            roots = work.store(moved.select("word", F.coalesce("further", "root").alias("root")), "roots")
        result = named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        return stored(result.select("word", "form", "root", "n", "n_near", "form_n"), "variants")
