"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that may be gone through up to
``MAX_PASSES`` times. A queued document's virtual finish time is the running total of its source's
tokens divided by the source's target; sorted by finish time over all sources and cut at the
total budget, the mix draws from every source in proportion to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilang.llm.common import words
from kilang.sources.tables import stored

MAX_PASSES = 3
WEIGHTS = (5, 2, 1)
BLOCK_ROWS = 5000


def _running_total(rows: DataFrame, keys: list[str], block: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same ``keys``.

    ``block`` numbers slices of the order, so the totals of earlier slices plus a window inside
    one slice give the sum without any task holding a whole key.
    """
    sums = rows.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.drop("before").withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return counted.join(stored(offsets, "mix-offsets"), [*keys, block]).withColumn(
        "before", F.col("_offset") + F.col("_inside")
    ).drop("_offset", "_inside")


def source_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, one row each in code-point order with null last, ``weights`` in turn."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))


def targets(sources: DataFrame, budget: int, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: a weighted share of ``budget``, at most ``max_passes`` times ``source_size``.

    What a full source cannot take goes to the others by weight, until none is above its limit.
    The driver holds three sums a round; every round fills at least one more source.
    """
    limit = max_passes * F.col("source_size")
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        taken, weight, more = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(~full, 1)),
        ).first()
        new = (budget - taken) / weight if more else share
        if new <= share:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share))
        share = new


def schedule(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The queue of every document: its size, its source's target and its place in the source.

    Needs doc_id and source; ``size`` gives a document's tokens. The budget is the total size of
    all documents. Rows of one doc_id and source count as one document. Documents are shuffled
    by a keyed hash, so a rerun gives the same order. A null source is a source of its own.
    Returns doc_id, source, size, source_size, target, budget and ``before``, the source's tokens
    queued ahead of the document.
    """
    sized = docs.select("doc_id", "source", size.cast("bigint").alias("size"))
    sized = sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sized = stored(
        sized.withColumns({"_turn": F.xxhash64(F.lit(seed), "doc_id"), "_source": F.to_json(F.struct("source"))}),
        "mix-sizes",
    )
    sums = sized.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows")
    )
    sources = stored(source_weights(sums, weights), "mix-sources")
    budget = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    sources = stored(targets(sources, budget).drop("source"), "mix-targets")
    # Slices of the shuffled order, as many per source as its rows call for.
    queue = sized.join(sources, "_source").withColumn(
        "_slice", F.pmod(F.shiftrightunsigned("_turn", 20), F.ceil(F.col("_rows") / BLOCK_ROWS))
    )
    queue = _running_total(queue, ["_source"], "_slice", ["_turn", "doc_id"], "size")
    return stored(
        queue.select("doc_id", "source", "size", "source_size", "target", F.lit(budget).alias("budget"), "before"),
        "mix-queue",
    )


def taken_passes(queue: DataFrame) -> DataFrame:
    """Sort all passes of all documents by virtual finish time and cut the order at the budget.

    Returns doc_id, source and finish, one row each time the mix takes a document. Documents of
    size 0 and documents of sources without words are never taken.
    """
    finish = (F.col("before") + F.col("size") + F.col("pass") * F.col("source_size")) / F.col("target")
    passes = queue.filter("size > 0 AND target > 0").withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)))
    ).withColumn("finish", finish)
    # Every source reaches its target at finish time 1, so ranges of equal width hold about equally many rows.
    ranges = queue.count() // BLOCK_ROWS + 1
    passes = passes.withColumn("_range", F.floor(F.col("finish") * ranges))
    passes = _running_total(passes, [], "_range", ["finish", "source", "doc_id", "pass"], "size")
    return passes.filter(F.col("before") + F.col("size") <= F.col("budget")).select("doc_id", "source", "finish")


def mix_counts(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """Every document with ``passes``, the times the mix takes it (0 to ``MAX_PASSES``), see `schedule`."""
    queue = schedule(docs, size, weights, seed)
    taken = taken_passes(queue).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_from")).agg(
        F.count(F.lit(1)).alias("passes")
    )
    same = (F.col("doc_id") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_from"))
    return queue.join(taken, same, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce("passes", F.lit(0)).alias("passes"),
    )


def mixture(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` as often as taken, in the order of their finish times."""
    taken = taken_passes(schedule(docs, size, weights, seed)).withColumnsRenamed(
        {"doc_id": "_id", "source": "_from", "finish": "_finish"}
    )
    same = (F.col("doc_id") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_from"))
    return docs.join(taken, same).orderBy("_finish", "_id").select(*docs.columns)
