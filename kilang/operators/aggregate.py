"""Grouped totals and counts under case- and accent-insensitive keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilang.functions.text import fold
from kilang.sources.tables import ensure_checkpoint_dir


def folded_group_totals(
    df: DataFrame,
    exact_keys: Sequence[str],
    folded_keys: Sequence[str],
    sums: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Group on ``exact_keys`` plus ``folded_keys`` compared ignoring case and accents.

    Output has the exact keys, each folded key shown in its smallest exact spelling, one
    ``<name>`` column per entry of ``sums`` (null when the group has only nulls) and one
    BIGINT column per entry of ``counts`` (row counts).

    Grouping on a collated string forces a sort-based aggregate, so the rows are first
    reduced with a hash aggregate on the exact spellings, which Spark combines map-side.
    Only the much smaller set of (keys, spelling) groups is then re-grouped under the
    collation. Sums and counts are decomposable, so the two steps give exact results.
    """
    exact = list(exact_keys) + list(folded_keys)
    partial = df.groupBy(*exact).agg(
        *[F.sum(s).alias(s) for s in sums],
        *[F.count(F.lit(1)).alias(c) for c in counts],
    )
    folded_cols = [fold(k).alias(f"__fold_{k}") for k in folded_keys]
    sum_types = {s: partial.schema[s].dataType for s in sums}
    grouped = partial.groupBy(*exact_keys, *folded_cols).agg(
        *[F.min(k).alias(k) for k in folded_keys],
        *[F.sum(s).cast(sum_types[s]).alias(s) for s in sums],
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
    )
    return grouped.select(*exact_keys, *folded_keys, *sums, *counts)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds."""
    return F.count(F.when(cond, F.lit(1)))


# Distinct spellings small enough to ship to every task with the rows that use them.
BROADCAST_SPELLINGS = 1_000_000


def canonical_spelling(df: DataFrame, column: str, limit: int = BROADCAST_SPELLINGS) -> DataFrame:
    """Replace ``column`` by the smallest spelling that compares equal ignoring case and accents.

    Only the distinct spellings are compared under the collation; the rows then join that
    small mapping on the exact spelling, so any later grouping is an ordinary hash aggregate
    on plain strings. The mapping is broadcast only after its size is counted to be within
    ``limit``; a larger one joins by shuffle. Null stays null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    spellings = df.select(F.col(column).alias("__spelling")).filter(F.col("__spelling").isNotNull()).distinct()
    mapping = spellings.select(
        "__spelling", F.min("__spelling").over(Window.partitionBy(fold("__spelling"))).alias("__canonical")
    ).checkpoint()
    if mapping.count() <= limit:
        mapping = F.broadcast(mapping)
    joined = df.join(mapping, df[column] == mapping["__spelling"], "left")
    return joined.withColumn(column, F.col("__canonical")).drop("__spelling", "__canonical")


# Text of these characters only: two of them compare equal ignoring case and accents exactly
# where their lower-case forms are the same string.
PLAIN_TEXT = r"^[ -~]*\z"


def with_folded_key(df: DataFrame, column: str, key: str, among: DataFrame | None = None) -> DataFrame:
    """Add ``key``, a plain string that is equal where ``column`` is equal ignoring case and accents.

    Comparing and sorting plain strings takes a fraction of the time that collated ones take. Plain
    text gets its lower-case form. Only where other text occurs, its spellings are matched with the
    rest under the collation, once each. ``among`` holds the rows whose spellings count, if not only
    those of ``df``; keys of different calls don't compare. Null stays null.
    """
    lower = F.lower(column)
    among = (df if among is None else among).select(F.col(column).alias("__text")).filter(F.col("__text").isNotNull())
    plain = F.col("__text").rlike(PLAIN_TEXT)
    others = among.filter(~plain).select(F.col("__text").alias("__spelling")).distinct()
    if others.isEmpty():
        return df.withColumn(key, lower)
    same = fold("__spelling") == fold("__text")
    matched = others.join(among.filter(plain), same).groupBy("__spelling").agg(F.min(F.lower("__text")).alias("__plain"))
    smallest = F.min("__spelling").over(Window.partitionBy(fold("__spelling")))
    keys = others.withColumn("__smallest", smallest).join(matched, "__spelling", "left").select(
        "__spelling", F.coalesce("__plain", "__smallest").alias("__key")
    )
    joined = df.join(keys, df[column] == keys["__spelling"], "left")
    return joined.withColumn(key, F.coalesce("__key", lower)).drop("__spelling", "__key")
