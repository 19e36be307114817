"""Keep one row per key: the first under an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank"


def keep_first(df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]) -> DataFrame:
    """Rows ranked first within each key under ``order_by``; null keys form one group.

    Expressed as ``row_number() == 1`` so Catalyst plans a partial WindowGroupLimit before
    the shuffle: each map task forwards only its best row per key, which keeps a hot key
    from landing whole on one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def spread_thin_input(scan: DataFrame) -> DataFrame:
    """Spread a table scan that has fewer splits than the cluster has cores.

    The partial limit of ``keep_first`` sorts every row before the shuffle, inside the scan's
    tasks; a table read as one or two splits (a single large row group) would do that on one
    or two cores. A round-robin repartition then costs one cheap exchange and lets every core
    sort. A table with enough splits, the normal case for large tables, is left untouched.
    Meant for plain scans: counting the partitions of a plan that already shuffles would run
    that shuffle early.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores)
    return scan


def tie_breakers(columns: Sequence[str]) -> list[Column]:
    """Ascending order over the remaining columns so ties resolve the same way every run."""
    return [F.col(c).asc_nulls_first() for c in columns]
