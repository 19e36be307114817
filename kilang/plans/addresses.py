"""Address history analytics: the curated table, its history and its anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilang.operators.dedupe import keep_first

PAYLOAD = ("customer_id", "address", "city", "province")


def latest_version_order() -> list[Column]:
    """Winner of an address id: newest created_at, then the later load, then the later file name.

    The payload columns break any remaining tie so a rerun picks the same row.
    """
    return [
        F.col("created_at").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in PAYLOAD],
    ]


def latest_versions(history: DataFrame) -> DataFrame:
    """One history row per address id: the version that takes effect.

    Columns are those of the history table; the curated view renames ``ingested_at``.
    """
    return keep_first(history, ["id"], latest_version_order())


def curated_from_history(history: DataFrame) -> DataFrame:
    """The curated address table: latest version per id, ``updated_at`` being its load time."""
    return to_curated(latest_versions(history))


def to_curated(winners: DataFrame) -> DataFrame:
    return winners.select(
        "id", "customer_id", "address", "city", "province", "created_at",
        F.col("ingested_at").alias("updated_at"),
    )


def snapshot_asof(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The curated table as it stood after the loads up to ``as_of``.

    A filter on ``ingested_at`` reaches the Parquet scan, then the usual rebuild runs.
    """
    loaded = history.filter(F.col("ingested_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return curated_from_history(loaded)


def upsert_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of history rows into a curated table that keeps lineage columns.

    ``target`` has the history columns (``ingested_at`` and ``source_file`` of each winning
    row). Ranking target and batch together equals ranking the whole history, because the
    target already holds each id's best row. Ids only in the target keep their row; rows
    are never deleted.
    """
    cols = list(target.columns)
    return latest_versions(target.unionByName(batch.select(*cols)))


def address_versions(history: DataFrame) -> DataFrame:
    """Slowly changing dimension with history kept: one row per change of an address id.

    Rows are ordered by created_at, ingested_at, source_file; a row whose owner and
    address equal the row just before it is not a new version.
    """
    order = [F.col(c).asc_nulls_first() for c in ("created_at", "ingested_at", "source_file", *PAYLOAD)]
    w = Window.partitionBy("id").orderBy(*order)
    unchanged = None
    for c in PAYLOAD:
        same = F.lag(c).over(w).eqNullSafe(F.col(c))
        unchanged = same if unchanged is None else unchanged & same
    is_first = F.row_number().over(w) == 1
    kept = history.withColumn("__new_version", is_first | ~unchanged).filter("__new_version")
    return kept.select(
        "id",
        F.row_number().over(w).cast("int").alias("version_no"),
        *PAYLOAD,
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"),
    )


def late_address_rows(history: DataFrame) -> DataFrame:
    """History rows that arrived after a newer version of the same id had been loaded.

    Per id, loads are ordered by ``ingested_at``; the newest ``created_at`` among strictly
    earlier loads is a running maximum over a range frame ending before the row's own load,
    so rows of one file never count against each other and no pairs are formed.
    """
    load = F.col("ingested_at")
    per_load = history.groupBy("id", "ingested_at").agg(F.max("created_at").alias("__load_max"))
    w = Window.partitionBy("id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    before = per_load.select("id", "ingested_at", F.max("__load_max").over(w).alias("newest_before"))
    joined = history.join(before, ["id", "ingested_at"], "inner")
    return joined.filter(F.col("newest_before") > F.col("created_at")).select(
        "id", "source_file", "created_at", load.alias("ingested_at"), "newest_before"
    )


def address_moves(history: DataFrame) -> DataFrame:
    """Address ids whose history carries at least two customers, with the current owner."""
    owners = history.groupBy("id").agg(F.countDistinct("customer_id").alias("owners")).filter("owners >= 2")
    current = latest_versions(history).select("id", F.col("customer_id").alias("current_customer_id"))
    return owners.join(current, "id", "inner").select("id", F.col("owners").cast("bigint"), "current_customer_id")
