"""Delivery bookkeeping: detect files delivered again under the same name or with the same bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def content_fingerprints(lines: DataFrame, file_key: str = "drop_id") -> DataFrame:
    """Per file: line count and two independent 64-bit hash sums over (line number, line).

    Summing per-line hashes is order-independent, so the fingerprint is a plain aggregate
    that Spark combines map-side; no file is ever gathered into one task. Two files share a
    fingerprint when they have the same lines at the same positions (128 hash bits plus the
    count make an accidental match negligible).
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(20,0)")
    return lines.groupBy(file_key).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )


def redelivered_files(drops: DataFrame, lines: DataFrame) -> DataFrame:
    """Deliveries that repeat an earlier one by file name or by content.

    ``earlier_drop_id`` is the latest earlier delivery with the same name or the same bytes;
    ``same_name`` and ``same_bytes`` tell which of the two relations holds with it.
    """
    prints = content_fingerprints(lines)
    files = drops.join(prints, "drop_id", "left").select(
        "drop_id",
        "file_name",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("h1", F.lit(0).cast("decimal(30,0)")).alias("h1"),
        F.coalesce("h2", F.lit(0).cast("decimal(30,0)")).alias("h2"),
    )
    by_name = Window.partitionBy("file_name").orderBy("drop_id")
    by_bytes = Window.partitionBy("line_count", "h1", "h2").orderBy("drop_id")
    linked = files.select(
        "drop_id",
        "file_name",
        F.lag("drop_id").over(by_name).alias("prev_name"),
        F.lag("drop_id").over(by_bytes).alias("prev_bytes"),
    )
    earlier = F.greatest("prev_name", "prev_bytes")
    return linked.filter(earlier.isNotNull()).select(
        "drop_id",
        "file_name",
        earlier.alias("earlier_drop_id"),
        F.coalesce(F.col("prev_name") == earlier, F.lit(False)).alias("same_name"),
        F.coalesce(F.col("prev_bytes") == earlier, F.lit(False)).alias("same_bytes"),
    )
