"""Keyed state tables for micro-batch merges: one row per key, rewritten one bucket at a time.

A stream that must replace a kept row when a better copy arrives later (an earlier capture
time, a null capture time) cannot use watermark-based de-duplication, which only drops late
copies. Instead each micro-batch merges into a table that holds the current winner per key.
The table is split by a hash bucket of the key, and a batch writes a new version of only the
buckets its rows fall in, so the cost of a batch follows the batch and the touched buckets, not
the whole table. A version counts from the moment its ``_SUCCESS`` marker exists: after a crash
during the write, readers and the next batch still find every bucket as it was.

Merging is idempotent (the winner of winner-plus-batch is stable), so replaying a batch
after a failure leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang.operators.dedupe import keep_first
from kilang.sources.tables import list_dir, remove, table_exists

BUCKET = "__bucket"
SOURCE = "__from_batch"
RANK = "__rank"
HASH = "__hash"
# What the last merge did to a stored row: 1 for a new winner, -1 for one it displaced, else 0.
CHANGE = "__change"
# Buckets of a state table; raise it so one bucket stays a few hundred megabytes.
DEFAULT_BUCKETS = 16


def digits_hash(text_keys: Sequence[str], exact_keys: Sequence[str]) -> Column:
    """Hash that agrees for keys equal under case- and accent-insensitive comparison.

    Collated strings do not hash by their collation, so this hashes only what folding
    cannot change: the digits of the text keys and the exact keys as they are.
    """
    parts = [F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"[^0-9]", "") for c in text_keys]
    parts += [F.col(c) for c in exact_keys]
    return F.xxhash64(F.lit(0), *parts)


class BucketVersions:
    """A table in hash buckets, each with versions of its own: ``<root>/v=<n>/__bucket=<b>``.

    The newest complete version of each bucket makes up the table. A bucket can't become empty
    again, as its last rows would come back. The version before the newest stays for readers that
    still have it open; older ones go if this object wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.written: set[int] = set()

    def versions(self) -> dict[int, set[int]]:
        """The complete versions, oldest first, with the buckets that each one holds."""
        found = sorted(int(name[2:]) for name in list_dir(self.spark, self.root) if name.startswith("v="))
        held = {v: list_dir(self.spark, f"{self.root}/v={v}") for v in found}
        start = f"{BUCKET}="
        return {
            v: {int(name[len(start):]) for name in names if name.startswith(start)}
            for v, names in held.items() if "_SUCCESS" in names
        }

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        newest = {b: v for v, held in self.versions().items() for b in held}
        paths = [f"{self.root}/v={v}/{BUCKET}={b}" for b, v in newest.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int) -> None:
        """Replace the buckets that ``df`` has rows of (column ``__bucket``) by its rows."""
        self.prepare(df, version)
        self.publish(version)

    def prepare(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version that doesn't count yet, and read its rows back.

        The tasks that hold the rows write them. Moving each bucket to one task first would leave
        a large table to as many tasks as it has buckets.
        """
        path = f"{self.root}/v={version}"
        df.select(*self.schema.fieldNames(), BUCKET).write.mode("overwrite").options(
            **{"partitionOverwriteMode": "static", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        ).partitionBy(BUCKET).parquet(path)
        if not list_dir(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def publish(self, version: int) -> None:
        """Let a prepared version count from now on."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={version}/_SUCCESS")
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
        self.written.add(version)
        self._clear()

    def _clear(self) -> None:
        newer: dict[int, int] = {}
        for version, held in reversed(self.versions().items()):
            old = {b for b in held if newer.get(b, 0) >= 2}
            for b in held:
                newer[b] = newer.get(b, 0) + 1
            if version not in self.written or not old:
                continue
            for path in [f"v={version}"] if old == held else [f"v={version}/{BUCKET}={b}" for b in old]:
                remove(self.spark, f"{self.root}/{path}")


class KeyedState:
    """Current winner per key, stored in ``buckets`` by ``hashed``, which equal keys have in common.

    ``keyed`` adds the columns that ``keys`` needs besides the stored ones. It gets the rows and those
    among which their keys are compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: Callable[[], list[Column]],
        order: Callable[[], list[Column]],
        hashed: Callable[[], Column],
        buckets: int = DEFAULT_BUCKETS,
        keyed: Callable[[DataFrame, DataFrame], DataFrame] = lambda rows, among: rows,
    ):
        self.spark = spark
        self.table = BucketVersions(spark, root, T.StructType([*schema.fields, T.StructField(CHANGE, T.IntegerType())]))
        self.schema = schema
        self.keys = keys
        self.order = order
        self.hashed = hashed
        self.buckets = buckets
        self.keyed = keyed

    def current(self) -> DataFrame:
        return self._winners(self.table.read())

    def _winners(self, stored: DataFrame) -> DataFrame:
        return stored.filter(F.coalesce(CHANGE, F.lit(0)) >= 0).select(*self.schema.fieldNames())

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(HASH, self.hashed()).withColumn(BUCKET, F.pmod(HASH, F.lit(self.buckets)).cast("int"))

    def merge(self, batch: DataFrame) -> "MergePlan":
        """Prepare the merge of ``batch``: the winners it displaces and those it brings.

        The batch is first reduced to its best row per key (a partial window limit keeps a
        hot key from reaching one task whole). Stored winners of the touched buckets and the
        reduced batch then meet in one window: each key has at most two rows and the first one
        wins, the stored one if they are equal. The result is written once, as the next version
        of those buckets, with the displaced winners marked. ``old`` and ``new`` are filters of it.
        The version counts only after ``commit()``, so a caller can publish what depends on the
        winners (a report delta) before the state moves on. The next merge replaces it otherwise.
        """
        batch = self._placed(batch.select(*self.schema.fieldNames()))
        touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
        if not touched:
            empty = self.spark.createDataFrame([], self.schema)
            return MergePlan(empty, empty, lambda: None)
        before = self._placed(self._winners(self.table.read(touched)))
        rows = before.withColumn(SOURCE, F.lit(0)).unionByName(batch.withColumn(SOURCE, F.lit(1)))
        keyed = self.keyed(rows, rows)
        # Sorted by a number first, few rows are compared by their texts.
        keys = [F.col(HASH), *self.keys()]
        best = keep_first(keyed.filter(F.col(SOURCE) == 1), keys, self.order())
        ranked = Window.partitionBy(*keys).orderBy(*self.order(), SOURCE)
        # No key has more than two rows now, so they meet by the number alone and no text is hashed.
        merged = (
            keyed.filter(F.col(SOURCE) == 0).unionByName(best).repartition(HASH)
            .withColumn(RANK, F.row_number().over(ranked))
            .filter((F.col(RANK) == 1) | (F.col(SOURCE) == 0))
            .withColumn(CHANGE, F.when(F.col(RANK) == 1, F.col(SOURCE)).otherwise(-1))
        )
        version = max(self.table.versions(), default=-1) + 1
        prepared = self.table.prepare(merged, version)
        old, new = [prepared.filter(F.col(CHANGE) == change).select(*self.schema.fieldNames()) for change in (-1, 1)]
        return MergePlan(old, new, lambda: self.table.publish(version))


class MergePlan:
    """The winners that a batch displaces, those it brings, and the step that makes them count."""

    def __init__(self, old: DataFrame, new: DataFrame, commit: Callable[[], None]):
        self.old = old
        self.new = new
        self.commit = commit


class VersionedTable:
    """A small table kept as one complete version per micro-batch: ``<root>/v=<batch_id>``.

    A replayed batch writes its version again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.root):
            if name.startswith("v=") and table_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={vs[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={version}")
