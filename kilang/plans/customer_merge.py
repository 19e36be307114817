"""Merge customers that are registered more than once, in every table that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilang.plans.customers import customer_duplicate_clusters
from kilang.plans.views import customers_clean
from kilang.sources.tables import SCHEMAS, Snapshots, table_path

# Tables that name a customer in ``customer_id``.
REFERRING = ("sales_raw", "after_sales_raw", "address_history")


class CustomerMaster:
    """The four customer tables, always published together.

    A version is a folder with all of them and ``merged_ids``, which gives each removed id and the id
    that stands for it. ``published/v=<n>`` is written last and makes version n the current one, so
    readers see all tables before a merge or all after it, whenever a job dies. Nothing is changed in
    place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = Snapshots(spark, f"{self.root}/published")

    def _folder(self, version: int) -> str:
        return f"{self.root}/tables/v={version}"

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write all tables as the next version; what a crashed attempt left there is replaced."""
        version = (self.published.latest() or 0) + 1
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(table_path(self._folder(version), name))
        listed = self.spark.createDataFrame([(name,) for name in tables], "name string")
        self.published.write(listed, version)
        return version

    def read(self, name: str) -> DataFrame:
        """A table of the current version."""
        version = self.published.latest()
        if version is None:
            raise LookupError(f"no tables have been published under {self.root}")
        return self.spark.read.parquet(table_path(self._folder(version), name))

    def merge(self, source: dict[str, DataFrame] | None = None) -> int:
        """Merge duplicates of ``source``, or of the current version, and publish the result.

        The smallest id of a cluster stays with its row unchanged; the other rows go, and wherever a
        table names their ids it now names the one that stayed. Rows are never added or lost there.
        Earlier merges stay listed in ``merged_ids``.
        """
        known = source or {name: self.read(name) for name in ("customers_raw", *REFERRING)}
        registered = known["customers_raw"]
        clusters = customer_duplicate_clusters(registered, customers_clean(registered))
        gone = clusters.filter("id != cluster_id").select("id", F.col("cluster_id").alias("kept_id"))
        tables = {"customers_raw": registered.join(gone, "id", "left_anti").select(*SCHEMAS["customers_raw"].names)}
        moved = gone.withColumnRenamed("id", "customer_id")
        for name in REFERRING:
            named = known[name].join(moved, "customer_id", "left")
            kept = F.coalesce("kept_id", "customer_id").alias("customer_id")
            tables[name] = named.select(*[kept if column == "customer_id" else column for column in SCHEMAS[name].names])
        tables["merged_ids"] = gone if source else self._all_merged(gone)
        return self.publish(tables)

    def _all_merged(self, gone: DataFrame) -> DataFrame:
        """Ids merged before and now; who was merged into an id that is gone now follows it."""
        further = gone.select(F.col("id").alias("kept_id"), F.col("kept_id").alias("further"))
        before = self.read("merged_ids").join(further, "kept_id", "left")
        return before.select("id", F.coalesce("further", "kept_id").alias("kept_id")).union(gone)

    def overview(self) -> DataFrame:
        """Each remaining customer, how many registrations it stands for, and its rows in the other tables."""
        merged = self.read("merged_ids").groupBy(F.col("kept_id").alias("id")).agg(F.count(F.lit(1)).alias("merged"))
        out = self.read("customers_raw").select("id", "name").join(merged, "id", "left").select(
            "id", "name", (F.coalesce("merged", F.lit(0)) + 1).alias("registrations")
        )
        for name, column in zip(REFERRING, ("sales", "services", "addresses")):
            held = self.read(name).groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias(column))
            out = out.join(held, "id", "left").withColumn(column, F.coalesce(column, F.lit(0)))
        return out
