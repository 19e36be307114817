"""The datamart job: define the clean views, run both reports and publish them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilang.plans import addresses, reports, views
from kilang.sources.tables import SCHEMAS, read_table, table_exists, table_path

VIEW_NAMES = ("customers_clean", "sales_clean", "after_sales_clean", "customer_addresses_latest")
REPORT_NAMES = ("sales_report", "service_report")


def _history(spark: SparkSession, source_root: str) -> DataFrame:
    """The address history, or an empty table when no address file was ever loaded."""
    if table_exists(spark, table_path(source_root, "address_history")):
        return read_table(spark, source_root, "address_history")
    return spark.createDataFrame([], SCHEMAS["address_history"])


def register_views(spark: SparkSession, source_root: str) -> dict[str, DataFrame]:
    """Register the four clean views as temporary views and return them by name."""
    built = {
        "customers_clean": views.customers_clean(read_table(spark, source_root, "customers_raw")),
        "sales_clean": views.sales_clean(read_table(spark, source_root, "sales_raw")),
        "after_sales_clean": views.after_sales_clean(read_table(spark, source_root, "after_sales_raw")),
        "customer_addresses_latest": views.customer_addresses_latest(
            addresses.curated_from_history(_history(spark, source_root))
        ),
    }
    for name, df in built.items():
        df.createOrReplaceTempView(name)
    return built


def refresh(spark: SparkSession, source_root: str, output_root: str) -> DataFrame:
    """Publish the four clean views and both reports as tables under ``output_root``.

    Each clean view is computed once and written; the reports and the row counts then read
    the written tables, so no de-duplication runs twice and the counts come from files.
    Every product is also registered as a temporary view under its name.
    Returns (table_name, row_count).
    """
    out = output_root.rstrip("/")
    built = register_views(spark, source_root)
    published: dict[str, DataFrame] = {}
    for name in VIEW_NAMES:
        built[name].write.mode("overwrite").parquet(f"{out}/{name}")
        published[name] = spark.read.parquet(f"{out}/{name}")
        published[name].createOrReplaceTempView(name)
    produced = {
        "sales_report": reports.sales_report(published["sales_clean"]),
        "service_report": reports.service_report(
            published["after_sales_clean"], published["customers_clean"], published["customer_addresses_latest"]
        ),
    }
    for name, df in produced.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        published[name] = spark.read.parquet(f"{out}/{name}")
        published[name].createOrReplaceTempView(name)
    counts = [(name, df.count()) for name, df in published.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
