"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

The folder holds one Parquet table per name (``customers_raw.parquet``, ``sales_raw.parquet``,
...). Every job reads only what it needs, builds a lazy plan and returns the result as a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from kilang.plans import addresses, audits, customers, datamart, deliveries, reports, sales, stats, vehicles, views
from kilang.plans.customer_merge import REFERRING, CustomerMaster
from kilang.sources import jdbc
from kilang.sources.tables import SCHEMAS, Snapshots, read_table, scratch_dir


class Sources:
    """Lazy accessors for the source tables and the clean views built on them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def customers_clean(self) -> DataFrame:
        return views.customers_clean(self.table("customers_raw"))

    def sales_clean(self) -> DataFrame:
        return views.sales_clean(self.table("sales_raw"))

    def after_sales_clean(self) -> DataFrame:
        return views.after_sales_clean(self.table("after_sales_raw"))

    def curated_addresses(self) -> DataFrame:
        return addresses.curated_from_history(self.table("address_history"))

    def addresses_latest(self) -> DataFrame:
        return views.customer_addresses_latest(self.curated_addresses())


# Cut-off of the reconstruction and merge examples: loads up to the start of 2024.
HISTORY_CUTOFF = dt.datetime(2024, 1, 1)


def customers_clean(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).customers_clean()


def sales_clean(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).sales_clean()


def after_sales_clean(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).after_sales_clean()


def customer_addresses_latest(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).addresses_latest()


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_report(Sources(spark, root).sales_clean())


def sales_report_yearly(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_report(Sources(spark, root).sales_clean(), grain="year")


def service_report(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return reports.service_report(src.after_sales_clean(), src.customers_clean(), src.addresses_latest())


def service_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_type_mix(Sources(spark, root).after_sales_clean())


def top_serviced_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_serviced_vehicles(Sources(spark, root).after_sales_clean())


def address_curated_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated table anew from the whole history, as a snapshot, and read it."""
    snapshots = Snapshots(spark, scratch_dir(spark, "curated"))
    snapshots.write(addresses.latest_versions(Sources(spark, root).table("address_history")), 1)
    return addresses.to_curated(snapshots.read(SCHEMAS["address_history"]))


def sales_area_report(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return sales.sales_area_report(src.sales_clean(), src.table("address_history"))


def sales_month_close_changes(spark: SparkSession, root: str) -> DataFrame:
    return sales.month_close_changes(Sources(spark, root).sales_clean())


def customer_master_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicate customers in all tables, published together, and count what each now has."""
    src = Sources(spark, root)
    master = CustomerMaster(spark, scratch_dir(spark, "customer-master"))
    master.merge({name: src.table(name) for name in ("customers_raw", *REFERRING)})
    return master.overview()


def address_snapshot_asof(spark: SparkSession, root: str) -> DataFrame:
    return addresses.snapshot_asof(Sources(spark, root).table("address_history"), HISTORY_CUTOFF)


def address_versions(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_versions(Sources(spark, root).table("address_history"))


def late_address_rows(spark: SparkSession, root: str) -> DataFrame:
    return addresses.late_address_rows(Sources(spark, root).table("address_history"))


def address_moves(spark: SparkSession, root: str) -> DataFrame:
    return addresses.address_moves(Sources(spark, root).table("address_history"))


def sales_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customers.sales_by_customer_type(src.sales_clean(), src.customers_clean())


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customers.customer_360(src.customers_clean(), src.addresses_latest(), src.sales_clean(), src.after_sales_clean())


def customer_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customers.customer_duplicate_clusters(src.table("customers_raw"), src.customers_clean())


def customers_without_address(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customers.customers_without_address(src.after_sales_clean(), src.addresses_latest(), src.customers_clean())


def fleet_service_load(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return customers.fleet_service_load(src.after_sales_clean(), src.customers_clean())


def vehicle_service_history(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return vehicles.vehicle_service_history(src.sales_clean(), src.after_sales_clean())


def unsold_serviced_vehicles(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return vehicles.unsold_serviced_vehicles(src.after_sales_clean(), src.table("sales_raw"))


def vehicle_ownership_changes(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return vehicles.vehicle_ownership_changes(src.sales_clean(), src.after_sales_clean())


def vehicle_owner_groups(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return vehicles.vehicle_owner_groups(src.sales_clean(), src.after_sales_clean())


def service_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.service_gap_sessions(Sources(spark, root).after_sales_clean())


def sales_service_conversion(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return vehicles.sales_service_conversion(src.sales_clean(), src.after_sales_clean())


def distinct_vehicles_monthly_approx(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.distinct_vehicles_monthly_approx(Sources(spark, root).after_sales_clean())


def price_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    return stats.price_quantiles_by_model(Sources(spark, root).sales_clean())


# Seed of the monthly audit sample; changing it draws a different sample.
AUDIT_SAMPLE_SEED = 20260101
AUDIT_SAMPLE_FRACTION = 0.01


def sales_sample_audit(spark: SparkSession, root: str) -> DataFrame:
    return stats.bernoulli_sample(Sources(spark, root).sales_clean(), AUDIT_SAMPLE_FRACTION, AUDIT_SAMPLE_SEED)


def sales_price_rejects(spark: SparkSession, root: str) -> DataFrame:
    return audits.sales_price_rejects(views.earliest_sales(Sources(spark, root).table("sales_raw")))


def sales_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.sales_duplicate_audit(Sources(spark, root).table("sales_raw"))


def ticket_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.ticket_correction_audit(Sources(spark, root).table("after_sales_raw"))


def customer_dob_rejects(spark: SparkSession, root: str) -> DataFrame:
    return audits.customer_dob_rejects(Sources(spark, root).table("customers_raw"))


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return audits.raw_table_profile({"sales_raw": src.table("sales_raw"), "after_sales_raw": src.table("after_sales_raw")})


def model_name_variants(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return audits.model_name_variants(src.table("sales_raw"), src.table("after_sales_raw"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return audits.orphan_references(src.sales_clean(), src.after_sales_clean(), src.table("customers_raw"))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return deliveries.redelivered_files(src.table("address_drops"), src.table("address_drop_lines"))


def address_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the loads after the cut-off into the curated table as it stood at the cut-off.

    Both states are snapshots; the old one stays readable until the new one is complete.
    """
    history = Sources(spark, root).table("address_history")
    cutoff = F.lit(HISTORY_CUTOFF).cast("timestamp_ntz")
    snapshots = Snapshots(spark, scratch_dir(spark, "curated"))
    snapshots.write(addresses.latest_versions(history.filter(F.col("ingested_at") < cutoff)), 1)
    before = snapshots.read(SCHEMAS["address_history"])
    snapshots.write(addresses.upsert_latest(before, history.filter(F.col("ingested_at") >= cutoff)), 2)
    return addresses.to_curated(snapshots.read(SCHEMAS["address_history"]))


def datamart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Views and reports in one job; the reports are written under the shared checkpoint folder."""
    return datamart.refresh(spark, root, scratch_dir(spark, "datamart"))


def customer_seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Register the intake customers with new ids, twice, to show that a reload adds nothing."""
    src = Sources(spark, root)
    table = customers.CustomerTable(spark, scratch_dir(spark, "customers"))
    table.seed(src.table("customers_raw"))
    intake = src.table("customer_intake")
    table.add(intake)
    table.add(intake)
    return table.read()


def report_database_export(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Append the monthly sales report to a database table and read it back.

    Without ``url`` an in-memory database private to this process is used.
    """
    url = url or f"jdbc:derby:memory:kilang_{uuid.uuid4().hex[:8]};create=true"
    jdbc.write_jdbc(sales_report(spark, root), url, "sales_report")
    return jdbc.read_jdbc(spark, url, "sales_report")
