"""Vehicle-level analytics joining the clean sales and service views on the VIN."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilang.functions.dates import period
from kilang.operators.graph import connected_components

RETURN_WINDOW_DAYS = 365
VISIT_GAP_DAYS = 7


def vehicle_service_history(sales_clean: DataFrame, after_sales_clean: DataFrame) -> DataFrame:
    """One line per VIN with its sales and service record; both sides aggregate before the join."""
    sales = sales_clean.filter(F.col("vin").isNotNull()).groupBy("vin").agg(
        F.count(F.lit(1)).alias("sales"), F.min("invoice_date").alias("first_invoice")
    )
    services = after_sales_clean.filter(F.col("vin").isNotNull()).groupBy("vin").agg(
        F.count(F.lit(1)).alias("services"),
        F.min("service_date").alias("first_service"),
        F.max("service_date").alias("last_service"),
    )
    joined = sales.join(services, "vin", "full")
    return joined.select(
        "vin",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        "first_invoice",
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        "first_service",
        "last_service",
    )


def unsold_serviced_vehicles(after_sales_clean: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """VINs serviced but never sold (exact VIN match against every raw sale)."""
    services = after_sales_clean.filter(F.col("vin").isNotNull()).groupBy("vin").agg(
        F.count(F.lit(1)).alias("services"),
        F.min("service_date").alias("first_service"),
        F.max("service_date").alias("last_service"),
    )
    sold = sales_raw.select("vin").filter(F.col("vin").isNotNull())
    return services.join(sold, "vin", "left_anti").select(
        "vin", F.col("services").cast("bigint"), "first_service", "last_service"
    )


def _vin_customers(sales_clean: DataFrame, after_sales_clean: DataFrame) -> DataFrame:
    cols = [F.col("vin"), F.col("customer_id")]
    both = sales_clean.select(*cols, F.lit(True).alias("sold")).union(
        after_sales_clean.select(*cols, F.lit(False).alias("sold"))
    )
    return both.filter(F.col("vin").isNotNull() & F.col("customer_id").isNotNull())


def vehicle_ownership_changes(sales_clean: DataFrame, after_sales_clean: DataFrame) -> DataFrame:
    """VINs linked to two or more customers through sales or services, such as resales.

    De-duplicating (vin, customer) pairs first keeps the distinct counts map-side.
    """
    pairs = _vin_customers(sales_clean, after_sales_clean).groupBy("vin", "customer_id").agg(
        F.max(F.col("sold").cast("int")).alias("sold")
    )
    per_vin = pairs.groupBy("vin").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sold").alias("sold_to")
    )
    return per_vin.filter(F.col("customers") >= 2).select(
        "vin", F.col("customers").cast("bigint"), F.col("sold_to").cast("bigint")
    )


def vehicle_owner_groups(sales_clean: DataFrame, after_sales_clean: DataFrame) -> DataFrame:
    """Customers connected through shared vehicles, grouped into connected components."""
    edges = _vin_customers(sales_clean, after_sales_clean).select("customer_id", "vin")
    return connected_components(edges, "customer_id", "vin")


def service_gap_sessions(after_sales_clean: DataFrame, gap_days: int = VISIT_GAP_DAYS) -> DataFrame:
    """Split each VIN's services into visits: a gap of ``gap_days`` or more starts a new one."""
    rows = after_sales_clean.filter(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    w = Window.partitionBy("vin").orderBy("service_date")
    gap = F.datediff(F.col("service_date"), F.lag("service_date").over(w))
    starts = rows.select("vin", "service_date", F.when(gap.isNull() | (gap >= gap_days), 1).otherwise(0).alias("s"))
    running = Window.partitionBy("vin").orderBy("service_date").rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.withColumn("visit_no", F.sum("s").over(running).cast("int"))
    return numbered.groupBy("vin", "visit_no").agg(
        F.min("service_date").alias("visit_start"),
        F.max("service_date").alias("visit_end"),
        F.count(F.lit(1)).alias("services"),
    )


def sales_service_conversion(
    sales_clean: DataFrame, after_sales_clean: DataFrame, window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Share of sales per invoice month whose VIN is serviced within ``window_days`` of the invoice.

    Sales are first reduced to (vin, invoice day, number of sales) and services to distinct
    (vin, service day); a left join on the VIN with the date-range condition then flags each
    sold pair once, so the clean sales are computed a single time.
    """
    sold = (
        sales_clean.filter(F.col("vin").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("vin", "invoice_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    services = after_sales_clean.filter(F.col("vin").isNotNull() & F.col("service_date").isNotNull()).select(
        F.col("vin").alias("s_vin"), "service_date"
    ).distinct()
    cond = (
        (sold["vin"] == services["s_vin"])
        & (services["service_date"] >= sold["invoice_date"])
        & (services["service_date"] <= F.date_add(sold["invoice_date"], window_days))
    )
    flagged = sold.join(services, cond, "left").groupBy("vin", "invoice_date", "n").agg(
        F.max(F.col("s_vin").isNotNull().cast("int")).alias("returned")
    )
    per_month = flagged.groupBy(period("invoice_date").alias("periode")).agg(
        F.sum("n").alias("sold"), F.sum(F.col("n") * F.col("returned")).alias("returned")
    )
    return per_month.select(
        "periode", F.col("sold").cast("bigint"), F.col("returned").cast("bigint"),
        (F.col("returned") / F.col("sold")).alias("rate"),
    )


def distinct_vehicles_monthly_approx(after_sales_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct VINs serviced per month (HyperLogLog++, relative error ``rsd``)."""
    rows = after_sales_clean.filter(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    return rows.groupBy(period("service_date").alias("periode")).agg(
        F.approx_count_distinct("vin", rsd).cast("bigint").alias("vehicles")
    )
