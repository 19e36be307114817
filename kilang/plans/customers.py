"""Customer-level analytics and the customer load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilang.functions.dates import period
from kilang.functions.text import fold, strip_whitespace
from kilang.operators.dedupe import keep_first
from kilang.sources.tables import SCHEMAS, ensure_checkpoint_dir, list_dir, table_exists

CUSTOMER_SCHEMA = SCHEMAS["customers_raw"]


def customer_360(
    customers_clean: DataFrame,
    addresses_latest: DataFrame,
    sales_clean: DataFrame,
    after_sales_clean: DataFrame,
) -> DataFrame:
    """One profile row per customer: identity, current city, purchases and services.

    Sales and services are reduced to one row per customer before they meet the customer
    table, so every join is one-to-one.
    """
    bought = sales_clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("vin").alias("vehicles_bought"), F.sum("price_amount").alias("spend")
    )
    serviced = after_sales_clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("services"), F.max("service_date").alias("last_service")
    )
    city = addresses_latest.select("customer_id", "city")
    profile = (
        customers_clean.withColumnRenamed("id", "customer_id")
        .join(city, "customer_id", "left")
        .join(bought, "customer_id", "left")
        .join(serviced, "customer_id", "left")
    )
    return profile.select(
        F.col("customer_id").alias("id"),
        "customer_name",
        "customer_type",
        "dob",
        "city",
        F.coalesce("vehicles_bought", F.lit(0)).cast("bigint").alias("vehicles_bought"),
        "spend",
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        "last_service",
    )


def customer_duplicate_clusters(customers_raw: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Customers registered under several ids with the same normalised name and birth date.

    The match key is the name with whitespace runs collapsed and ends stripped, compared
    ignoring case and accents, plus the parsed birth date. Rows without a name or date have
    no key. ``cluster_id`` is the smallest id sharing the key.
    """
    name = strip_whitespace(F.regexp_replace(F.col("name"), r"(?U)\s+", " "))
    keyed = customers_raw.select("id", name.alias("key_name")).join(
        customers_clean.select("id", "dob"), "id"
    )
    keyed = keyed.filter(F.col("key_name").isNotNull() & (F.col("key_name") != "") & F.col("dob").isNotNull())
    key = [fold("key_name").alias("__k"), F.col("dob")]
    shared = keyed.groupBy(*key).agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).filter(F.col("cluster_size") >= 2)
    members = keyed.select("id", *key)
    # Aggregate, then join back: a key shared by a huge number of rows is combined map-side
    # and its join partition can be split, where a window would hold it in one task.
    return members.join(shared, ["__k", "dob"], "inner").select(
        "id", "cluster_id", F.col("cluster_size").cast("bigint")
    )


def customers_without_address(
    after_sales_clean: DataFrame, addresses_latest: DataFrame, customers_clean: DataFrame
) -> DataFrame:
    """Serviced customers with no address on file, the '-' rows of the service report."""
    serviced = after_sales_clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("services")
    )
    missing = serviced.join(addresses_latest.select("customer_id"), "customer_id", "left_anti")
    names = customers_clean.select(F.col("id").alias("customer_id"), "customer_name")
    return missing.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", F.col("services").cast("bigint")
    )


def fleet_service_load(after_sales_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Monthly services and distinct vehicles of each corporate customer.

    Services are counted per (customer, month) before the join, so a fleet holding a large
    share of the rows never meets the customer table row by row.
    """
    monthly = after_sales_clean.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", period("service_date").alias("periode")
    ).agg(F.count(F.lit(1)).alias("services"), F.countDistinct("vin").alias("vehicles"))
    corporate = customers_clean.filter(F.col("customer_type") == "CORPORATE").select(
        F.col("id").alias("customer_id")
    )
    return monthly.join(corporate, "customer_id", "left_semi").select(
        "customer_id", "periode", F.col("services").cast("bigint"), F.col("vehicles").cast("bigint")
    )


def sales_by_customer_type(sales_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Monthly sales count and value of corporate and individual buyers (null: unknown buyer)."""
    per_buyer = sales_clean.groupBy(period("invoice_date").alias("periode"), "customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price_amount").alias("total")
    )
    types = customers_clean.select(F.col("id").alias("customer_id"), "customer_type")
    typed = per_buyer.join(types, "customer_id", "left")
    total_type = per_buyer.schema["total"].dataType
    return typed.groupBy("periode", "customer_type").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("total").cast(total_type).alias("total")
    )


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, order_by: str) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``target``, first per key under ``order_by``.

    Stored rows always win; a repeated key in the incoming rows contributes its first row.
    """
    first = keep_first(incoming, [key], [F.col(order_by).asc_nulls_last()])
    return first.join(target.select(key), key, "left_anti")


class CustomerTable:
    """The registered customers as ``<root>/load=<n>/`` partitions; load 0 is the first registration.

    Customers are only ever added: a load appends the incoming customers whose id is not
    registered yet and never rewrites a stored row. Only committed loads are read, so a load
    that died half-way is simply redone under the same number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.root):
            if name.startswith("load=") and table_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read(self, exclude: int | None = None) -> DataFrame:
        parts = [f"{self.root}/load={n}" for n in self.loads() if n != exclude]
        if not parts:
            return self.spark.createDataFrame([], CUSTOMER_SCHEMA)
        return self.spark.read.schema(CUSTOMER_SCHEMA).parquet(*parts)

    def seed(self, registered: DataFrame) -> None:
        if 0 not in self.loads():
            registered.select(*CUSTOMER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/load=0")

    def add(self, intake: DataFrame, load: int | None = None) -> int:
        """Append intake customers with a new id, first per id by ``intake_seq``; returns rows added.

        ``load`` pins the partition (a stream passes its batch number so a replay rewrites
        the same rows); by default the next free number is used.
        """
        load = load if load is not None else max(self.loads(), default=0) + 1
        ensure_checkpoint_dir(self.spark)
        new = insert_if_absent(self.read(exclude=load), intake, "id", "intake_seq")
        new = new.select(*CUSTOMER_SCHEMA.fieldNames()).checkpoint()
        added = new.count()
        if added:
            new.write.mode("overwrite").parquet(f"{self.root}/load={load}")
        return added
