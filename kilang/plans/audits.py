"""Data-quality audits over the raw tables and what the clean views make of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang.functions.dates import dob_is_placeholder, parse_dob
from kilang.functions.numbers import parse_amount
from kilang.functions.text import normalize_code, strip_accents_upper
from kilang.operators.aggregate import count_where, with_folded_key
from kilang.plans.views import TICKET_KEY, sale_key

# Price text written the clean way: digits in groups of three separated by dots, or plain digits.
PLAIN_PRICE = r"^(\d{1,3}(\.\d{3})*|\d+)$"


def sales_price_rejects(sales_clean_with_text: DataFrame) -> DataFrame:
    """Clean sales whose raw price text is not a plain rupiah amount, with the derived amount."""
    text = F.trim(F.col("price"))
    bad = F.col("price").isNull() | ~text.rlike(PLAIN_PRICE)
    return sales_clean_with_text.filter(bad).select(
        "vin", "customer_id", "invoice_date", "price", parse_amount("price").alias("price_amount")
    )


def sales_duplicate_audit(sales_raw: DataFrame) -> DataFrame:
    """Sales captured more than once under the clean view's key, with their copy counts."""
    grouped = sales_raw.groupBy(*[k.alias(f"__k{i}") for i, k in enumerate(sale_key())]).agg(
        F.min("vin").alias("vin"),
        F.min("customer_id").alias("customer_id"),
        F.min("model").alias("model"),
        F.min("invoice_date").alias("invoice_date"),
        F.min("price").alias("price"),
        F.count(F.lit(1)).alias("copies"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        count_where(F.col("created_at").isNull()).alias("null_created"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "vin", "customer_id", "model", "invoice_date", "price", "copies",
        "first_created", "last_created", "null_created",
    )


def ticket_correction_audit(after_sales_raw: DataFrame) -> DataFrame:
    """Tickets sent more than once: copies, spellings, distinct dates and service codes.

    Most tickets are sent once. They are left out first, as distinct counts copy each row several times.
    """
    keyed = with_folded_key(after_sales_raw, "service_ticket", TICKET_KEY)
    repeated = keyed.groupBy(F.col(TICKET_KEY).alias("__repeated")).agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    rows = keyed.join(repeated, F.col(TICKET_KEY).eqNullSafe(F.col("__repeated")), "left_semi")
    grouped = rows.groupBy(TICKET_KEY).agg(
        F.min("service_ticket").alias("ticket"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("service_ticket").alias("spellings"),
        F.countDistinct("service_date").alias("dates"),
        F.countDistinct(normalize_code("service_type")).alias("types"),
    )
    return grouped.select(
        "ticket", "copies", F.col("spellings").cast("bigint"), F.col("dates").cast("bigint"),
        F.col("types").cast("bigint"),
    )


def customer_dob_rejects(customers_raw: DataFrame) -> DataFrame:
    """Customers whose birth-date text was given but yields no date: placeholder or unparsed."""
    given = F.col("dob").isNotNull() & (F.trim(F.col("dob")) != "")
    rejected = customers_raw.filter(given & parse_dob("dob").isNull())
    return rejected.select(
        "id",
        F.col("dob").alias("dob_text"),
        F.when(dob_is_placeholder("dob"), "placeholder").otherwise("unparsed").alias("reason"),
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Completeness per column: rows, nulls, blank strings and exact distinct values.

    Rows, nulls and blanks of a table come from one aggregate pass. Distinct values are
    counted per column with a hash aggregate on that column alone, which Parquet scans as a
    single column and Spark de-duplicates map-side; a multi-column ``count(DISTINCT)`` would
    instead replicate every row once per column before the shuffle.
    """
    frames = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
            blank = F.count_if(F.trim(c) == "") if isinstance(f.dataType, T.StringType) else F.lit(0)
            aggs.append(blank.alias(f"{f.name}__blanks"))
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("__rows").cast("bigint").alias("rows"),
                F.col(f"{f.name}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{f.name}__blanks").cast("bigint").alias("blanks"),
            )
            for f in df.schema.fields
        ]
        counts = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
        distinct = None
        for f in df.schema.fields:
            one = (
                df.select(f.name).filter(F.col(f.name).isNotNull()).distinct()
                .agg(F.count(F.lit(1)).alias("distinct_values"))
                .select(F.lit(f.name).alias("column_name"), "distinct_values")
            )
            distinct = one if distinct is None else distinct.unionByName(one)
        frames.append(
            counts.join(distinct, "column_name").select(
                F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                F.col("distinct_values").cast("bigint"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_name_variants(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Each exact model spelling across sales and service rows, its folded group and row count.

    Rows are counted per exact spelling first, so the accent-stripping helper only sees the
    handful of distinct spellings, never the raw rows.
    """
    models = sales_raw.select("model").union(after_sales_raw.select("model")).filter(F.col("model").isNotNull())
    counted = models.groupBy(F.col("model").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(strip_accents_upper(F.col("spelling")).alias("model_group"), "spelling", "rows")


def orphan_references(sales_clean: DataFrame, after_sales_clean: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Clean sales and service rows whose customer id is not registered, counted per customer."""
    known = customers_raw.select(F.col("id").alias("customer_id"))

    def orphans(df: DataFrame, source: str) -> DataFrame:
        counted = df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("rows")
        )
        return counted.join(known, "customer_id", "left_anti").select(F.lit(source).alias("source"), "customer_id", "rows")

    return orphans(sales_clean, "sales").unionByName(orphans(after_sales_clean, "service"))
