"""The four clean views over the raw tables.

Each view is a lazy DataFrame. Duplicate captures are collapsed with ``keep_first``;
string keys compare ignoring case and accents (trailing spaces count), and a missing
capture time counts as the earliest, so a copy whose capture time was lost still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilang.functions.bands import customer_type
from kilang.functions.dates import parse_dob
from kilang.functions.numbers import AMOUNT_TYPE, parse_amount
from kilang.functions.text import fold, normalize_code, trim_spaces
from kilang.operators.aggregate import with_folded_key
from kilang.operators.dedupe import keep_first, spread_thin_input, tie_breakers

TICKET_KEY = "__ticket"


def customers_clean(customers_raw: DataFrame) -> DataFrame:
    """One row per raw customer: trimmed name, parsed birth date, corporate or individual."""
    name = trim_spaces("name")
    return customers_raw.select(
        "id",
        name.alias("customer_name"),
        parse_dob("dob").alias("dob"),
        customer_type(name).alias("customer_type"),
        "created_at",
    )


def sale_key() -> list:
    """Key of one sale: customer, invoice day, vin, model and the price text as typed.

    Sorting compares customers and days first, so the slower text comparisons are few.
    """
    return [F.col("customer_id"), F.col("invoice_date"), fold("vin"), fold("model"), fold("price")]


def sale_order() -> list:
    """Earliest capture first, a missing capture time counting as earliest."""
    return [F.col("created_at").asc_nulls_first(), *tie_breakers(["vin", "model", "price"])]


def earliest_sales(sales_raw: DataFrame) -> DataFrame:
    """The earliest capture of each sale, raw price text kept."""
    return keep_first(spread_thin_input(sales_raw), sale_key(), sale_order())


def sales_clean(sales_raw: DataFrame) -> DataFrame:
    """Earliest capture of each sale, with the dotted price text turned into an amount.

    '1.000' and '1000' are different texts, so they stay two sales.
    """
    return earliest_sales(sales_raw).select(
        "vin",
        "customer_id",
        "model",
        "invoice_date",
        parse_amount("price").cast(AMOUNT_TYPE).alias("price_amount"),
        "created_at",
    )


def ticket_order() -> list:
    """First capture first, a missing capture time counting as earliest."""
    return [
        F.col("created_at").asc_nulls_first(),
        *tie_breakers(["service_ticket", "vin", "customer_id", "model", "service_date", "service_type"]),
    ]


def earliest_tickets(after_sales_raw: DataFrame) -> DataFrame:
    """The first capture of each service ticket; later corrections are ignored."""
    keyed = with_folded_key(spread_thin_input(after_sales_raw), "service_ticket", TICKET_KEY, among=after_sales_raw)
    return keep_first(keyed, [TICKET_KEY], ticket_order()).drop(TICKET_KEY)


def after_sales_clean(after_sales_raw: DataFrame) -> DataFrame:
    """One row per service ticket, first capture winning, service code upper-cased and trimmed."""
    return earliest_tickets(after_sales_raw).select(
        "service_ticket",
        "vin",
        "customer_id",
        "model",
        "service_date",
        normalize_code("service_type").alias("service_type"),
        "created_at",
    )


def customer_addresses_latest(curated: DataFrame) -> DataFrame:
    """Current address per customer from the curated address table.

    Newest ``created_at`` wins, then newest ``updated_at``, then the higher address id.
    """
    order = [F.col("created_at").desc_nulls_last(), F.col("updated_at").desc_nulls_last(), F.col("id").desc()]
    return keep_first(curated, ["customer_id"], order).select(
        "customer_id", "address", "city", "province", "created_at"
    )
