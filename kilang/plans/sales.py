"""Sales by where the buyer lived at the time, and sales that reached the books after month end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilang.functions.bands import price_class
from kilang.functions.dates import period
from kilang.functions.text import strip_accents_upper
from kilang.plans.addresses import PAYLOAD

# Days are numbered from here; 2^16 of them reach to the year 2079.
FIRST_DAY = "1900-01-01"
LEVELS = 16


def _day(day: Column) -> Column:
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
    return F.least(F.greatest(number, F.lit(0)), F.lit((1 << LEVELS) - 1))


def _blocks(start: Column, stop: Column) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... days that make up [start, stop): at most two a size."""

    def of_size(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        first, last = F.ceil(start / size).cast("int"), F.floor(stop / size).cast("int")
        block = lambda at: F.struct(level.alias("level"), at.alias("block"))
        return F.array(
            F.when((first < last) & (first % 2 == 1), block(first)), F.when((first < last) & (last % 2 == 1), block(last - 1))
        )

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), of_size)))


def address_periods(history: DataFrame) -> DataFrame:
    """From which day until before which day each version of an address id was in effect."""
    # Of the versions that begin on one day only the newest can take effect.
    daily = history.withColumn("day", _day(F.col("created_at").cast("date"))).groupBy("id", "day").agg(
        F.max(F.struct("created_at", "ingested_at", "source_file", *PAYLOAD)).alias("row")
    )
    days = daily.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("day", "row"))).alias("rows"))
    following = F.transform("rows", lambda x, at: F.struct(
        x["day"].alias("start"), F.coalesce(F.get(F.col("rows"), at + 1)["day"], F.lit(1 << LEVELS)).alias("stop"),
        x["row"].alias("row"),
    ))
    return days.select("id", F.explode(following).alias("x")).select("id", "x.start", "x.stop", "x.row.*")


def sales_area_report(sales_clean: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly sales by the province and city of the buyer's address on the invoice day.

    An as-of join that must also forget addresses which passed to another customer. The days an
    address was in effect are cut into aligned blocks of days, and each customer's best address per
    block is kept. An invoice day lies in one block of each size, so an equality join on customer and
    block finds the candidates, and the newest wins. Neither side is ever sorted or held by customer:
    a fleet with many addresses and sales is spread over its blocks.
    """
    best = F.max(F.struct("created_at", "ingested_at", "id", "province", "city")).alias("address")
    known = address_periods(history).select(
        "customer_id", F.explode(_blocks(F.col("start"), F.col("stop"))).alias("at"),
        "created_at", "ingested_at", "id", "province", "city",
    ).groupBy("customer_id", F.col("at.level").alias("level"), F.col("at.block").alias("block")).agg(best)

    daily = sales_clean.groupBy("customer_id", "invoice_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price_amount").alias("total")
    )
    wanted = daily.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL").select(
        "customer_id", "invoice_date", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    ).withColumn("block", F.floor(_day(F.col("invoice_date")) / F.pow(F.lit(2), F.col("level"))).cast("int"))
    lived = wanted.join(known, ["customer_id", "level", "block"]).groupBy("customer_id", "invoice_date").agg(
        F.max("address").alias("address")
    )
    placed = daily.join(lived, ["customer_id", "invoice_date"], "left")
    return placed.groupBy(
        period("invoice_date", "year").alias("periode"), F.col("address.province").alias("province"),
        F.col("address.city").alias("city"),
    ).agg(F.sum("sales").alias("sales"), F.sum("total").cast("decimal(30,0)").alias("total"))


def month_close_changes(sales_clean: DataFrame) -> DataFrame:
    """Groups of the monthly sales report that gained sales captured after the month had ended.

    ``closing_total`` is the group's total without them, as it stood at the close. Amounts are summed
    per exact spelling of the model first, so the accent-stripping helper sees few rows.
    """
    closed = F.add_months(F.trunc("invoice_date", "month"), 1).cast("timestamp_ntz")
    late = F.coalesce(F.col("created_at") >= closed, F.lit(False))
    exact = sales_clean.groupBy(
        period("invoice_date").alias("periode"), price_class("price_amount").alias("class"), "model"
    ).agg(
        F.count_if(late).alias("late_sales"), F.sum(F.when(~late, F.col("price_amount"))).alias("closing"),
        F.sum("price_amount").alias("current"),
    )
    spellings = exact.select("model").distinct().select("model", strip_accents_upper("model").alias("model_group"))
    named = exact.join(spellings, exact["model"].eqNullSafe(spellings["model"]))
    return named.groupBy("periode", "class", F.col("model_group").alias("model")).agg(
        F.sum("late_sales").alias("late_sales"), F.sum("closing").cast("decimal(30,0)").alias("closing_total"),
        F.sum("current").cast("decimal(30,0)").alias("current_total"),
    ).filter("late_sales > 0")
