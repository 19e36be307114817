"""Streaming loads and reports: Structured Streaming sources with checkpointed micro-batches.

Every stream reads files as they land (Parquet row batches or landing CSV files), keeps its
progress in a checkpoint folder and can be stopped and restarted at any time. No watermark
is used: late rows must still count or still replace a kept row, so state lives in tables
that micro-batches merge into (see ``kilang.streaming.state``).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang.functions.bands import price_class, service_priority
from kilang.functions.dates import period
from kilang.functions.numbers import AMOUNT_TYPE, parse_amount
from kilang.functions.text import fold, normalize_code
from kilang.operators.aggregate import with_folded_key
from kilang.plans import ingest as address_ingest
from kilang.plans import views
from kilang.plans.customers import CustomerTable
from kilang.sources.landing import DEFAULT_PATTERN, path_key
from kilang.sources.tables import SCHEMAS
from kilang.streaming.state import BUCKET, DEFAULT_BUCKETS, BucketVersions, KeyedState, VersionedTable, digits_hash

SUM_TYPE = "decimal(38,0)"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
TOTAL_TYPE = "decimal(30,0)"


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
) -> None:
    """Run ``handle`` on each micro-batch of ``source``; by default until no input is pending.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; ``{"processingTime":
    "1 day"}`` keeps polling the folder, the default ``{"availableNow": True}`` drains it.
    """
    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def persisted(df: DataFrame):
    """Keep a micro-batch cached while it is read several times, and release it afterwards.

    Its rows are spread over the cluster first. A batch comes in few files, often of one row group
    each, and would keep only as many cores busy.
    """
    df = df.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def parquet_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Rows of Parquet files as they land in ``source_dir``, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def ticket_state(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> KeyedState:
    """First capture per service ticket, as after_sales_clean keeps it."""
    return KeyedState(
        spark, root, SCHEMAS["after_sales_raw"],
        keys=lambda: [F.col(views.TICKET_KEY)],
        order=lambda: views.ticket_order(),
        hashed=lambda: digits_hash(["service_ticket"], []),
        buckets=buckets,
        keyed=lambda rows, among: with_folded_key(rows, "service_ticket", views.TICKET_KEY, among),
    )


def sale_state(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> KeyedState:
    """Earliest capture per sale, as sales_clean keeps it."""
    return KeyedState(
        spark, root, SCHEMAS["sales_raw"],
        keys=views.sale_key,
        order=lambda: views.sale_order(),
        hashed=lambda: digits_hash(["vin", "price"], ["customer_id", "invoice_date"]),
        buckets=buckets,
    )


def clean_tickets(raw_winners: DataFrame) -> DataFrame:
    return raw_winners.withColumn("service_type", normalize_code("service_type"))


def clean_sales(raw_winners: DataFrame) -> DataFrame:
    return raw_winners.select(
        "vin", "customer_id", "model", "invoice_date",
        parse_amount("price").cast(AMOUNT_TYPE).alias("price_amount"), "created_at",
    )


class GroupedTotals:
    """Running per-group totals kept exact under replacement of kept rows.

    Each batch turns the old winners it displaced into negative contributions and the new
    winners into positive ones, and adds them to the totals of the hash buckets they fall in;
    other buckets aren't read or written. Groups that have lost all rows stay with zeros. Totals
    are kept per exact spelling of ``folded`` (a plain hash aggregate); ``read`` combines the
    spellings that compare equal ignoring case and accents and shows the smallest spelling
    that still has rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, exact: list[tuple[str, T.DataType]], folded: str,
        amount: str | None, buckets: int = DEFAULT_BUCKETS,
    ):
        self.buckets = buckets
        self.exact = exact
        self.folded = folded
        self.amount = amount
        fields = [T.StructField(n, t) for n, t in exact] + [
            T.StructField(folded, T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("total", T.DecimalType(38, 0)),
            T.StructField("amounts", T.LongType()),
        ]
        self.table = BucketVersions(spark, root, T.StructType(fields))

    def _names(self) -> list[str]:
        return [n for n, _ in self.exact]

    def contributions(self, rows: DataFrame, sign: int) -> DataFrame:
        """Rows already carrying the group columns, as signed measures."""
        amount = F.col(self.amount) if self.amount else F.lit(None).cast(SUM_TYPE)
        return rows.select(
            *self._names(),
            self.folded,
            F.lit(sign).cast("bigint").alias("rows"),
            (amount.cast(SUM_TYPE) * sign).cast(SUM_TYPE).alias("total"),
            (amount.isNotNull().cast("bigint") * sign).alias("amounts"),
        )

    def apply(self, old: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Publish the totals after ``batch_id`` unless a replay already did."""
        if max(self.table.versions(), default=-1) >= batch_id:
            return
        names = [*self._names(), self.folded]
        bucket = F.pmod(F.xxhash64(*names), F.lit(self.buckets)).cast("int")
        delta = self.contributions(old, -1).unionByName(self.contributions(new, 1))
        touched = [r[0] for r in delta.select(bucket).distinct().collect()]
        if not touched:
            return
        current = self.table.read(touched).unionByName(delta).groupBy(bucket.alias(BUCKET), *names).agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("total").cast(SUM_TYPE).alias("total"),
            F.sum("amounts").cast("bigint").alias("amounts"),
        )
        self.table.write(current, batch_id)

    def read(self) -> DataFrame:
        """Totals per group, spellings of ``folded`` combined ignoring case and accents."""
        return self.table.read().filter("rows != 0").groupBy(*self._names(), fold(self.folded).alias("__fold")).agg(
            F.min(self.folded).alias(self.folded),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("total").cast(SUM_TYPE).alias("total"),
            F.sum("amounts").cast("bigint").alias("amounts"),
        ).drop("__fold")


def _sales_report_rows(sales: DataFrame) -> DataFrame:
    return sales.select(
        period("invoice_date").alias("periode"), price_class("price_amount").alias("class"), "model", "price_amount"
    )


def _service_count_rows(tickets: DataFrame) -> DataFrame:
    return tickets.select(period("service_date", "year").alias("periode"), "customer_id", "vin")


def _daily_sales_rows(sales: DataFrame) -> DataFrame:
    return sales.select("invoice_date", "model", "price_amount")


class TicketDedupeStream:
    """Clean service tickets kept current from a stream of raw service rows.

    ``buckets`` splits the state table; size it so one bucket holds a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = ticket_state(spark, f"{self.root}/state", buckets)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            self.state.merge(rows).commit()

    def run(self, source: DataFrame, trigger: dict | None = None) -> None:
        run_stream(self.spark, source, f"{self.root}/checkpoint", self.handle, trigger)

    def result(self) -> DataFrame:
        return clean_tickets(self.state.current())


class SalesDedupeStream(TicketDedupeStream):
    """Clean sales kept current from a stream of raw sales rows."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = sale_state(spark, f"{self.root}/state", buckets)

    def result(self) -> DataFrame:
        return clean_sales(self.state.current())


class SalesReportStream(SalesDedupeStream):
    """The monthly sales report kept current as raw sales rows stream in."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self.totals = GroupedTotals(
            spark, f"{self.root}/report", [("periode", T.StringType()), ("class", T.StringType())], "model",
            "price_amount", buckets,
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            self._handle(rows, batch_id)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        plan = self.state.merge(batch)
        self.totals.apply(
            _sales_report_rows(clean_sales(plan.old)), _sales_report_rows(clean_sales(plan.new)), batch_id
        )
        plan.commit()

    def report(self) -> DataFrame:
        t = self.totals.read()
        total = F.when(F.col("amounts") > 0, F.col("total")).cast(TOTAL_TYPE)
        return t.select("periode", "class", "model", total.alias("total")).orderBy(
            F.col("periode").asc_nulls_first(), F.col("class").asc_nulls_first(), F.col("model").asc_nulls_first()
        )


class DailySalesStream(SalesDedupeStream):
    """Running daily sales count and value per model."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self.totals = GroupedTotals(
            spark, f"{self.root}/daily", [("invoice_date", T.DateType())], "model", "price_amount", buckets
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            self._handle(rows, batch_id)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        plan = self.state.merge(batch)
        self.totals.apply(_daily_sales_rows(clean_sales(plan.old)), _daily_sales_rows(clean_sales(plan.new)), batch_id)
        plan.commit()

    def report(self) -> DataFrame:
        t = self.totals.read()
        total = F.when(F.col("amounts") > 0, F.col("total")).cast(TOTAL_TYPE)
        return t.select("invoice_date", "model", F.col("rows").alias("sales"), total.alias("total"))


class ServiceCountsStream(TicketDedupeStream):
    """Yearly service counts per vehicle and customer, kept current as service rows arrive."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(spark, root, buckets)
        self.totals = GroupedTotals(
            spark, f"{self.root}/counts", [("periode", T.StringType()), ("customer_id", T.LongType())], "vin", None,
            buckets,
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            self._handle(rows, batch_id)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        plan = self.state.merge(batch)
        self.totals.apply(_service_count_rows(plan.old), _service_count_rows(plan.new), batch_id)
        plan.commit()

    def report(self) -> DataFrame:
        t = self.totals.read()
        return t.select(
            "periode", "vin", "customer_id", F.col("rows").alias("count_service"),
            service_priority(F.col("rows")).alias("priority"),
        )


class HourlyIntakeStream:
    """Raw service rows captured per hour, copies included; late rows still count.

    A streaming aggregation over one-hour windows with no watermark: the state keeps every
    hour (a few tens of thousands over years) and each batch publishes the complete table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        schema = T.StructType(
            [
                T.StructField("window_start", T.TimestampNTZType()),
                T.StructField("window_end", T.TimestampNTZType()),
                T.StructField("rows", T.LongType()),
            ]
        )
        self.table = VersionedTable(spark, f"{self.root}/hourly", schema)

    def counts(self, source: DataFrame) -> DataFrame:
        rows = source.filter(F.col("created_at").isNotNull())
        return rows.groupBy(F.window("created_at", "1 hour")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rows"
        )

    def run(self, source: DataFrame, trigger: dict | None = None) -> None:
        query = (
            self.counts(source).writeStream.outputMode("complete")
            .foreachBatch(lambda df, batch_id: self.table.write(df, batch_id))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def result(self) -> DataFrame:
        return self.table.read()


class CustomerIntakeStream:
    """Register new customers from a stream of intake rows, never overwriting stored ones.

    Micro-batch b appends its new customers as load b+1 of the customer table; a replay of
    the batch compares against every other load and rewrites the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = CustomerTable(spark, f"{self.root}/customers")

    def seed(self, registered: DataFrame) -> None:
        self.table.seed(registered)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(batch, load=batch_id + 1)

    def run(self, source: DataFrame, trigger: dict | None = None) -> None:
        run_stream(self.spark, source, f"{self.root}/checkpoint", self.handle, trigger)

    def result(self) -> DataFrame:
        return self.table.read()


class AddressFileStream:
    """Address files picked up from the landing folder as a stream, each batch fully loaded.

    The stream lists new files (the binary-file source, content never selected); each
    micro-batch hands its listed files to the batch load, which quarantines bad files, appends
    history, writes a curated snapshot and records the ledger. The ledger makes a replayed
    batch a no-op; the checkpoint makes a restart resume after the last finished batch.
    """

    def __init__(self, spark: SparkSession, landing_glob: str, store: address_ingest.AddressStore, root: str):
        self.spark = spark
        self.landing_glob = landing_glob
        self.store = store
        self.root = root.rstrip("/")

    def source(self, files_per_batch: int = 1, archive_dir: str | None = None) -> DataFrame:
        """New landing files as a stream of listing rows, the file content never read.

        With ``archive_dir`` the stream moves files it has processed there. That is off by
        default: the stream would also move files the load rejected, which a later run
        should retry from the landing folder.
        """
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", DEFAULT_PATTERN)
        )
        if archive_dir is not None:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
        return reader.load(self.landing_glob).select("path", "length", "modificationTime")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.withColumn("path", path_key("path"))
        if not files.isEmpty():
            landing = self.landing_glob.split("*", 1)[0].rstrip("/")
            address_ingest.ingest(self.spark, landing, self.store, listing=files)

    def run(self, files_per_batch: int = 1, trigger: dict | None = None, archive_dir: str | None = None) -> None:
        source = self.source(files_per_batch, archive_dir)
        run_stream(self.spark, source, f"{self.root}/checkpoint", self.handle, trigger)

