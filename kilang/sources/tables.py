"""Raw and curated tables: fixed schemas, reading, appending and versioned snapshots."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers_raw": _schema(("id", L), ("name", S), ("dob", S), ("created_at", TS)),
    "customer_intake": _schema(("intake_seq", L), ("id", L), ("name", S), ("dob", S), ("created_at", TS)),
    "sales_raw": _schema(
        ("vin", S), ("customer_id", L), ("model", S), ("invoice_date", D), ("price", S), ("created_at", TS)
    ),
    "after_sales_raw": _schema(
        ("service_ticket", S), ("vin", S), ("customer_id", L), ("model", S),
        ("service_date", D), ("service_type", S), ("created_at", TS),
    ),
    "address_history": _schema(
        ("id", L), ("customer_id", L), ("address", S), ("city", S), ("province", S),
        ("created_at", TS), ("source_file", S), ("ingested_at", TS),
    ),
    "address_drops": _schema(("drop_id", L), ("file_name", S), ("arrived_at", TS)),
    "address_drop_lines": _schema(("drop_id", L), ("line_no", T.IntegerType()), ("line", S)),
    "branch_drops": _schema(("drop_id", L), ("file_name", S), ("arrived_at", TS), ("content", S)),
}

CURATED_ADDRESS = _schema(
    ("id", L), ("customer_id", L), ("address", S), ("city", S), ("province", S),
    ("created_at", TS), ("updated_at", TS),
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its fixed schema, so types never depend on inference."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where intermediate tables may be written.

    Taken from the session (``spark.checkpoint.dir``). A cluster session without one is an
    error, since executors need a folder they all see; a local session without one gets a
    new temporary folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if not conf:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder for its tables")
            conf = tempfile.mkdtemp(prefix="kilang-checkpoints-")
        sc.setCheckpointDir(conf)
        found = sc.getCheckpointDir()
    return found


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has its folder before a job uses it."""
    shared_dir(spark)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables."""
    return f"{shared_dir(spark).rstrip('/')}/kilang/{purpose}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    The plan restarts from the files, so a lost executor repeats one step, and the planner
    knows the table's real size when it chooses between broadcasting and shuffling. Nothing
    reads the step's shuffle files again, so Spark is told to drop them when it is done.
    """
    return _written(df, purpose)[0]


def _written(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder of tables that this run wrote itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class WorkTables:
    """The intermediate tables of one job, each gone once it has been replaced or the job ends.

    ``store`` writes a table like ``stored`` does. Storing another one under the same name deletes
    the one before it, which only the new one may have read. Leaving the ``with`` block deletes the
    rest, so a result must be stored elsewhere before.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        table, path = _written(df, f"{self.purpose}-{name}")
        self.drop(name)
        self.paths[name] = path
        return table

    def drop(self, name: str) -> None:
        if name in self.paths:
            remove(self.spark, self.paths.pop(name))

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_: object) -> None:
        for name in list(self.paths):
            self.drop(name)


class Snapshots:
    """A table kept as numbered complete versions: ``<root>/v=<n>/``.

    Parquet cannot be updated in place and a job must not overwrite what it reads, so each
    change writes a whole new version. A version counts only once its ``_SUCCESS`` marker
    exists, so a reader never sees a half-written version, and rewriting the same version
    number after a crash replaces the partial attempt.
    """

    _VERSION = re.compile(r"^v=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.root):
            m = self._VERSION.match(name)
            if m and table_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, schema: T.StructType, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.schema(schema).parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local Python file access."""
    return path[len("file:"):] if path.startswith("file:") else path
