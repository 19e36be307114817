"""Streaming jobs give the batch answer after a stop and a restart, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from kilang.plans import views
from kilang.sources.tables import SCHEMAS
from kilang.streaming import streams
from kilang.streaming.state import BucketVersions
from tests.compare import assert_same_rows

D = dt.date
T0 = dt.datetime(2025, 1, 1, 8, 0)

# Made-up service rows: repeats, a later copy with an earlier time, a null time, case variants.
TICKETS = [
    ("T1", "V1", 1, "KESTRA", D(2025, 1, 2), " pm ", T0),
    ("T2", "V1", 1, "Kestrá", D(2025, 1, 20), "GR", T0 + dt.timedelta(hours=1)),
    ("t1", "V1", 1, "KESTRA", D(2025, 1, 3), "BP", T0 + dt.timedelta(days=2)),
    ("T3", "V2", 2, "MARLO", D(2024, 5, 1), "AC", T0),
    ("T2", "V9", 9, "MARLO", D(2025, 2, 1), "WR", T0 - dt.timedelta(days=1)),
    (None, "V3", 3, "MARLO", D(2025, 3, 1), "PM", T0),
    ("T3", "V2", 2, "MARLO", D(2024, 6, 1), "pm", None),
    ("T4", "V1", 1, None, None, None, T0),
]

# Made-up sales rows with copies, a null capture time arriving last and two spellings of one price.
SALES = [
    ("V1", 1, "RAIZA", D(2025, 3, 1), "350.000.000", T0),
    ("V1", 1, "raiza", D(2025, 3, 1), "350.000.000", T0 + dt.timedelta(hours=1)),
    ("V2", 2, "VELOS", D(2025, 3, 9), "1.000", T0),
    ("V2", 2, "VELOS", D(2025, 3, 9), "1000", T0),
    ("V3", 3, "VELÓS", D(2025, 4, 2), "Rp 5", T0),
    ("V1", 1, "RAIZA", D(2025, 3, 1), "350.000.000", None),
    ("V4", None, None, None, None, None),
]


def land(spark, rows, table, folder, start):
    """Write each row as its own Parquet file with increasing modification times."""
    for i, row in enumerate(rows):
        out = os.path.join(folder, f"part-{start + i:04d}")
        spark.createDataFrame([row], SCHEMAS[table]).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"r{start + i:04d}.parquet")
                os.rename(os.path.join(out, f), target)
                os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def feed_twice(spark, job, rows, table):
    folder = tempfile.mkdtemp(prefix="kilang-stream-src-")
    half = len(rows) // 2
    land(spark, rows[:half], table, folder, 0)
    job.run(streams.parquet_stream(spark, folder, SCHEMAS[table]))
    land(spark, rows[half:], table, folder, half)
    job.run(streams.parquet_stream(spark, folder, SCHEMAS[table]))


def test_ticket_stream_equals_clean_view(spark):
    job = streams.TicketDedupeStream(spark, tempfile.mkdtemp(prefix="kilang-stream-"))
    feed_twice(spark, job, TICKETS, "after_sales_raw")
    batch = views.after_sales_clean(spark.createDataFrame(TICKETS, SCHEMAS["after_sales_raw"]))
    assert_same_rows([tuple(r) for r in job.result().collect()], [tuple(r) for r in batch.collect()])


def test_hourly_intake_counts_every_copy(spark):
    job = streams.HourlyIntakeStream(spark, tempfile.mkdtemp(prefix="kilang-stream-"))
    feed_twice(spark, job, TICKETS, "after_sales_raw")
    got = {r["window_start"]: r["rows"] for r in job.result().collect()}
    assert got == {
        dt.datetime(2025, 1, 1, 8): 4, dt.datetime(2025, 1, 1, 9): 1, dt.datetime(2025, 1, 3, 8): 1,
        dt.datetime(2024, 12, 31, 8): 1,
    }


def test_customer_intake_stream_never_overwrites(spark):
    registered = [(1, "Stored", "1990-01-01", T0)]
    intake = [
        (1, 1, "Changed", None, T0), (2, 2, "New", "2000-01-01", T0), (3, 2, "New again", None, T0),
        (4, 3, "Third", None, None),
    ]
    job = streams.CustomerIntakeStream(spark, tempfile.mkdtemp(prefix="kilang-stream-"))
    job.seed(spark.createDataFrame(registered, SCHEMAS["customers_raw"]))
    feed_twice(spark, job, intake, "customer_intake")
    got = sorted((r["id"], r["name"]) for r in job.result().collect())
    assert got == [(1, "Stored"), (2, "New"), (3, "Third")]


def test_restart_without_new_input_changes_nothing(spark):
    job = streams.ServiceCountsStream(spark, tempfile.mkdtemp(prefix="kilang-stream-"))
    folder = tempfile.mkdtemp(prefix="kilang-stream-src-")
    land(spark, TICKETS, "after_sales_raw", folder, 0)
    job.run(streams.parquet_stream(spark, folder, SCHEMAS["after_sales_raw"]))
    first = sorted(map(str, job.report().collect()))
    versions = job.totals.table.versions()
    job.run(streams.parquet_stream(spark, folder, SCHEMAS["after_sales_raw"]))
    assert sorted(map(str, job.report().collect())) == first
    assert job.totals.table.versions() == versions


def test_merging_a_batch_twice_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="kilang-state-")
    state = streams.ticket_state(spark, root, buckets=4)
    batch = spark.createDataFrame(TICKETS, SCHEMAS["after_sales_raw"])
    state.merge(batch).commit()
    first = sorted(map(str, state.current().collect()))
    again = state.merge(batch)
    assert again.old.count() == again.new.count()
    again.commit()
    assert sorted(map(str, state.current().collect())) == first


def test_a_crash_during_commit_leaves_the_state_as_it_was(spark):
    root = tempfile.mkdtemp(prefix="kilang-state-")
    state = streams.ticket_state(spark, root, buckets=2)
    state.merge(spark.createDataFrame(TICKETS[:3], SCHEMAS["after_sales_raw"])).commit()
    before = sorted(map(str, state.current().collect()))
    rest = spark.createDataFrame(TICKETS[3:], SCHEMAS["after_sales_raw"])
    state.merge(rest).commit()
    os.remove(os.path.join(root, "v=1", "_SUCCESS"))  # as if the write had stopped before its end
    restarted = streams.ticket_state(spark, root, buckets=2)
    assert sorted(map(str, restarted.current().collect())) == before
    restarted.merge(rest).commit()
    clean = views.after_sales_clean(spark.createDataFrame(TICKETS, SCHEMAS["after_sales_raw"]))
    got = streams.clean_tickets(restarted.current()).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in clean.collect()])


def test_replaced_versions_go_and_untouched_buckets_stay(spark):
    root = tempfile.mkdtemp(prefix="kilang-state-")
    state = streams.ticket_state(spark, root, buckets=64)
    for turn in range(5):
        rows = [("T1", "V1", turn, "MARLO", D(2025, 1, 2), "PM", T0 - dt.timedelta(days=turn))]
        rows += [("T2", "V2", 2, "MARLO", D(2025, 1, 2), "PM", T0)] if turn == 0 else []
        state.merge(spark.createDataFrame(rows, SCHEMAS["after_sales_raw"])).commit()
    assert list(state.table.versions()) == [0, 3, 4]
    assert sorted((r["service_ticket"], r["customer_id"]) for r in state.current().collect()) == [("T1", 4), ("T2", 2)]


def test_a_large_bucket_is_written_by_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="kilang-state-")
    table = BucketVersions(spark, root, SCHEMAS["customers_raw"])
    # Made-up customers, all in one bucket.
    rows = spark.range(4000, numPartitions=4).selectExpr(
        "id", "'A' AS name", "CAST(NULL AS STRING) AS dob", "CAST(NULL AS TIMESTAMP_NTZ) AS created_at", "0 AS __bucket"
    )
    table.write(rows, 0)
    files = [name for name in os.listdir(os.path.join(root, "v=0", "__bucket=0")) if name.endswith(".parquet")]
    assert len(files) == 4
    assert table.read().count() == 4000


def test_a_merge_counts_only_once_it_is_committed(spark):
    state = streams.ticket_state(spark, tempfile.mkdtemp(prefix="kilang-state-"), buckets=2)
    state.merge(spark.createDataFrame(TICKETS[:2], SCHEMAS["after_sales_raw"])).commit()
    before = sorted(map(str, state.current().collect()))
    plan = state.merge(spark.createDataFrame(TICKETS[4:5], SCHEMAS["after_sales_raw"]))
    assert [r["vin"] for r in plan.old.collect()] == ["V1"] and [r["vin"] for r in plan.new.collect()] == ["V9"]
    assert sorted(map(str, state.current().collect())) == before
    plan.commit()
    assert sorted(r["vin"] for r in state.current().collect()) == ["V1", "V9"]


def test_stored_and_new_rows_meet_by_a_number_not_by_their_texts(spark, tmp_path, monkeypatch):
    state = streams.sale_state(spark, str(tmp_path / "state"))
    plans, prepare = [], state.table.prepare

    def noted(merged, version):
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return prepare(merged, version)

    monkeypatch.setattr(state.table, "prepare", noted)
    row = ("V1", 1, "KESTRA", dt.date(2025, 1, 2), "1.000", None)
    state.merge(spark.createDataFrame([row, row], SCHEMAS["sales_raw"])).commit()
    last_exchange = next(line for line in plans[0].split("\n") if "Exchange hashpartitioning" in line)
    assert re.search(r"hashpartitioning\(__hash#\d+L?, \d+\)", last_exchange)
    assert state.current().count() == 1
