"""Clean views and reports on the warehouse's own sample rows and on odd rows built here."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from kilang import jobs
from kilang.plans import addresses, views
from kilang.sources.tables import CURATED_ADDRESS, SCHEMAS

D = dt.date
TS = dt.datetime(2025, 1, 1, 8, 0)


def customers(spark):
    rows = [
        (1, "Antonio", "1998-08-04", TS), (2, "Brandon", "2001-04-21", TS), (3, "Charlie", "1980/11/15", TS),
        (4, "Dominikus", "14/01/1995", TS), (5, "Erik", "1900-01-01", TS), (6, "PT Black Bird", None, TS),
    ]
    return spark.createDataFrame(rows, SCHEMAS["customers_raw"])


def sales(spark):
    rows = [
        ("JIS8135SAD", 1, "RAIZA", D(2025, 3, 1), "350.000.000", TS),
        ("MAS8160POE", 3, "RANGGO", D(2025, 5, 19), "430.000.000", TS),
        ("JLK1368KDE", 4, "INNAVO", D(2025, 5, 22), "600.000.000", TS),
        ("JLK1869KDF", 6, "VELOS", D(2025, 8, 2), "390.000.000", TS),
        ("JLK1962KOP", 6, "VELOS", D(2025, 8, 2), "390.000.000", TS),
    ]
    return spark.createDataFrame(rows, SCHEMAS["sales_raw"])


def tickets(spark):
    rows = [
        ("T124-kgu1", "MAS8160POE", 3, "RANGGO", D(2025, 7, 11), "BP", TS),
        ("T560-jga1", "JLK1368KDE", 4, "INNAVO", D(2025, 8, 4), "PM", TS),
        ("T521-oai8", "POI1059IIK", 5, "RAIZA", D(2026, 9, 10), "GR", TS),
    ]
    return spark.createDataFrame(rows, SCHEMAS["after_sales_raw"])


def curated(spark):
    at = dt.datetime(2026, 3, 1, 14, 24, 40, 12000)
    rows = [
        (1, 1, "Jalan Mawar V, RT 1/RW 2", "Bekasi", "Jawa Barat", at, at),
        (2, 3, "Jl Ababil Indah", "Tangerang Selatan", "Jawa Barat", at, at),
        (3, 4, "Jl. Kemang Raya 1 No 3", "Jakarta Pusat", "Dki Jakarta", at, at),
        (4, 6, "Astra Tower Jalan Yos Sudarso 12", "Jakarta Utara", "Dki Jakarta", at, at),
    ]
    return spark.createDataFrame(rows, CURATED_ADDRESS)


def test_customers_view_sample(spark):
    got = {r["id"]: (r["dob"], r["customer_type"]) for r in views.customers_clean(customers(spark)).collect()}
    assert got == {
        1: (D(1998, 8, 4), "INDIVIDUAL"), 2: (D(2001, 4, 21), "INDIVIDUAL"), 3: (D(1980, 11, 15), "INDIVIDUAL"),
        4: (D(1995, 1, 14), "INDIVIDUAL"), 5: (None, "INDIVIDUAL"), 6: (None, "CORPORATE"),
    }


def test_sales_spelt_two_ways_stay_two_sales(spark):
    rows = [
        ("V1", 1, "RAIZA", D(2025, 1, 1), "1.000", TS),
        ("V1", 1, "RAIZA", D(2025, 1, 1), "1000", TS),
        ("v1", 1, "raizá", D(2025, 1, 1), "1.000", TS + dt.timedelta(hours=1)),
        ("V1", 1, "RAIZA", D(2025, 1, 1), "1.000", None),
        ("V1", 1, "RAIZA ", D(2025, 1, 1), "1.000", TS),
    ]
    df = views.sales_clean(spark.createDataFrame(rows, SCHEMAS["sales_raw"]))
    got = sorted((r["model"], r["price_amount"], str(r["created_at"])) for r in df.collect())
    # The null capture wins its group; a trailing space makes another sale.
    assert got == [("RAIZA", Decimal(1000), str(TS)), ("RAIZA", Decimal(1000), "None"), ("RAIZA ", Decimal(1000), str(TS))]


def test_ticket_groups_ignore_case_and_null_capture_wins(spark):
    rows = [
        ("T1", "V", 1, "M", D(2025, 1, 1), "pm", TS),
        ("t1", "V", 1, "M", D(2025, 1, 2), "GR", TS - dt.timedelta(days=1)),
        (None, "V", 1, "M", D(2025, 1, 3), "BP", TS),
        (None, "V", 1, "M", D(2025, 1, 4), "AC", None),
        ("T2", "V", 1, "M", D(2025, 1, 5), " wr ", TS),
        ("T2", "V", 1, "M", D(2025, 1, 6), "AC", None),
    ]
    df = views.after_sales_clean(spark.createDataFrame(rows, SCHEMAS["after_sales_raw"]))
    got = sorted((r["service_ticket"] or "", r["service_date"], r["service_type"]) for r in df.collect())
    assert got == [("", D(2025, 1, 4), "AC"), ("T2", D(2025, 1, 6), "AC"), ("t1", D(2025, 1, 2), "GR")]


def test_address_winner_and_moves(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [
        (10, 1, "A", "X", "Y", base, "f1.csv", base + dt.timedelta(days=1)),
        (10, 2, "B", "X", "Y", base + dt.timedelta(hours=1), "f2.csv", base + dt.timedelta(days=2)),
        (10, 1, "C", "X", "Y", base - dt.timedelta(days=1), "f3.csv", base + dt.timedelta(days=3)),
        (11, 3, "D", "X", "Y", base, "a.csv", base + dt.timedelta(days=1)),
        (11, 3, "E", "X", "Y", base, "b.csv", base + dt.timedelta(days=1)),
    ]
    history = spark.createDataFrame(rows, SCHEMAS["address_history"])
    got = {r["id"]: (r["customer_id"], r["address"]) for r in addresses.curated_from_history(history).collect()}
    # The late, older version never wins; on a tie the later file name does.
    assert got == {10: (2, "B"), 11: (3, "E")}
    latest = views.customer_addresses_latest(addresses.curated_from_history(history))
    assert sorted(r["customer_id"] for r in latest.collect()) == [2, 3]
    moves = [tuple(r) for r in addresses.address_moves(history).collect()]
    assert moves == [(10, 2, 2)]
    late = [(r["id"], r["source_file"]) for r in addresses.late_address_rows(history).collect()]
    assert late == [(10, "f3.csv")]


def test_report_totals_add_up(spark, sf001):
    src = jobs.Sources(spark, sf001)
    clean = src.sales_clean()
    total_clean = clean.agg(F.sum("price_amount")).first()[0]
    total_report = jobs.sales_report(spark, sf001).agg(F.sum("total")).first()[0]
    assert total_clean == total_report
    services = src.after_sales_clean().count()
    assert jobs.service_report(spark, sf001).agg(F.sum("count_service")).first()[0] == services


def _fold(text):
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).upper()


def test_yearly_totals_equal_monthly_totals(spark, sf001):
    m: dict = {}
    for r in jobs.sales_report(spark, sf001).collect():
        key = (r["periode"][:4] if r["periode"] else None, r["class"], _fold(r["model"]))
        if r["total"] is not None:
            m[key] = m.get(key, 0) + r["total"]
    y = {
        (r["periode"], r["class"], _fold(r["model"])): r["total"]
        for r in jobs.sales_report_yearly(spark, sf001).collect()
        if r["total"] is not None
    }
    assert m == y


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in jobs.service_report(spark, sf001).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [tuple(r) for r in jobs.service_report(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
