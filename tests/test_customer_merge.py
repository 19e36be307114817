"""Merging duplicate customers: repeatable, and never visible half done."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from kilang.plans.customer_merge import REFERRING, CustomerMaster
from kilang.sources.tables import SCHEMAS, Snapshots

NOW = dt.datetime(2026, 1, 1)


@pytest.fixture()
def source(spark):
    # Made-up customers: 3, 5 and 8 are one person, 4 has the name but another birth date.
    people = [(3, "Rini  Wulan", "1990-02-01"), (5, "RINI WULAN", "01/02/1990"), (8, " rini wulan", "1990/2/1"),
              (4, "Rini Wulan", "1991-02-01"), (9, None, None)]
    rows = {
        "customers_raw": [(i, name, dob, NOW) for i, name, dob in people],
        "sales_raw": [("V1", 5, "M", None, "1", NOW)] * 2 + [("V2", None, "M", None, "1", NOW), ("V3", 77, None, None, None, None)],
        "after_sales_raw": [("T1", "V1", 8, "M", None, "PM", NOW), ("T2", "V1", 3, "M", None, "PM", NOW)],
        "address_history": [(1, 8, "A", "B", "C", NOW, "f.csv", NOW), (2, 4, "A", "B", "C", NOW, "f.csv", NOW)],
    }
    return {name: spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()}


def state(master):
    names = ("customers_raw", *REFERRING, "merged_ids")
    return {name: sorted(map(str, master.read(name).collect())) for name in names}


def test_merge_moves_rows_and_changes_nothing_twice(spark, source):
    master = CustomerMaster(spark, tempfile.mkdtemp(prefix="kilang-master-"))
    master.merge(source)
    assert sorted(map(tuple, master.overview().collect()), key=str) == [
        (3, "Rini  Wulan", 3, 2, 2, 1), (4, "Rini Wulan", 1, 0, 0, 1), (9, None, 1, 0, 0, 0),
    ]
    assert [r["customer_id"] for r in master.read("sales_raw").orderBy("vin").collect()] == [3, 3, None, 77]
    assert sorted(map(tuple, master.read("merged_ids").collect())) == [(5, 3), (8, 3)]
    before = state(master)
    assert master.merge() == 2 and state(master) == before


def test_a_crash_leaves_the_version_before(spark, source, monkeypatch):
    master = CustomerMaster(spark, tempfile.mkdtemp(prefix="kilang-master-"))
    master.publish(source | {"merged_ids": spark.createDataFrame([], "id bigint, kept_id bigint")})
    before = state(master)

    def crash(*_):
        raise RuntimeError("crash made by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Snapshots, "write", crash)
        with pytest.raises(RuntimeError):
            master.merge()
    assert state(master) == before
    master.merge()
    assert master.read("customers_raw").count() == 3
