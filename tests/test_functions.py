"""Column functions on small hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kilang.functions.bands import customer_type, price_class, service_priority
from kilang.functions.dates import parse_dob, period, to_event_time
from kilang.functions.numbers import is_fractional, parse_amount, to_id
from kilang.functions.text import clean_text, normalize_code, strip_accents_upper, title_case, trim_spaces


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_to_id_reads_integral_numbers(spark):
    got = one_column(spark, ["7", "7.0", "1e3", " 7 ", "abc", "#N/A", "", None, "7.5", "9223372036854775807"], to_id)
    assert got == [7, 7, 1000, 7, None, None, None, None, None, 9223372036854775807]


def test_fractional_ids_are_flagged(spark):
    got = one_column(spark, ["7.5", "7.0", "abc", None, "1e-1"], is_fractional)
    assert got == [True, False, False, False, True]


def test_event_time_rounds_to_millis_and_rejects_other_forms(spark):
    got = one_column(
        spark,
        [
            "2020-01-02 23:59:59.9995",
            "2020-01-02 10:00:00.1234",
            "2026-01-05T10:00:00+07:00",
            "2026-01-05",
            "2026/01/29 22:12",
            "zz",
            "",
            None,
        ],
        to_event_time,
    )
    assert got == [
        dt.datetime(2020, 1, 3, 0, 0, 0),
        dt.datetime(2020, 1, 2, 10, 0, 0, 123000),
        dt.datetime(2026, 1, 5, 10, 0, 0),
        dt.datetime(2026, 1, 5, 0, 0, 0),
        None,
        None,
        None,
        None,
    ]


def test_clean_text_blanks_missing_tokens_and_strips_all_whitespace(spark):
    got = one_column(spark, ["NA", "N/A", "\tKota Bekasi \t", None, "  ", " Depok ", "None"], clean_text)
    assert got == ["", "", "Kota Bekasi", "", "", "Depok", ""]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = one_column(
        spark, ["o'neil-smith", "3rd ave", "a.b.c town", "DKI JAKARTA", "jakarta pusat", "", "élan vital"], title_case
    )
    assert got == ["O'Neil-Smith", "3Rd Ave", "A.B.C Town", "Dki Jakarta", "Jakarta Pusat", "", "Élan Vital"]


def test_trim_spaces_keeps_tabs(spark):
    assert one_column(spark, ["  Antonio ", "\tBudi ", None], trim_spaces) == ["Antonio", "\tBudi", None]


def test_normalize_code(spark):
    assert one_column(spark, [" pm  ", "\tGR", "Bp", None], normalize_code) == ["PM", "\tGR", "BP", None]


def test_birth_dates(spark):
    got = one_column(
        spark,
        [
            "2010-2-3", "3/2/2010", "2010-02-30", "1900/01/01", "1900-01-01", "01/01/1900", " 1979-12-05",
            "14/01/1995", "1990-01-01 00:00:00", "unknown", "-", "", None, "95-01-14", "1980/11/15",
        ],
        parse_dob,
    )
    d = dt.date
    assert got == [
        d(2010, 2, 3), d(2010, 2, 3), None, d(1900, 1, 1), None, d(1900, 1, 1), d(1979, 12, 5),
        d(1995, 1, 14), None, None, None, None, None, None, d(1980, 11, 15),
    ]


def test_amounts_read_leading_digits(spark):
    got = one_column(
        spark,
        ["350.000.000", "1.234,50", "Rp 1.000", "", None, "-5", " 350.000.000", "+7", "nego",
         "18446744073709551615", "18446744073709551616", "350,000,000", "1.5"],
        parse_amount,
    )
    assert got == [
        Decimal(350000000), Decimal(1234), Decimal(0), Decimal(0), None, None, Decimal(350000000), Decimal(7),
        Decimal(0), Decimal("18446744073709551615"), None, Decimal(350), Decimal(15),
    ]


def test_price_classes_at_band_edges(spark):
    got = one_column(
        spark,
        [Decimal(v) if v is not None else None for v in (99_999_999, 100_000_000, 250_000_000, 400_000_000, 400_000_001, None)],
        price_class,
        "decimal(20,0)",
    )
    assert got == ["UNCLASSIFIED", "LOW", "MEDIUM", "MEDIUM", "HIGH", "UNCLASSIFIED"]


def test_service_priorities(spark):
    assert one_column(spark, [4, 5, 10, 11], service_priority, "bigint") == ["LOW", "MED", "MED", "HIGH"]


@pytest.mark.parametrize(
    "name,expected",
    [("pt maju", "CORPORATE"), ("PT. Maju", "INDIVIDUAL"), ("PT", "INDIVIDUAL"), (None, "INDIVIDUAL"),
     ("PTMaju", "INDIVIDUAL"), ("CV Maju", "INDIVIDUAL")],
)
def test_customer_type(spark, name, expected):
    assert one_column(spark, [name], lambda c: customer_type(trim_spaces(c))) == [expected]


def test_period_labels(spark):
    got = one_column(spark, [dt.date(2025, 3, 1), None], lambda c: period(c, "month"), "date")
    assert got == ["2025-03", None]


def test_accent_stripping_helper(spark):
    got = one_column(spark, ["Kestrá", "KESTRA ", "Kádmo", None], strip_accents_upper)
    assert got == ["KESTRA", "KESTRA ", "KADMO", None]
