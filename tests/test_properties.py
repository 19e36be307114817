"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilang.functions.dates import parse_dob, to_event_time
from kilang.functions.numbers import is_fractional, parse_amount, to_id
from kilang.functions.text import MISSING_TOKENS, clean_text, title_case
from kilang.plans import addresses, views
from kilang.sources.tables import SCHEMAS

UNSIGNED_MAX = 2**64 - 1


def amount_in_python(text):
    if text is None:
        return None
    t = text.replace(".", "")
    m = re.match(r" *\+?([0-9]+)", t)
    if m:
        value = int(m.group(1))
        return Decimal(value) if value <= UNSIGNED_MAX else None
    if re.match(r" *-[0-9]", t):
        return None
    return Decimal(0)


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


PRICE_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,+- Rpa", max_size=30),
    st.integers(min_value=0, max_value=10**22).map(lambda n: f"{n:,}".replace(",", ".")),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(PRICE_TEXT, min_size=20, max_size=40))
def test_amounts_follow_the_leading_digits_rule(spark, texts):
    assert spark_values(spark, texts, parse_amount) == [amount_in_python(t) for t in texts]


CITY_TEXT = st.text(alphabet="abcxyzABCXYZ019 '-.éÉñ\t", max_size=25)


@settings(max_examples=15, deadline=None)
@given(st.lists(CITY_TEXT, min_size=20, max_size=40))
def test_title_case_matches_python_title(spark, texts):
    assert spark_values(spark, texts, title_case) == [t.title() for t in texts]


def id_in_python(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except ArithmeticError:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    n = int(value)
    return n if -(2**63) <= n < 2**63 else None


ID_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789.e-+ ", max_size=12))


@settings(max_examples=15, deadline=None)
@given(st.lists(ID_TEXT, min_size=20, max_size=40))
def test_ids_read_integral_numbers(spark, texts):
    assert spark_values(spark, texts, to_id) == [id_in_python(t) for t in texts]


def test_ids_with_extreme_exponents_and_fractions(spark):
    texts = ["1e-20", "0e99", "7.0000000000000000001", "7.0000000000000000000", "70e-1", "1e99999999999", "-5", "9223372036854775808"]
    assert spark_values(spark, texts, to_id) == [None, 0, None, 7, 7, None, -5, None]
    assert spark_values(spark, texts, is_fractional) == [True, False, True, False, False, False, False, False]


# Ordinary and unusual white space: tab, line breaks, no-break and em spaces, separators.
SPACED_TEXT = st.one_of(st.none(), st.text(alphabet="aB1 \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　NA/", max_size=12))


@settings(max_examples=15, deadline=None)
@given(st.lists(SPACED_TEXT, min_size=20, max_size=40))
def test_clean_text_matches_python_strip(spark, texts):
    expected = ["" if t is None or t in MISSING_TOKENS else t.strip() for t in texts]
    assert spark_values(spark, texts, clean_text) == expected


EVENT_TIME = re.compile(
    r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?"
)


def event_time_in_python(text):
    m = EVENT_TIME.fullmatch(text.strip()) if text is not None else None
    if m is None:
        return None
    year, month, day, hour, minute, second, fraction = m.groups()
    micros = int((fraction or "0")[:6].ljust(6, "0"))
    try:
        ts = dt.datetime(int(year), int(month), int(day), int(hour or 0), int(minute or 0), int(second or 0), micros)
    except ValueError:
        return None
    return ts + dt.timedelta(microseconds=500 - (micros + 500) % 1000)


def _stamp(parts):
    year, month, day, sep, hour, minute, second, fraction, zone = parts
    text = f"{year:04d}-{month:02d}-{day:02d}"
    if hour is not None:
        text += f"{sep}{hour:02d}:{minute:02d}"
        if second is not None:
            text += f":{second:02d}" + (f".{fraction}" if fraction else "")
    return text + zone


STAMPS = st.tuples(
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "/"]),
    st.one_of(st.none(), st.integers(0, 25)), st.integers(0, 59), st.one_of(st.none(), st.integers(0, 60)),
    st.text(alphabet="0123456789", max_size=7), st.sampled_from(["", "Z", "+07:00", "-0300", "zz"]),
).map(_stamp)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(STAMPS, st.just("zz"), st.none()), min_size=20, max_size=40))
def test_event_times_follow_the_iso_rule(spark, texts):
    assert spark_values(spark, texts, to_event_time) == [event_time_in_python(t) for t in texts]


DOB_FORMS_IN_PYTHON = (
    (re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})"), (0, 1, 2)),
    (re.compile(r"(\d{4})/(\d{1,2})/(\d{1,2})"), (0, 1, 2)),
    (re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})"), (2, 1, 0)),
)


def dob_in_python(text):
    if text is None:
        return None
    text = text.strip(" ")
    for i, (pattern, order) in enumerate(DOB_FORMS_IN_PYTHON):
        m = pattern.fullmatch(text)
        if not m:
            continue
        parts = [int(g) for g in m.groups()]
        try:
            day = dt.date(parts[order[0]], parts[order[1]], parts[order[2]])
        except ValueError:
            continue
        return None if i == 0 and day == dt.date(1900, 1, 1) else day
    return None


def _dob(parts):
    form, year, month, day, pad = parts
    text = [f"{year}-{month}-{day}", f"{year}/{month}/{day}", f"{day}/{month}/{year}", f"{year}{month}{day}"][form]
    return pad + text


DOBS = st.tuples(
    st.integers(0, 3), st.sampled_from([1900, 1990, 2000, 95, 12001]), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", " ", "  ", "\t"]),
).map(_dob)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(DOBS, st.just("1900-01-01"), st.just("01/01/1900"), st.none()), min_size=20, max_size=40))
def test_birth_dates_follow_the_three_forms(spark, texts):
    assert spark_values(spark, texts, parse_dob) == [dob_in_python(t) for t in texts]


def _fold_in_python(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).upper()


def _order_key(row):
    vin, _, model, _, price, created = row
    return (created is not None, created or dt.datetime.min, vin is not None, vin or "", model is not None,
            model or "", price is not None, price or "")


def sales_clean_in_python(rows):
    groups = {}
    for row in rows:
        vin, customer, model, day, price, _ = row
        key = (_fold_in_python(vin), customer, _fold_in_python(model), day, _fold_in_python(price))
        groups.setdefault(key, []).append(row)
    out = []
    for members in groups.values():
        vin, customer, model, day, price, created = min(members, key=_order_key)
        out.append((vin, customer, model, day, amount_in_python(price), created))
    return out


# Made-up raw sales: spellings differing in case and accents, null keys and null capture times.
RAW_SALES = st.tuples(
    st.sampled_from(["V1", "v1", "V2", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["RAIZA", "raiza", "Raizá", "RAIZA ", None]),
    st.sampled_from([dt.date(2025, 1, 1), None]),
    st.sampled_from(["1.000", "1000", "Rp 1.000", None]),
    st.sampled_from([dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 9), None]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(RAW_SALES, min_size=5, max_size=40))
def test_sales_clean_matches_grouping_in_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["sales_raw"])
    got = sorted(map(str, (tuple(r) for r in views.sales_clean(df).collect())))
    assert got == sorted(map(str, sales_clean_in_python(rows)))


# Made-up address history: a few ids, ties on creation time, late versions and repeated loads.
HISTORY_ROWS = st.tuples(
    st.integers(1, 4),
    st.integers(1, 3),
    st.sampled_from(["Jl A", "Jl B", ""]),
    st.sampled_from([dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)]),
    st.sampled_from(["a.csv", "b.csv"]),
    st.sampled_from([dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)]),
).map(lambda t: (t[0], t[1], t[2], "Kota", "Prov", t[3], t[4], t[5]))


@settings(max_examples=10, deadline=None)
@given(st.lists(HISTORY_ROWS, min_size=1, max_size=30, unique=True))
def test_curated_rebuild_keeps_the_latest_version(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["address_history"])
    got = {r["id"]: (r["created_at"], r["updated_at"]) for r in addresses.curated_from_history(df).collect()}
    expected = {}
    for row in rows:
        key = (row[5], row[7], row[6])
        if row[0] not in expected or key > expected[row[0]]:
            expected[row[0]] = key
    assert got == {i: (k[0], k[1]) for i, k in expected.items()}
