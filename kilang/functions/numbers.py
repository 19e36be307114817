"""Numeric parsing for ids and amounts typed as text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value an unsigned 64-bit amount can hold.
UNSIGNED_MAX = 18446744073709551615
AMOUNT_TYPE = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _digits(text: Column) -> Column:
    """A number's digits without leading zeros, how many of them are fraction, and whether any of those count.

    Works on the digits and the exponent, so no precision is lost.
    """
    exponent = _let(
        F.regexp_extract(text, r"[eE]([+-]?\d+)$", 1),
        lambda e: F.when(e == "", F.lit(0)).otherwise(
            # An exponent that no int holds is too long for any id.
            F.coalesce(e.try_cast("int"), F.when(e.startswith("-"), F.lit(-(10**6))).otherwise(F.lit(10**6)))
        ),
    )
    parts = F.struct(
        F.regexp_extract(text, r"^[+-]?(\d*)", 1).alias("whole"), F.regexp_extract(text, r"\.(\d*)", 1).alias("fraction"),
        exponent.alias("exponent"),
    )
    number = _let(parts, lambda part: F.struct(
        F.regexp_replace(F.concat(part["whole"], part["fraction"]), "^0+", "").alias("digits"),
        (F.length(part["fraction"]) - part["exponent"]).alias("places"),
    ))
    return _let(number, lambda x: F.struct(
        x["digits"].alias("digits"), x["places"].alias("places"),
        ((x["digits"] != "") & (x["places"] > 0) & (
            (x["places"] > F.length(x["digits"]))
            | F.substring(
                x["digits"], F.greatest(F.length(x["digits"]) - x["places"], F.lit(0)) + 1, F.length(x["digits"])
            ).rlike("[1-9]")
        )).alias("fractional"),
    ))


_PLAIN = r"^[+-]?\d{1,18}$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_id(c: Column | str) -> Column:
    """Text that reads as an integral number becomes a BIGINT; anything else is null.

    Accepts '7', ' 7 ', '7.0' and '1e3'.
    """

    def whole(text: Column, x: Column) -> Column:
        digits, places = x["digits"], x["places"]
        kept = F.when(places > 0, F.substring(digits, F.lit(1), F.length(digits) - places)).otherwise(
            F.concat(digits, F.repeat(F.lit("0"), F.least(-places, F.lit(20))))
        )
        sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
        value = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(F.concat(sign, kept).try_cast("bigint"))
        return F.when(~x["fractional"], value)

    return _let(F.trim(_col(c)), lambda text: F.when(text.rlike(_PLAIN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER), _let(_digits(text), lambda x: whole(text, x))
    ))


def is_fractional(c: Column | str) -> Column:
    """True when text reads as a number with a non-zero fraction, such as '7.5'."""
    found = _let(F.trim(_col(c)), lambda text: F.when(
        ~text.rlike(_PLAIN) & text.rlike(_NUMBER), _digits(text)["fractional"]
    ))
    return F.coalesce(found, F.lit(False))


def parse_amount(c: Column | str, thousands: str = ".") -> Column:
    """Amount text with thousands separators to DECIMAL(20,0), reading the leading digits.

    Every separator is removed and leading spaces are skipped. An optional '+' and digits
    give their value; '-' and digits, or a value above the unsigned 64-bit range, give
    null; any other text gives 0. '350.000.000' is 350000000, '1.234,50' is 1234 and
    'Rp 1.000' is 0. Null stays null.
    """
    text = F.replace(_col(c), F.lit(thousands), F.lit(""))
    digits = F.regexp_extract(text, r"^ *\+?(\d+)", 1)
    value = digits.try_cast(AMOUNT_TYPE)
    return (
        F.when(text.isNull(), F.lit(None).cast(AMOUNT_TYPE))
        .when(text.rlike(r"^ *\+?\d"), F.when(value <= F.lit(str(UNSIGNED_MAX)).cast(AMOUNT_TYPE), value))
        .when(text.rlike(r"^ *-\d"), F.lit(None).cast(AMOUNT_TYPE))
        .otherwise(F.lit(0).cast(AMOUNT_TYPE))
    )
