"""Text cleaning and comparison helpers, all as JVM-side Column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collation used wherever names, models, VINs or tickets are compared as keys:
# case- and accent-insensitive, trailing spaces significant.
FOLDED = "UNICODE_CI_AI"

# Field texts that a CSV export writes for a missing value; they load as blank text.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Leading or trailing whitespace in the broad sense of Python's str.strip:
# Unicode White_Space plus the ASCII separators 0x1C-0x1F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A maximal run of cased letters, or a maximal run of anything else.
_CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation, for grouping and joining."""
    return F.collate(_col(c), FOLDED)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs stay and null stays null."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """Upper-case a code after trimming spaces: ' pm  ' becomes 'PM'."""
    return F.upper(F.trim(_col(c)))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all leading and trailing whitespace, including tabs and no-break spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str, missing: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null and missing-value tokens become '', then surrounding whitespace is removed."""
    c = _col(c)
    blanked = F.when(c.isNull() | c.isin(*missing), F.lit("")).otherwise(c)
    return strip_whitespace(blanked)


def title_case(c: Column | str) -> Column:
    """Title case where a letter after any non-letter starts a word.

    'o'neil-smith' becomes "O'Neil-Smith" and '3rd' becomes '3Rd', unlike initcap, which
    only starts words after whitespace. Each run of cased letters is capitalised on its own.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUNS), 0)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


@F.pandas_udf(T.StringType())
def strip_accents_upper(s: pd.Series) -> pd.Series:
    """Upper case with accents removed after canonical decomposition; trailing spaces kept.

    Arrow-batched helper meant for small inputs such as the distinct spellings of a column:
    'Kestrá' becomes 'KESTRA'. Null stays null.
    """

    def one(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).upper()

    return s.map(one)
