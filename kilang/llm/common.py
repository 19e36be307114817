"""Words of a text, as the corpus operators count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for an empty or null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")
