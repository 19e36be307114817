"""Banding and classification rules used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale price classes in rupiah: (label, lower bound, lower inclusive, upper bound, upper inclusive).
PRICE_CLASSES = (
    ("LOW", 100_000_000, True, 250_000_000, False),
    ("MEDIUM", 250_000_000, True, 400_000_000, True),
    ("HIGH", 400_000_000, False, None, False),
)
PRICE_DEFAULT = "UNCLASSIFIED"

# Yearly service-count priorities.
SERVICE_PRIORITIES = (
    ("HIGH", 10, False, None, False),
    ("MED", 5, True, 10, True),
)
SERVICE_DEFAULT = "LOW"

CORPORATE_PREFIX = "PT "


def band(c: Column | str, bands: Sequence[tuple], default: str) -> Column:
    """Label of the first band containing the value; null and values outside every band get the default."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, lo, lo_incl, hi, hi_incl in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((c >= lo) if lo_incl else (c > lo))
        if hi is not None:
            cond = cond & ((c <= hi) if hi_incl else (c < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise(default), F.lit(default))


def price_class(c: Column | str) -> Column:
    return band(c, PRICE_CLASSES, PRICE_DEFAULT)


def service_priority(c: Column | str) -> Column:
    return band(c, SERVICE_PRIORITIES, SERVICE_DEFAULT)


def customer_type(name: Column | str) -> Column:
    """'CORPORATE' when the upper-cased name starts with 'PT ', else 'INDIVIDUAL' (null too)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(F.upper(name).startswith(CORPORATE_PREFIX), "CORPORATE").otherwise("INDIVIDUAL")
