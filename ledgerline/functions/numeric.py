"""Numeric expressions for the two number features.

Spark keeps null and NaN apart; a budget line treats both as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import schema


def missing_as_null(value: Column) -> Column:
    """NaN becomes null, every other value (zero and negatives too) is kept."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def fill_sentinel(value: Column, sentinel: float = schema.SENTINEL) -> Column:
    """Null or NaN becomes ``sentinel``."""
    return F.coalesce(missing_as_null(value), F.lit(float(sentinel)))


def fill_value(value: Column, fill: float | None) -> Column:
    """Null or NaN becomes ``fill`` (a fitted mean); ``None`` keeps it null."""
    if fill is None:
        return missing_as_null(value)
    return F.coalesce(missing_as_null(value), F.lit(float(fill)))
