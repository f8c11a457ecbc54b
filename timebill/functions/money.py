"""Exact decimal arithmetic for hours and money (all rounding HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fit(col: Column, dtype: str) -> Column:
    """``col`` as ``dtype``, or NULL when it does not fit (no ANSI error)."""
    return col.try_cast(dtype)


def overflows(col: Column, dtype: str) -> Column:
    """True when a non-NULL value does not fit ``dtype``."""
    return col.isNotNull() & col.try_cast(dtype).isNull()


def secs_to_hours(secs: Column) -> Column:
    """Whole seconds as hours, HALF_UP to two places, as decimal(8,2).

    Seconds divided by 3600 leave a remainder in steps of 1/36 of a cent,
    so Spark's six-place quotient never rounds the wrong way at two places.
    """
    return fit(F.round(secs.cast("decimal(20,0)") / F.lit(3600).cast("decimal(4,0)"), 2), "decimal(8,2)")


def weighted_secs(secs: Column, percent: Column) -> Column:
    """``secs * percent / 100`` rounded HALF_UP to whole seconds."""
    exact = secs.cast("decimal(20,0)") * percent.cast("decimal(10,0)") / F.lit(100).cast("decimal(3,0)")
    return F.round(exact, 0).cast("decimal(31,0)").try_cast("bigint")


def float_to_money(col: Column, scale: int = 2, precision: int = 15) -> Column:
    """A 32-bit float through its shortest decimal text, HALF_UP to ``scale``.

    A direct cast would carry the binary error (123.45 -> 123.449997).
    """
    text = col.cast("string")
    return fit(F.round(text.try_cast("decimal(38,10)"), scale), f"decimal({precision},{scale})")
