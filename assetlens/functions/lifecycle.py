"""Column expressions for lifecycle day counts, risk bands and expiry flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assetlens.functions.numbers import number

# Risk band upper bounds in days (inclusive), from most to least urgent.
BAND_BOUNDS = (("CRITICAL", 30), ("HIGH", 90), ("MEDIUM", 180), ("LOW", 365))

# Urgency buckets used by the health run (NULL days count as OK there).
URGENCY_BOUNDS = (
    ("CRITICAL_30D", 30),
    ("CRITICAL_60D", 60),
    ("CRITICAL_90D", 90),
    ("WARNING_180D", 180),
    ("MODERATE_365D", 365),
)


def days_as_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return number(c)


def days_as_int(col: Column | str) -> Column:
    """Whole days: the trimmed text read as a number and truncated toward zero."""
    # The text is read once. With more mentions of it, the code that Spark generates for all day counts of a feed gets too
    # long for the JVM to compile.
    return days_as_double(col).try_cast("int")


def risk_band(days: Column | str) -> Column:
    """NA for NULL, EXPIRED below 0, then CRITICAL/HIGH/MEDIUM/LOW by bound, else FUTURE."""
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d.isNull(), F.lit("NA")).when(d < 0, F.lit("EXPIRED"))
    for label, bound in BAND_BOUNDS:
        expr = expr.when(d <= bound, F.lit(label))
    return expr.otherwise(F.lit("FUTURE"))


def urgency_bucket(days: Column | str) -> Column:
    """ALREADY_EXPIRED below 0, then the day windows; NULL days fall through to OK."""
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d < 0, F.lit("ALREADY_EXPIRED"))
    for label, bound in URGENCY_BOUNDS:
        expr = expr.when(d <= bound, F.lit(label))
    return expr.otherwise(F.lit("OK"))


def expired_flag(days: Column | str) -> Column:
    d = F.col(days) if isinstance(days, str) else days
    return (d < 0).cast("int")


def within_flag(days: Column | str, window_days: int) -> Column:
    d = F.col(days) if isinstance(days, str) else days
    return d.between(0, window_days).cast("int")
