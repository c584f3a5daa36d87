"""Reading numbers from text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation with an optional exponent. A cast alone would also take type suffixes
# such as 30d, and words such as NaN.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """The number a text states, NULL for anything else."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
