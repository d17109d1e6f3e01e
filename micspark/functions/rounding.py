"""Rounding rules for reported values and conversions for the doubling-dilution scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    log2,
    replace,
    rint,
    try_divide,
)


def round_mic(value: Column) -> Column:
    """Round to two decimals by multiplying by 100, rounding half away from zero, and dividing by 100.

    This differs from ``round(value, 2)``, which rounds the decimal representation: 0.145 is stored just
    below the midpoint and rounds to 0.14 here.
    """
    return F.round(value * 100) / 100


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to one decimal, or 0 if the total is 0.

    Uses ``format_number`` because, unlike ``bround``, it applies half-even rounding to the double's exact value.
    """
    formatted = format_number(try_divide(part * 100.0, total), 1)
    return coalesce(replace(formatted, lit(",")).cast("double"), lit(0.0))


def dilution_level(mic: Column | str) -> Column:
    """Return the nearest doubling dilution of a positive MIC on the log2 scale: 0.06 and 0.064 both map to -4."""
    return rint(log2(mic)).cast("int")


def level_to_mic(level: Column | str) -> Column:
    """Convert a dilution level to a concentration, or a difference in levels to a fold change."""
    return F.pow(lit(2.0), level)
