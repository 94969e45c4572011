"""Calendar attributes and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_monday0(d: Column) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(d)


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def round_money(c: Column, precision: int = 38) -> Column:
    """Round a decimal half away from zero to 2 places."""
    return F.round(c, 2).cast(f"decimal({precision},2)")
