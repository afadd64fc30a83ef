"""Date helpers: strict ISO parsing and invoice months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date only when it is exactly ``yyyy-MM-dd`` and a real calendar day."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, fmt))


def invoice_month(date: Column) -> Column:
    """The first day of the date's month, as a date."""
    return F.trunc(date, "month")


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))).cast("int")
