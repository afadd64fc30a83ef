"""Text helpers for export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(value: Column) -> Column:
    """Remove one trailing carriage return, left by files with CRLF line endings."""
    return F.regexp_replace(value, r"\r\z", "")
