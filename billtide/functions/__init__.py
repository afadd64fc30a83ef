"""Column expressions shared by the ingestion, load and report code."""

from billtide.functions.money import (
    parse_amount,
    percent_change,
    percent_change_sql,
    total,
)
from billtide.functions.dates import invoice_month, months_apart, strict_date
from billtide.functions.text import strip_cr

__all__ = [
    "invoice_month",
    "months_apart",
    "parse_amount",
    "percent_change",
    "percent_change_sql",
    "strict_date",
    "strip_cr",
    "total",
]
