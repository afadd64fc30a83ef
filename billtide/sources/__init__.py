"""Readers for billing data: export folders, export line tables and the star."""

from billtide.sources.star import read_star, read_table
from billtide.sources.exports import read_export_lines, scan_exports
from billtide.sources.warehouse import open_warehouse, reset_warehouse, save_warehouse

__all__ = [
    "open_warehouse",
    "read_export_lines",
    "read_star",
    "read_table",
    "reset_warehouse",
    "save_warehouse",
    "scan_exports",
]
