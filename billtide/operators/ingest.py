"""Ingestion steps: from export lines to typed fact rows and dimension rows.

Each step is a lazy function of DataFrames. ``lines`` are
``(source_file, line_no, value)``; ``rows`` are ``source_file, line_no`` and the
seventeen positional export fields. The steps run in this order: the preamble is
skipped, lines are parsed, unattributed, summary and tax rows are dropped, and
only then are dimensions and facts extracted, so a service seen only on tax
lines never reaches a dimension.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.functions import parse_amount, strict_date, strip_cr
from billtide.operators.joins import broadcast_if_small
from billtide.schema import AMOUNT_FIELDS, EXPORT_FIELDS, RAW_COST_FIELDS

# Markers of the export layout: how many preamble lines may hold the invoice date,
# the pattern of its label ('.' is any one character), the start of the header
# line, the stated total's label, the text of unattributed charges, and the word
# that marks tax lines.
PREAMBLE_LINES = 8
INVOICE_DATE_PATTERN = "Invoice.date"
HEADER_MARKER = "Billing account name"
TOTAL_DUE_LABEL = "Total amount due"
UNATTRIBUTED_MARKER = "Charges not specific to a project"
TAX_WORD = "Tax"

EXPORT_DDL = ", ".join(f"{name} string" for name in EXPORT_FIELDS)
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

ROW_COLUMNS = ["source_file", "line_no", *EXPORT_FIELDS]


def invoice_dates(lines: DataFrame, preamble_lines: int = PREAMBLE_LINES,
                  pattern: str = INVOICE_DATE_PATTERN) -> DataFrame:
    """``(source_file, invoice_date)`` for files whose preamble names a usable date.

    The lowest-numbered preamble line matching ``pattern`` counts; its second
    comma-separated field must be a real ``yyyy-MM-dd`` date.
    """
    hits = lines.where((F.col("line_no") <= preamble_lines) & F.col("value").rlike(pattern))
    first = hits.groupBy("source_file").agg(F.min_by("value", "line_no").alias("value"))
    field = strip_cr(F.get(F.split(F.col("value"), ","), 1))
    return (first.select("source_file", strict_date(field).alias("invoice_date"))
            .where(F.col("invoice_date").isNotNull()))


def header_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """``(source_file, header_line)``: the first line of each file starting with ``marker``."""
    return (lines.where(F.col("value").startswith(marker))
            .groupBy("source_file").agg(F.min("line_no").alias("header_line")))


def skip_preamble(lines: DataFrame, headers: Optional[DataFrame] = None) -> DataFrame:
    """Lines after each file's header line; files without one give nothing.

    The per-file header table holds one row per file, so it is broadcast when its
    measured size allows and the lines are never shuffled.
    """
    if headers is None:
        from billtide.session import materialize
        headers = materialize(header_lines(lines))
    return (lines.join(broadcast_if_small(headers.select("source_file", "header_line")), "source_file")
            .where(F.col("line_no") > F.col("header_line"))
            .select("source_file", "line_no", "value"))


def parse_lines(body: DataFrame, keep_line: bool = False) -> DataFrame:
    """Split data lines into the seventeen positional fields.

    Commas inside double quotes do not split, doubled quotes stand for one, an
    empty field (quoted or not) is NULL, missing fields are NULL and fields after
    the seventeenth are ignored. With ``keep_line`` the line text is kept as
    ``line_text`` for filters that look at the whole line.
    """
    text = strip_cr(F.col("value"))
    # Filters are not pushed below inline, which would copy the parse into each of them.
    parsed = body.select("source_file", "line_no", text.alias("line_text"),
                         F.inline(F.array(F.from_csv(text, EXPORT_DDL, CSV_OPTIONS))))
    return parsed.select(*ROW_COLUMNS, *(["line_text"] if keep_line else []))


def parse_export_rows(lines: DataFrame, headers: Optional[DataFrame] = None,
                      keep_line: bool = False) -> DataFrame:
    """Lines after each file's header, parsed into the positional export fields."""
    return parse_lines(skip_preamble(lines, headers), keep_line)


def normalize_amounts(rows: DataFrame) -> DataFrame:
    """Remove thousands separators from usage_amount, unrounded_cost and cost only."""
    return rows.withColumns({c: F.translate(F.col(c), ",", "") for c in AMOUNT_FIELDS})


def drop_unattributed(rows: DataFrame, marker: str = UNATTRIBUTED_MARKER) -> DataFrame:
    """Drop rows whose line text contains ``marker`` anywhere."""
    if "line_text" in rows.columns:
        hit = F.col("line_text").contains(marker)
    else:
        hit = F.exists(F.array(*EXPORT_FIELDS), lambda c: F.coalesce(c.contains(marker), F.lit(False)))
    return rows.where(~hit)


def drop_summary_rows(rows: DataFrame) -> DataFrame:
    """Drop footer and summary rows: those whose first three fields are all NULL."""
    return rows.where(F.coalesce(*[F.col(c) for c in EXPORT_FIELDS[:3]]).isNotNull())


def drop_tax(rows: DataFrame, word: str = TAX_WORD) -> DataFrame:
    """Drop rows in which any of fields 2 to 16 is exactly ``word``."""
    interior = F.array(*EXPORT_FIELDS[1:16])
    return rows.where(~F.exists(interior, lambda c: c.eqNullSafe(F.lit(word))))


def clean_rows(rows: DataFrame) -> DataFrame:
    """The three row drops, in load order."""
    return drop_tax(drop_summary_rows(drop_unattributed(rows)))


def _extract(rows: DataFrame, name: str, cols: list[str], with_line: bool) -> DataFrame:
    named = rows.where(F.col(name).isNotNull())
    if with_line:
        return named.groupBy("source_file", *cols).agg(F.min("line_no").alias("line_no"))
    return named.select("source_file", *cols).distinct()


def extract_projects(rows: DataFrame, with_line: bool = False) -> DataFrame:
    """Distinct ``(source_file, project_name, project_id, project_hierarchy)`` with a name.

    With ``with_line`` each row also carries the first line of its file holding it.
    """
    return _extract(rows, "project_name", ["project_name", "project_id", "project_hierarchy"], with_line)


def extract_services(rows: DataFrame, with_line: bool = False) -> DataFrame:
    """Distinct ``(source_file, service_name, service_id)`` with a name."""
    return _extract(rows, "service_name", ["service_name", "service_id"], with_line)


def extract_skus(rows: DataFrame, with_line: bool = False) -> DataFrame:
    """Distinct ``(source_file, sku_name, sku_id)`` with a name."""
    return _extract(rows, "sku_name", ["sku_name", "sku_id"], with_line)


def extract_costs(rows: DataFrame) -> DataFrame:
    """Fact fields, as text, of rows that name a project id; amounts lose their commas."""
    return (normalize_amounts(rows).where(F.col("project_id").isNotNull())
            .select("source_file", "line_no", *RAW_COST_FIELDS))


def stamp_invoice_date(raw_cost: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach each file's invoice date (NULL when the file has none) to its fact rows."""
    return raw_cost.join(broadcast_if_small(dates.select("source_file", "invoice_date")),
                         "source_file", "left")


_CAST_ORDER = ["usage_start_date", "usage_end_date", "usage_amount", "unrounded_cost", "cost"]


def cast_costs(stamped: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the fact text: strict ISO dates and amounts rounded to cents.

    A non-NULL value that does not convert becomes NULL and the row gets
    ``reject_reason`` 'bad_<column>' for the first such column. Columns in ``keep`` come along.
    """
    typed: dict[str, Column] = {
        "usage_start_date": strict_date(F.col("usage_start_date")),
        "usage_end_date": strict_date(F.col("usage_end_date")),
        "usage_amount": parse_amount(F.col("usage_amount")),
        "unrounded_cost": parse_amount(F.col("unrounded_cost")),
        "cost": parse_amount(F.col("cost")),
    }
    reason = F.coalesce(*[
        F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(f"bad_{c}")) for c in _CAST_ORDER
    ])
    return stamped.select(
        "source_file", "line_no", "credit_type", "cost_type",
        typed["usage_start_date"].alias("usage_start_date"),
        typed["usage_end_date"].alias("usage_end_date"),
        typed["usage_amount"].alias("usage_amount"),
        "usage_unit", "project_id", "service_id", "sku_id",
        typed["unrounded_cost"].alias("unrounded_cost"),
        typed["cost"].alias("cost"),
        "invoice_date",
        *keep,
        reason.alias("reject_reason"),
    )
