"""Export-line jobs: each ingestion and load step on its own, for inspection.

They read export lines as a ``(source_file, line_no, value)`` table and show what
one step of a load does with them: the invoice dates found, the rows parsed,
dropped or extracted, and the merges and checks a load would apply against a
given warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.operators import ingest
from billtide.plans.load import LoadPlan, cleaned_rows, file_facts, new_dimension_rows
from billtide.schema import TYPED_COST_COLUMNS, Warehouse
from billtide.session import materialize


def cleaned(lines: DataFrame) -> DataFrame:
    """Parsed rows of files with a header, after the three drops."""
    return ingest.clean_rows(ingest.parse_export_rows(lines, keep_line=True)).drop("line_text")


def parsed_then(lines: DataFrame, step) -> DataFrame:
    """Parsed rows (line text kept for the whole-line filters) after one drop step."""
    return step(ingest.parse_export_rows(lines, keep_line=True)).select(*ingest.ROW_COLUMNS)


def stamped(lines: DataFrame) -> DataFrame:
    dates = materialize(ingest.invoice_dates(lines))
    return ingest.stamp_invoice_date(ingest.extract_costs(cleaned(lines)), dates)


def write_merged_dimension(lines: DataFrame, existing: Warehouse, dim: str, path: str) -> DataFrame:
    """Write the dimension as a load of ``lines`` leaves it to ``path``: existing rows unchanged plus the new ones.

    Only the dimension's own rows are extracted; facts are neither typed nor checked.
    """
    table = getattr(existing, dim)
    added = new_dimension_rows(cleaned_rows(lines, materialize(file_facts(lines))), table, dim)
    table.unionByName(added.select(*table.columns)).write.parquet(path)
    return lines.sparkSession.read.schema(table.schema).parquet(path)


def write_merged_costs(plan: LoadPlan, path: str) -> DataFrame:
    """Write the load's facts to a new folder in ``<path>/cost`` and the skipped ones to one in ``<path>/rejects``.

    Returns the facts written by this call.
    """
    name = f"merge_id={uuid.uuid4().hex[:12]}"
    plan.cost.write.parquet(f"{path}/cost/{name}")
    plan.duplicates.write.parquet(f"{path}/rejects/{name}")
    return plan.cost.sparkSession.read.schema(plan.cost.schema).parquet(f"{path}/cost/{name}").select("source_file", "line_no", *TYPED_COST_COLUMNS)


__all__ = ["cleaned", "file_facts", "parsed_then", "stamped", "write_merged_costs", "write_merged_dimension"]

EXPORT_INVOICE_DATES_SQL = r"""
with hits as (select source_file, line_no, value from export_line
              where line_no <= 8 and regexp_matches(value, 'Invoice.date')),
f as (select source_file, regexp_replace(split_part(arg_min(value, line_no), ',', 2), '\r$', '') as d
      from hits group by 1)
select source_file, try_strptime(d, '%Y-%m-%d')::date as invoice_date from f
where regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') and try_strptime(d, '%Y-%m-%d') is not null
"""

SKIP_PREAMBLE_SQL = """
with h as (select source_file, min(line_no) as header_line from export_line
           where starts_with(value, 'Billing account name') group by 1)
select e.source_file, e.line_no, e.value from export_line e join h on e.source_file = h.source_file
where e.line_no > h.header_line
"""
