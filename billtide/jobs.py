"""Ready-to-run jobs: each reads a billing star folder and returns one result.

Every job takes ``(spark, folder)``, where ``folder`` holds the star as
``project.parquet``, ``service.parquet``, ``sku.parquet`` and ``cost.parquet``
(and ``export_line.parquet`` for the export-line jobs). Parameters that a user
would change per run (dates, thresholds, limits) are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billtide.plans import allocation, reports
from billtide.plans.exports import write_merged_costs, write_merged_dimension
from billtide.session import scratch_path
from billtide.sources import read_star

# Defaults for the report parameters that the exports' users pick per run.
DEFAULT_INVOICE_DATE = "2024-01-31"
DEFAULT_MONTH = "2024-01-01"
DEFAULT_PROJECT_ID = "shared-data-lake-prod"
DEFAULT_FORECAST_MONTH = "2026-01-01"


def cost_by_service_project(spark: SparkSession, folder: str, min_cost=10) -> DataFrame:
    return reports.cost_by_service_project(read_star(spark, folder), min_cost)


def cost_by_service(spark: SparkSession, folder: str, min_cost=10) -> DataFrame:
    return reports.cost_by_service(read_star(spark, folder), min_cost)


def cost_by_project(spark: SparkSession, folder: str, min_cost=10) -> DataFrame:
    return reports.cost_by_project(read_star(spark, folder), min_cost)


def monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cost(read_star(spark, folder))


def monthly_cost_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cost_by_project(read_star(spark, folder))


def monthly_cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cost_by_service(read_star(spark, folder))


def monthly_usage_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_usage_by_sku(read_star(spark, folder))


def project_monthly_services(spark: SparkSession, folder: str, project_id: str = DEFAULT_PROJECT_ID) -> DataFrame:
    return reports.project_monthly_services(read_star(spark, folder), project_id)


def credit_savings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.credit_savings(read_star(spark, folder))


def usage_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    return reports.usage_by_sku(read_star(spark, folder))


def top_line_items(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return reports.top_line_items(read_star(spark, folder), limit)


def running_cost(spark: SparkSession, folder: str, min_cost=10, limit: int = 100) -> DataFrame:
    return reports.running_cost(read_star(spark, folder), min_cost, limit)


def line_item_increases(spark: SparkSession, folder: str, min_percent=0, limit: int = 10) -> DataFrame:
    return reports.line_item_increases(read_star(spark, folder), min_percent, limit)


def project_increases(spark: SparkSession, folder: str, invoice_date=DEFAULT_INVOICE_DATE,
                      min_percent=0, limit: int = 10) -> DataFrame:
    return reports.project_increases(read_star(spark, folder), invoice_date, min_percent, limit)


def service_increases(spark: SparkSession, folder: str, invoice_date=DEFAULT_INVOICE_DATE,
                      min_percent=0, limit: int = 10) -> DataFrame:
    return reports.service_increases(read_star(spark, folder), invoice_date, min_percent, limit)


def dashboard_service_increases(spark: SparkSession, folder: str, invoice_date=DEFAULT_INVOICE_DATE,
                                min_cost=10, min_percent=0, limit: int = 10) -> DataFrame:
    return reports.dashboard_service_increases(read_star(spark, folder), invoice_date, min_cost,
                                               min_percent, limit)


def dashboard_project_increases(spark: SparkSession, folder: str, invoice_date=DEFAULT_INVOICE_DATE,
                                min_cost=10, min_percent=0, limit: int = 10) -> DataFrame:
    return reports.dashboard_project_increases(read_star(spark, folder), invoice_date, min_cost,
                                               min_percent, limit)


def sku_increases(spark: SparkSession, folder: str, invoice_date=DEFAULT_INVOICE_DATE,
                  min_percent=0, limit: int = 10) -> DataFrame:
    return reports.sku_increases(read_star(spark, folder), invoice_date, min_percent, limit)


def project_service_increases(spark: SparkSession, folder: str, invoice_date=DEFAULT_INVOICE_DATE) -> DataFrame:
    return reports.project_service_increases(read_star(spark, folder), invoice_date)


def monthly_project_increases(spark: SparkSession, folder: str, month=DEFAULT_MONTH) -> DataFrame:
    return reports.monthly_project_increases(read_star(spark, folder), month)


# ---------------------------------------------------------------- export lines

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.sources import read_export_lines
    return read_export_lines(spark, f"{folder.rstrip('/')}/export_line.parquet")


def export_invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    return ingest.invoice_dates(_lines(spark, folder))


def skip_preamble(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    return ingest.skip_preamble(_lines(spark, folder))


def parse_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    return ingest.parse_export_rows(_lines(spark, folder))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    return ingest.normalize_amounts(ingest.parse_export_rows(_lines(spark, folder)))


def drop_unattributed(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import parsed_then
    return parsed_then(_lines(spark, folder), ingest.drop_unattributed)


def drop_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import parsed_then
    return parsed_then(_lines(spark, folder), ingest.drop_summary_rows)


def drop_tax(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import parsed_then
    return parsed_then(_lines(spark, folder), ingest.drop_tax)


def extract_projects(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import cleaned
    return ingest.extract_projects(cleaned(_lines(spark, folder)))


def extract_services(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import cleaned
    return ingest.extract_services(cleaned(_lines(spark, folder)))


def extract_skus(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import cleaned
    return ingest.extract_skus(cleaned(_lines(spark, folder)))


def extract_costs(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import cleaned
    return ingest.extract_costs(cleaned(_lines(spark, folder)))


def stamp_invoice_date(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.plans.exports import stamped
    return stamped(_lines(spark, folder))


def cast_costs(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.operators import ingest
    from billtide.plans.exports import stamped
    return ingest.cast_costs(stamped(_lines(spark, folder)))


def _plan(spark: SparkSession, folder: str, existing=None):
    from billtide.plans.load import LoadPlan
    return LoadPlan(_lines(spark, folder), existing if existing is not None else read_star(spark, folder))


def _merge(spark: SparkSession, folder: str, dim: str, path: str | None) -> DataFrame:
    """The merged dimension, written to ``path`` (default: a new folder in the session's checkpoint folder)."""
    return write_merged_dimension(_lines(spark, folder), read_star(spark, folder), dim, path or scratch_path(spark, f"merged-{dim}"))


def merge_projects(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return _merge(spark, folder, "project", path)


def merge_services(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return _merge(spark, folder, "service", path)


def merge_skus(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return _merge(spark, folder, "sku", path)


def merge_costs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The facts appended to ``<path>/cost``; skipped ones go to ``<path>/rejects``."""
    return write_merged_costs(_plan(spark, folder), path or scratch_path(spark, "merged-cost"))


def assign_cost_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).cost.select("source_file", "line_no", "cost_id")


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).missing_values


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).unknown_references


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.plans.load import export_file_summary as summary
    from billtide.schema import Warehouse
    return summary(_plan(spark, folder, Warehouse.empty(spark)))


# ---------------------------------------------------------------- analyses and checks

def _analytics():
    from billtide.plans import analytics
    return analytics


def _quality():
    from billtide.plans import quality
    return quality


def hierarchy_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().hierarchy_cost_rollup(read_star(spark, folder))


def monthly_net_gross(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().monthly_net_gross(read_star(spark, folder))


def monthly_credit_savings(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().monthly_credit_savings(read_star(spark, folder))


def service_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().service_cost_share(read_star(spark, folder))


def top_projects_per_month(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    return _analytics().top_projects_per_month(read_star(spark, folder), top)


def new_projects_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().new_projects_by_month(read_star(spark, folder))


def late_charges(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().late_charges(read_star(spark, folder))


def usage_by_sku_unit(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().usage_by_sku_unit(read_star(spark, folder))


def cost_by_project_id(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().cost_by_project_id(read_star(spark, folder))


def cumulative_monthly_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().cumulative_monthly_cost(read_star(spark, folder))


def cost_rollup_service_project(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().cost_rollup_service_project(read_star(spark, folder))


def approx_distinct_skus_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().approx_distinct_skus_by_project(read_star(spark, folder))


def approx_monthly_active_projects(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().approx_monthly_active_projects(read_star(spark, folder))


def approx_cost_quantiles_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().approx_cost_quantiles_by_service(read_star(spark, folder))


def monthly_cost_forecast(spark: SparkSession, folder: str, forecast_month=DEFAULT_FORECAST_MONTH) -> DataFrame:
    return _analytics().monthly_cost_forecast(read_star(spark, folder), forecast_month)


def cost_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().cost_anomaly_detection(read_star(spark, folder))


def monthly_cost_by_project_service(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().monthly_cost_by_project_service(read_star(spark, folder))


def credit_rate_by_project(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().credit_rate_by_project(read_star(spark, folder))


def warehouse_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return _quality().warehouse_integrity_check(read_star(spark, folder))


def unused_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _quality().unused_dimension_rows(read_star(spark, folder))


def invalid_usage_periods(spark: SparkSession, folder: str) -> DataFrame:
    return _quality().invalid_usage_periods(read_star(spark, folder))


def repeated_charges(spark: SparkSession, folder: str) -> DataFrame:
    return _quality().repeated_charges(read_star(spark, folder))


# ---------------------------------------------------------------- cost placed where it belongs

def monthly_accrued_cost(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.monthly_accrued_cost(read_star(spark, folder).cost)


def monthly_cost_bridge(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return allocation.monthly_cost_bridge(star.cost, star.project)


def project_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.project_chargeback(_lines(spark, folder))


def export_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.export_coverage(_lines(spark, folder))


# ---------------------------------------------------------------- audits and the report run

def invoice_total_check(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.plans.audit import invoice_total_check as check
    return check(_lines(spark, folder))


def expected_facts(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.plans.audit import expected_facts as expected
    return expected(_lines(spark, folder))


def ignored_project_renames(spark: SparkSession, folder: str) -> DataFrame:
    from billtide.plans.audit import ignored_project_renames as renames
    return renames(_lines(spark, folder), read_star(spark, folder).project)


def run_reports(spark: SparkSession, folder: str, output_dir: str | None = None,
                invoice_date=DEFAULT_INVOICE_DATE, project_id: str = DEFAULT_PROJECT_ID) -> DataFrame:
    """All seventeen reports written under ``output_dir`` (default: a new folder in the
    session's checkpoint folder); returns one summary row per report."""
    from billtide.plans.run_reports import run_reports as run
    from billtide.session import scratch_path
    out = output_dir or scratch_path(spark, "reports")
    return run(spark, read_star(spark, folder), out, invoice_date, project_id)
