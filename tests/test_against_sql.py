"""Each query against its DuckDB statement over the same tables."""

from decimal import Decimal

import duckdb
import pytest

from billtide import jobs
from billtide.plans import allocation, analytics, exports, quality, reports

CASES = {
    "cost_by_service_project": (jobs.cost_by_service_project, reports.COST_BY_SERVICE_PROJECT_SQL),
    "cost_by_service": (jobs.cost_by_service, reports.COST_BY_SERVICE_SQL),
    "cost_by_project": (jobs.cost_by_project, reports.COST_BY_PROJECT_SQL),
    "monthly_cost": (jobs.monthly_cost, reports.MONTHLY_COST_SQL),
    "monthly_cost_by_project": (jobs.monthly_cost_by_project, reports.MONTHLY_COST_BY_PROJECT_SQL),
    "monthly_cost_by_service": (jobs.monthly_cost_by_service, reports.MONTHLY_COST_BY_SERVICE_SQL),
    "monthly_usage_by_sku": (jobs.monthly_usage_by_sku, reports.MONTHLY_USAGE_BY_SKU_SQL),
    "project_monthly_services": (jobs.project_monthly_services, reports.PROJECT_MONTHLY_SERVICES_SQL),
    "credit_savings": (jobs.credit_savings, reports.CREDIT_SAVINGS_SQL),
    "usage_by_sku": (jobs.usage_by_sku, reports.USAGE_BY_SKU_SQL),
    "top_line_items": (jobs.top_line_items, reports.TOP_LINE_ITEMS_SQL),
    "running_cost": (jobs.running_cost, reports.RUNNING_COST_SQL),
    "line_item_increases": (jobs.line_item_increases, reports.LINE_ITEM_INCREASES_SQL),
    "project_increases": (jobs.project_increases, reports.PROJECT_INCREASES_SQL),
    "service_increases": (jobs.service_increases, reports.SERVICE_INCREASES_SQL),
    "dashboard_service_increases": (jobs.dashboard_service_increases, reports.DASHBOARD_SERVICE_INCREASES_SQL),
    "dashboard_project_increases": (jobs.dashboard_project_increases, reports.DASHBOARD_PROJECT_INCREASES_SQL),
    "sku_increases": (jobs.sku_increases, reports.SKU_INCREASES_SQL),
    "project_service_increases": (jobs.project_service_increases, reports.PROJECT_SERVICE_INCREASES_SQL),
    "monthly_project_increases": (jobs.monthly_project_increases, reports.MONTHLY_PROJECT_INCREASES_SQL),
    "hierarchy_cost_rollup": (jobs.hierarchy_cost_rollup, analytics.HIERARCHY_COST_ROLLUP_SQL),
    "monthly_net_gross": (jobs.monthly_net_gross, analytics.MONTHLY_NET_GROSS_SQL),
    "monthly_credit_savings": (jobs.monthly_credit_savings, analytics.MONTHLY_CREDIT_SAVINGS_SQL),
    "service_cost_share": (jobs.service_cost_share, analytics.SERVICE_COST_SHARE_SQL),
    "top_projects_per_month": (jobs.top_projects_per_month, analytics.TOP_PROJECTS_PER_MONTH_SQL),
    "new_projects_by_month": (jobs.new_projects_by_month, analytics.NEW_PROJECTS_BY_MONTH_SQL),
    "late_charges": (jobs.late_charges, analytics.LATE_CHARGES_SQL),
    "usage_by_sku_unit": (jobs.usage_by_sku_unit, analytics.USAGE_BY_SKU_UNIT_SQL),
    "cost_by_project_id": (jobs.cost_by_project_id, analytics.COST_BY_PROJECT_ID_SQL),
    "cumulative_monthly_cost": (jobs.cumulative_monthly_cost, analytics.CUMULATIVE_MONTHLY_COST_SQL),
    "cost_rollup_service_project": (jobs.cost_rollup_service_project, analytics.COST_ROLLUP_SERVICE_PROJECT_SQL),
    "monthly_cost_forecast": (jobs.monthly_cost_forecast, analytics.MONTHLY_COST_FORECAST_SQL),
    "monthly_cost_by_project_service": (jobs.monthly_cost_by_project_service,
                                        analytics.MONTHLY_COST_BY_PROJECT_SERVICE_SQL),
    "credit_rate_by_project": (jobs.credit_rate_by_project, analytics.CREDIT_RATE_BY_PROJECT_SQL),
    "warehouse_integrity_check": (jobs.warehouse_integrity_check, quality.WAREHOUSE_INTEGRITY_CHECK_SQL),
    "unused_dimension_rows": (jobs.unused_dimension_rows, quality.UNUSED_DIMENSION_ROWS_SQL),
    "invalid_usage_periods": (jobs.invalid_usage_periods, quality.INVALID_USAGE_PERIODS_SQL),
    "repeated_charges": (jobs.repeated_charges, quality.REPEATED_CHARGES_SQL),
    "monthly_accrued_cost": (jobs.monthly_accrued_cost, allocation.MONTHLY_ACCRUED_COST_SQL),
    "monthly_cost_bridge": (jobs.monthly_cost_bridge, allocation.MONTHLY_COST_BRIDGE_SQL),
    "export_invoice_dates": (jobs.export_invoice_dates, exports.EXPORT_INVOICE_DATES_SQL),
    "skip_preamble": (jobs.skip_preamble, exports.SKIP_PREAMBLE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in ("project", "service", "sku", "cost", "export_line"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    job, sql = CASES[name]
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in job(spark, folder).collect())
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in _duck(folder).execute(sql).fetchall())
    assert got == want
