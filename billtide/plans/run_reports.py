"""Run all seventeen billing reports on a warehouse and write each result.

Most reports add up costs, so they read a table of sums by project, service, SKU, credit type and invoice
date, which is made once. Only the three that rank single line items read the facts themselves.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.plans import reports
from billtide.schema import Warehouse
from billtide.session import Scratch

SUMMARY_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])


SUMMED_BY = ["project_id", "service_id", "sku_id", "credit_type", "invoice_date"]


def cost_sums(cost: DataFrame) -> DataFrame:
    """Cost and usage by everything that the summing reports group, filter or join by."""
    return cost.groupBy(*SUMMED_BY).agg(F.sum("cost").alias("cost"), F.sum("usage_amount").alias("usage_amount"))


def report_set(facts: Warehouse, invoice_date, project_id: str, min_cost=10, min_percent=0,
               limit: int = 10, running_limit: int = 100, sums: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seventeen reports with one set of parameters, by name; ``sums`` are stored :func:`cost_sums`."""
    w = facts if sums is None else replace(facts, cost=sums)
    return {
        "cost_by_service_project": reports.cost_by_service_project(w, min_cost),
        "cost_by_service": reports.cost_by_service(w, min_cost),
        "monthly_cost": reports.monthly_cost(w),
        "monthly_cost_by_project": reports.monthly_cost_by_project(w),
        "monthly_cost_by_service": reports.monthly_cost_by_service(w),
        "monthly_usage_by_sku": reports.monthly_usage_by_sku(w),
        "project_monthly_services": reports.project_monthly_services(w, project_id),
        "credit_savings": reports.credit_savings(w),
        "usage_by_sku": reports.usage_by_sku(w),
        "cost_by_project": reports.cost_by_project(w, min_cost),
        "top_line_items": reports.top_line_items(facts, limit),
        "running_cost": reports.running_cost(facts, min_cost, running_limit),
        "line_item_increases": reports.line_item_increases(facts, min_percent, limit),
        "project_increases": reports.project_increases(w, invoice_date, min_percent, limit),
        "service_increases": reports.service_increases(w, invoice_date, min_percent, limit),
        "dashboard_service_increases": reports.dashboard_service_increases(
            w, invoice_date, min_cost, min_percent, limit),
        "dashboard_project_increases": reports.dashboard_project_increases(
            w, invoice_date, min_cost, min_percent, limit),
    }


def run_reports(spark: SparkSession, w: Warehouse, output_dir: str, invoice_date, project_id: str,
                **params) -> DataFrame:
    """Write every report as Parquet under ``output_dir/<report>``; return what was written.

    The summary has one row per report: its name, its folder and its row count.
    """
    written = []
    scratch = Scratch(spark, "cost-sums")
    sums = scratch.store(cost_sums(w.cost))
    for name, df in report_set(w, invoice_date, project_id, sums=sums, **params).items():
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    scratch.remove()
    return spark.createDataFrame(written, SUMMARY_SCHEMA)
