from decimal import Decimal as D

import pytest

from billtide.plans import reports
from tests.star_fixture import build

DATE = "2024-01-31"


@pytest.fixture(scope="module")
def w(spark):
    return build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cost_by_service_project_threshold_is_strict(w):
    assert rows(reports.cost_by_service_project(w)) == [(D("64.50"), "Storage", "Alpha"),
                                                         (D("500.00"), "Compute", "Alpha")]


def test_cost_by_service_ascending(w):
    assert rows(reports.cost_by_service(w)) == [(D("64.50"), "Storage"), (D("510.00"), "Compute")]


def test_monthly_cost_is_net(w):
    assert [r.monthly_cost for r in reports.monthly_cost(w).collect()] == [D("128.00"), D("204.00"), D("242.50")]


def test_monthly_cost_by_project_merges_shared_names(w):
    got = [(r.project_name, r.total_cost) for r in reports.monthly_cost_by_project(w).collect()]
    assert got == [("Alpha", D("120.00")), ("Alpha", D("204.00")), ("Alpha", D("240.50")),
                   ("Beta", D("8.00")), ("Beta", D("0.00")), ("Beta", D("2.00"))]


def test_monthly_usage_by_sku_null_name_last(w):
    got = [(r.sku_name, r.total_usage, r.total_cost) for r in reports.monthly_usage_by_sku(w).collect()]
    assert got[-1] == (None, None, D("10.50"))
    assert got[:3] == [("Core", D("108"), D("108")), ("Core", D("200"), D("200")), ("Core", D("231"), D("202"))]


def test_project_monthly_services(w):
    got = [(r.service_name, r.total_cost) for r in reports.project_monthly_services(w, "p2").collect()]
    assert got == [("Compute", D("8.00")), ("Compute", D("0.00")), ("Compute", D("2.00"))]


def test_credit_savings_signed_descending(w):
    assert rows(reports.credit_savings(w)) == [("DISCOUNT", D("-1.50")), ("PROMOTION", D("-29.00"))]


def test_usage_by_sku(w):
    assert rows(reports.usage_by_sku(w)) == [("Core", D("539"), D("510")), ("Disk", D("135"), D("54")),
                                             (None, None, D("10.50"))]


def test_cost_by_project(w):
    assert rows(reports.cost_by_project(w)) == [(D("564.50"), "Alpha")]


def test_top_line_items_excludes_zero_and_null_usage(w):
    got = [r.cost for r in reports.top_line_items(w).collect()]
    assert got == [D(x) for x in ("229", "200", "100", "24", "20", "8", "6", "4", "2")]


def test_running_cost_shares_value_within_date(w):
    got = [(r.cost_id, r.running_cost) for r in reports.running_cost(w).collect()]
    assert got == [(7, D("529")), (4, D("300")), (1, D("100")), (9, D("54")), (10, D("54")),
                   (5, D("24")), (2, D("20")), (12, D("12"))]


def test_running_cost_limit_breaks_ties_by_cost_id(w):
    got = [(r.cost_id, r.running_cost) for r in reports.running_cost(w, limit=5).collect()]
    assert got == [(7, D("529")), (4, D("300")), (1, D("100")), (9, D("54")), (10, D("54"))]


def test_line_item_increases(w):
    got = [(r.cost_id, r.percent_change) for r in reports.line_item_increases(w).collect()]
    assert got == [(9, 500), (11, 200), (4, 100), (7, 15)]


def test_line_item_increases_small_buckets_agree(w):
    got = [(r.cost_id, r.percent_change) for r in reports.line_item_increases(w, bucket_ids=2).collect()]
    assert got == [(9, 500), (11, 200), (4, 100), (7, 15)]


def test_project_increases(w):
    got = [(r.project_name, r.cost, r.previous_month_running_costs, r.percent_change)
           for r in reports.project_increases(w, DATE).collect()]
    assert got == [("Beta", D("2.00"), D("0.00"), 200), ("Alpha", D("230.00"), D("204.00"), 13)]


def test_service_increases(w):
    got = [(r.service_name, r.cost, r.previous_month_running_costs, r.percent_change)
           for r in reports.service_increases(w, DATE).collect()]
    assert got == [("Storage", D("40.50"), D("4.00"), 913), ("Compute", D("202.00"), D("200.00"), 1)]


def test_dashboard_service_increases_drop_small_totals_before_lag(w):
    assert rows(reports.dashboard_service_increases(w, DATE)) == [("Storage", 103), ("Compute", 1)]


def test_dashboard_project_increases(w):
    assert rows(reports.dashboard_project_increases(w, DATE)) == [("Alpha", 13)]


def test_monthly_project_increases_one_row_per_project(w):
    got = {r.project_id: (r.total_cost, r.previous, r.percent_change)
           for r in reports.monthly_project_increases(w, "2024-01-01").collect()}
    assert got == {"p1": (D("230.00"), D("204.00"), 13), "p2": (D("2.00"), D("0.00"), 200),
                   "p3": (D("10.50"), None, 0)}
