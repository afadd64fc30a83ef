"""The seventeen billing reports, as lazy DataFrames over a Warehouse.

Totals and trends group by dimension *name*, so ids sharing a name merge.
Growth reports group by *id* and attach the name afterwards. All sums are net of
credits, and all joins are inner, so facts with a NULL or unknown id vanish from
any report that joins that dimension.
"""

from __future__ import annotations

import datetime as _dt
from typing import Union

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.functions import percent_change, percent_change_sql, total
from billtide.operators.aggregate import (
    dimension_names,
    invoice_totals,
    totals_by_name,
    with_month,
    with_previous,
)
from billtide.operators.joins import broadcast_if_small, null_safe_join
from billtide.schema import Warehouse
from billtide.session import materialize

DateLike = Union[str, _dt.date]


def _date(value: DateLike):
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def _nl(name: str):
    return F.col(name).asc_nulls_last()


# ---------------------------------------------------------------- totals and trends

def cost_by_service_project(w: Warehouse, min_cost=10) -> DataFrame:
    """All-time net cost per (service name, project name) above ``min_cost``, cheapest first."""
    out = totals_by_name(w, w.cost, ["service", "project"], [], {"total_cost": "cost"})
    return (out.where(F.col("total_cost") > F.lit(min_cost))
            .orderBy("total_cost", "service_name", "project_name")
            .select("total_cost", "service_name", "project_name"))


COST_BY_SERVICE_PROJECT_SQL = """
select cast(sum(c.cost) as decimal(25,2)) as total_cost, s.service_name, p.project_name
from cost c join project p on c.project_id = p.project_id join service s on s.service_id = c.service_id
group by s.service_name, p.project_name
having sum(c.cost) > 10
order by total_cost
"""


def cost_by_service(w: Warehouse, min_cost=10) -> DataFrame:
    """All-time net cost per service name above ``min_cost``, cheapest first."""
    out = totals_by_name(w, w.cost, ["service"], [], {"total_cost": "cost"})
    return (out.where(F.col("total_cost") > F.lit(min_cost))
            .orderBy("total_cost", "service_name").select("total_cost", "service_name"))


COST_BY_SERVICE_SQL = """
select cast(sum(c.cost) as decimal(25,2)) as total_cost, s.service_name
from cost c join service s on s.service_id = c.service_id
group by s.service_name having sum(c.cost) > 10 order by total_cost
"""


def cost_by_project(w: Warehouse, min_cost=10) -> DataFrame:
    """All-time net cost per project name above ``min_cost``, cheapest first."""
    out = totals_by_name(w, w.cost, ["project"], [], {"total_cost": "cost"})
    return (out.where(F.col("total_cost") > F.lit(min_cost))
            .orderBy("total_cost", "project_name").select("total_cost", "project_name"))


COST_BY_PROJECT_SQL = """
select cast(sum(c.cost) as decimal(25,2)) as total_cost, p.project_name
from cost c join project p on c.project_id = p.project_id
group by p.project_name having sum(c.cost) > 10 order by total_cost
"""


def monthly_cost(w: Warehouse) -> DataFrame:
    """Net cost per invoice month, oldest first; facts with NULL ids count."""
    return (with_month(w.cost).groupBy("month")
            .agg(total(F.sum("cost")).alias("monthly_cost")).orderBy("month"))


MONTHLY_COST_SQL = """
select cast(date_trunc('month', invoice_date) as date) as month, cast(sum(cost) as decimal(25,2)) as monthly_cost
from cost group by 1 order by 1
"""


def monthly_cost_by_project(w: Warehouse) -> DataFrame:
    """Net cost per project name and invoice month."""
    out = totals_by_name(w, with_month(w.cost), ["project"], ["month"], {"total_cost": "cost"})
    return out.orderBy(_nl("project_name"), "month").select("project_name", "month", "total_cost")


MONTHLY_COST_BY_PROJECT_SQL = """
select p.project_name, cast(date_trunc('month', c.invoice_date) as date) as month,
       cast(sum(c.cost) as decimal(25,2)) as total_cost
from cost c join project p on c.project_id = p.project_id
group by 1, 2 order by 1, 2
"""


def monthly_cost_by_service(w: Warehouse) -> DataFrame:
    """Net cost per service name and invoice month."""
    out = totals_by_name(w, with_month(w.cost), ["service"], ["month"], {"service_cost": "cost"})
    return out.orderBy(_nl("service_name"), "month").select("service_name", "month", "service_cost")


MONTHLY_COST_BY_SERVICE_SQL = """
select s.service_name, cast(date_trunc('month', c.invoice_date) as date) as month,
       cast(sum(c.cost) as decimal(25,2)) as service_cost
from cost c join service s on c.service_id = s.service_id
group by 1, 2 order by 1, 2
"""


def monthly_usage_by_sku(w: Warehouse) -> DataFrame:
    """Usage (whatever its unit) and net cost per SKU name and month; NULL names sort last."""
    out = totals_by_name(w, with_month(w.cost), ["sku"], ["month"],
                         {"total_usage": "usage_amount", "total_cost": "cost"})
    return out.orderBy(_nl("sku_name"), "month").select("sku_name", "month", "total_usage", "total_cost")


MONTHLY_USAGE_BY_SKU_SQL = """
select k.sku_name, cast(date_trunc('month', c.invoice_date) as date) as month,
       cast(sum(c.usage_amount) as decimal(25,2)) as total_usage, cast(sum(c.cost) as decimal(25,2)) as total_cost
from cost c join sku k on c.sku_id = k.sku_id
group by 1, 2 order by 1 nulls last, 2
"""


def project_monthly_services(w: Warehouse, project_id: str) -> DataFrame:
    """Net cost per service name and month for one project id."""
    facts = with_month(w.cost.where(F.col("project_id") == F.lit(project_id)))
    out = totals_by_name(w, facts, ["service"], ["month"], {"total_cost": "cost"})
    return out.orderBy(_nl("service_name"), "month").select("service_name", "month", "total_cost")


PROJECT_MONTHLY_SERVICES_SQL = """
select s.service_name, cast(date_trunc('month', c.invoice_date) as date) as month,
       cast(sum(c.cost) as decimal(25,2)) as total_cost
from cost c join service s on c.service_id = s.service_id
where c.project_id = 'shared-data-lake-prod'
group by 1, 2 order by 1, 2
"""


def credit_savings(w: Warehouse) -> DataFrame:
    """Signed total per credit type, largest value first (so the largest saving is last)."""
    return (w.cost.where(F.col("credit_type").isNotNull()).groupBy("credit_type")
            .agg(total(F.sum("cost")).alias("saved_cost"))
            .orderBy(F.desc("saved_cost"), "credit_type"))


CREDIT_SAVINGS_SQL = """
select credit_type, cast(sum(cost) as decimal(25,2)) as saved_cost
from cost where credit_type is not null group by 1 order by 2 desc
"""


def usage_by_sku(w: Warehouse) -> DataFrame:
    """All-time usage and net cost per SKU name, costliest first."""
    out = totals_by_name(w, w.cost, ["sku"], [], {"total_usage": "usage_amount", "total_cost": "cost"})
    return out.orderBy(F.desc("total_cost"), _nl("sku_name")).select("sku_name", "total_usage", "total_cost")


USAGE_BY_SKU_SQL = """
select k.sku_name, cast(sum(c.usage_amount) as decimal(25,2)) as total_usage, cast(sum(c.cost) as decimal(25,2)) as total_cost
from cost c join sku k on c.sku_id = k.sku_id group by 1 order by 3 desc
"""


# ---------------------------------------------------------------- rankings and growth

def top_line_items(w: Warehouse, limit: int = 10) -> DataFrame:
    """The costliest single charges with usage; ties by service name, then cost id."""
    facts = w.cost.where(F.col("usage_amount").isNotNull() & (F.col("cost") > 0)).select(
        "cost_id", "invoice_date", "cost", "usage_amount", "usage_unit", "project_id", "service_id")
    named = facts.join(dimension_names(w, "project"), "project_id").join(dimension_names(w, "service"), "service_id")
    return (named.orderBy(F.desc("cost"), "service_name", "cost_id").limit(limit)
            .select("invoice_date", "cost", "usage_amount", "usage_unit", "project_name", "service_name"))


TOP_LINE_ITEMS_SQL = """
select c.invoice_date, c.cost, c.usage_amount, c.usage_unit, p.project_name, s.service_name
from cost c join project p on p.project_id = c.project_id join service s on s.service_id = c.service_id
where c.usage_amount is not null and c.cost > 0
order by c.cost desc, s.service_name, c.cost_id limit 10
"""

RUNNING_SERIES = ["project_id", "service_id", "sku_id", "credit_type", "cost_type"]


def running_cost(w: Warehouse, min_cost=10, limit: int = 100) -> DataFrame:
    """Largest running costs of (project, service, SKU, credit type, cost type) series.

    A fact's running cost sums its series up to and including its invoice date,
    so facts of one series and date share a value. The running sum therefore runs
    over one row per series and date. Every series-date ranked ahead of another by
    running cost and smallest cost id holds at least one fact ranked ahead, so the
    facts of the first ``limit`` series-dates contain the answer; only those are
    looked up, and names are joined last.
    """
    facts = w.cost.select("cost_id", *RUNNING_SERIES, "invoice_date", "usage_unit", "cost")
    daily = facts.groupBy(*RUNNING_SERIES, "invoice_date").agg(F.sum("cost").alias("day_cost"),
                                                               F.min("cost_id").alias("first_id"))
    for d in ("project", "service", "sku"):
        daily = daily.join(getattr(w, d).select(f"{d}_id"), f"{d}_id", "left_semi")
    win = Window.partitionBy(*RUNNING_SERIES).orderBy("invoice_date")
    needed = (daily.withColumn("running_cost", total(F.sum("day_cost").over(win)))
              .where(F.col("running_cost") > F.lit(min_cost))
              .orderBy(F.desc("running_cost"), "first_id").limit(limit).drop("day_cost", "first_id"))
    top = (null_safe_join(facts, F.broadcast(needed), RUNNING_SERIES + ["invoice_date"])
           .orderBy(F.desc("running_cost"), "cost_id").limit(limit))
    for d in ("project", "service", "sku"):
        top = top.join(dimension_names(w, d), f"{d}_id")
    return (top.orderBy(F.desc("running_cost"), "cost_id").limit(limit)
            .select("cost_id", "service_name", "project_name", "sku_name", "invoice_date",
                    "credit_type", "cost_type", "sku_id", "usage_unit", "running_cost"))


RUNNING_COST_SQL = """
with r as (
  select c.cost_id, s.service_name, p.project_name, k.sku_name, c.invoice_date, c.credit_type,
         c.cost_type, c.sku_id, c.usage_unit,
         sum(c.cost) over (partition by c.project_id, c.service_id, c.sku_id, c.credit_type, c.cost_type
                           order by c.invoice_date range between unbounded preceding and current row) as running_cost
  from cost c join service s on c.service_id = s.service_id join project p on c.project_id = p.project_id
       join sku k on c.sku_id = k.sku_id)
select cost_id, service_name, project_name, sku_name, invoice_date, credit_type, cost_type, sku_id, usage_unit,
       cast(running_cost as decimal(25,2)) as running_cost
from r where running_cost > 10 order by running_cost desc, cost_id limit 100
"""

ITEM_SERIES = ["project_id", "service_id", "sku_id"]


def line_item_increases(w: Warehouse, min_percent=0, limit: int = 10,
                        bucket_ids: int = 1 << 20) -> DataFrame:
    """Largest rises of a fact's cost against the previous fact of its (project, service, SKU).

    Facts are ordered by invoice date, then cost id. To keep a hot series from
    landing in one task, the lag runs within (series, invoice date, cost-id bucket)
    groups of at most ``bucket_ids`` facts; the first fact of each group takes the
    last cost of the group before it, found from a per-group aggregate.
    """
    facts = (w.cost.select("cost_id", *ITEM_SERIES, "invoice_date", "cost")
             .join(w.project.select("project_id"), "project_id", "left_semi")
             .join(w.service.select("service_id"), "service_id", "left_semi")
             .join(w.sku.select("sku_id"), "sku_id", "left_semi")
             .withColumn("bucket", F.expr(f"cost_id div {int(bucket_ids)}")))
    group = [*ITEM_SERIES, "invoice_date", "bucket"]
    carried = (facts.groupBy(*group).agg(F.max_by("cost", "cost_id").alias("last_cost"))
               .withColumn("carried", F.lag("last_cost").over(
                   Window.partitionBy(*ITEM_SERIES).orderBy("invoice_date", "bucket")))
               .drop("last_cost"))
    rises = (facts.withColumn("inner_prev", F.lag("cost").over(Window.partitionBy(*group).orderBy("cost_id")))
             .join(carried, group)
             .withColumn("previous_month_running_costs", F.coalesce("inner_prev", "carried"))
             .withColumn("percent_change", percent_change(F.col("cost"), F.col("previous_month_running_costs")))
             .where(F.col("percent_change") > F.lit(min_percent)))
    top = rises.orderBy(F.desc("percent_change"), "cost_id").limit(limit)
    named = (top.join(dimension_names(w, "service"), "service_id")
             .join(dimension_names(w, "project"), "project_id")
             .join(dimension_names(w, "sku"), "sku_id"))
    return (named.orderBy(F.desc("percent_change"), "cost_id")
            .select("cost_id", "service_name", "project_name", "sku_name", "invoice_date", "cost",
                    "previous_month_running_costs", "percent_change"))


LINE_ITEM_INCREASES_SQL = f"""
with l as (
  select c.cost_id, s.service_name, p.project_name, k.sku_name, c.invoice_date, c.cost,
         lag(c.cost) over (partition by c.project_id, c.service_id, c.sku_id order by c.invoice_date, c.cost_id)
           as previous_month_running_costs
  from cost c join service s on c.service_id = s.service_id join project p on c.project_id = p.project_id
       join sku k on c.sku_id = k.sku_id),
p as (select *, {percent_change_sql('cost', 'previous_month_running_costs')} as percent_change from l)
select * from p where percent_change > 0 order by percent_change desc, cost_id limit 10
"""


def _increases(w: Warehouse, dimension: str, invoice_date: DateLike, min_percent, limit: int,
               min_cost=None) -> DataFrame:
    key = f"{dimension}_id"
    target = _date(invoice_date)
    totals = invoice_totals(w.cost, [key], up_to=target)
    if min_cost is not None:
        totals = totals.where(F.col("total") > F.lit(min_cost))
    rows = (with_previous(totals, [key])
            .where((F.col("invoice_date") == target) & (F.col("percent_change") > F.lit(min_percent)))
            .join(dimension_names(w, dimension), key))
    return rows.orderBy(F.desc("percent_change"), key).limit(limit)


def project_increases(w: Warehouse, invoice_date: DateLike, min_percent=0, limit: int = 10) -> DataFrame:
    """Projects (by id) whose invoice total rose most against their previous invoice."""
    return _increases(w, "project", invoice_date, min_percent, limit).select(
        F.col("total").alias("cost"), "project_name", "invoice_date",
        F.col("previous").alias("previous_month_running_costs"), "percent_change")


def service_increases(w: Warehouse, invoice_date: DateLike, min_percent=0, limit: int = 10) -> DataFrame:
    """Services (by id) whose invoice total rose most against their previous invoice."""
    return _increases(w, "service", invoice_date, min_percent, limit).select(
        F.col("total").alias("cost"), "service_name", "invoice_date",
        F.col("previous").alias("previous_month_running_costs"), "percent_change")


def dashboard_service_increases(w: Warehouse, invoice_date: DateLike, min_cost=10, min_percent=0,
                                limit: int = 10) -> DataFrame:
    """Dashboard panel: as service_increases, dropping totals not above ``min_cost`` before the lag."""
    return _increases(w, "service", invoice_date, min_percent, limit, min_cost).select(
        "service_name", "percent_change")


def dashboard_project_increases(w: Warehouse, invoice_date: DateLike, min_cost=10, min_percent=0,
                                limit: int = 10) -> DataFrame:
    """Dashboard panel: as project_increases, dropping totals not above ``min_cost`` before the lag."""
    return _increases(w, "project", invoice_date, min_percent, limit, min_cost).select(
        "project_name", "percent_change")


def sku_increases(w: Warehouse, invoice_date: DateLike, min_percent=0, limit: int = 10) -> DataFrame:
    """SKUs (by id) whose invoice total rose most against their previous invoice."""
    return _increases(w, "sku", invoice_date, min_percent, limit).select(
        "sku_id", "sku_name", F.col("total").alias("cost"), "invoice_date", "previous", "percent_change")


def project_service_increases(w: Warehouse, invoice_date: DateLike) -> DataFrame:
    """Every (project, service) pair whose invoice total rose on one invoice date."""
    keys = ["project_id", "service_id"]
    target = _date(invoice_date)
    rows = (with_previous(invoice_totals(w.cost, keys, up_to=target), keys)
            .where((F.col("invoice_date") == target) & (F.col("percent_change") > 0))
            .join(dimension_names(w, "project"), "project_id")
            .join(dimension_names(w, "service"), "service_id"))
    return rows.select("project_id", "service_id", "project_name", "service_name",
                       F.col("total").alias("cost"), "previous", "percent_change")


def monthly_project_increases(w: Warehouse, month: DateLike) -> DataFrame:
    """Each project's cost in one month against its latest earlier month with facts."""
    target = _date(month)
    facts = with_month(w.cost.where(F.col("invoice_date") < F.add_months(target, 1))) \
        .join(w.project.select("project_id"), "project_id", "left_semi")
    rows = (with_previous(invoice_totals(facts, ["project_id"], period="month"), ["project_id"], period="month")
            .where(F.col("month") == target)
            .join(dimension_names(w, "project"), "project_id"))
    return rows.select("project_id", "project_name", "month", F.col("total").alias("total_cost"),
                       "previous", "percent_change")


def _increases_sql(key: str, dim: str, name: str, select: str, min_cost: str = "") -> str:
    having = f"having sum(cost) > {min_cost}" if min_cost else ""
    return f"""
with t as (select {key}, invoice_date, sum(cost) as total from cost where {key} is not null
           group by 1, 2 {having}),
l as (select *, lag(total) over (partition by {key} order by invoice_date) as previous from t),
p as (select *, {percent_change_sql('total', 'previous')} as percent_change from l)
select {select}
from p join {dim} d on d.{key} = p.{key}
where p.invoice_date = date '2024-01-31' and p.percent_change > 0
order by p.percent_change desc, p.{key} limit 10
"""


PROJECT_INCREASES_SQL = _increases_sql(
    "project_id", "project", "project_name",
    "cast(total as decimal(25,2)) as cost, d.project_name, p.invoice_date, "
    "cast(previous as decimal(25,2)) as previous_month_running_costs, p.percent_change")
SERVICE_INCREASES_SQL = _increases_sql(
    "service_id", "service", "service_name",
    "cast(total as decimal(25,2)) as cost, d.service_name, p.invoice_date, "
    "cast(previous as decimal(25,2)) as previous_month_running_costs, p.percent_change")
DASHBOARD_SERVICE_INCREASES_SQL = _increases_sql(
    "service_id", "service", "service_name", "d.service_name, p.percent_change", "10")
DASHBOARD_PROJECT_INCREASES_SQL = _increases_sql(
    "project_id", "project", "project_name", "d.project_name, p.percent_change", "10")
SKU_INCREASES_SQL = _increases_sql(
    "sku_id", "sku", "sku_name",
    "p.sku_id, d.sku_name, cast(total as decimal(25,2)) as cost, p.invoice_date, "
    "cast(previous as decimal(25,2)) as previous, p.percent_change")

PROJECT_SERVICE_INCREASES_SQL = f"""
with t as (select project_id, service_id, invoice_date, sum(cost) as total from cost
           where project_id is not null and service_id is not null group by 1, 2, 3),
l as (select *, lag(total) over (partition by project_id, service_id order by invoice_date) as previous from t),
p as (select *, {percent_change_sql('total', 'previous')} as percent_change from l)
select p.project_id, p.service_id, pr.project_name, s.service_name, cast(total as decimal(25,2)) as cost,
       cast(previous as decimal(25,2)) as previous, p.percent_change
from p join project pr on pr.project_id = p.project_id join service s on s.service_id = p.service_id
where p.invoice_date = date '2024-01-31' and p.percent_change > 0
"""

MONTHLY_PROJECT_INCREASES_SQL = f"""
with t as (select c.project_id, cast(date_trunc('month', c.invoice_date) as date) as month, sum(c.cost) as total
           from cost c join project p on p.project_id = c.project_id group by 1, 2),
l as (select *, lag(total) over (partition by project_id order by month) as previous from t),
p as (select *, {percent_change_sql('total', 'previous')} as percent_change from l)
select p.project_id, pr.project_name, p.month, cast(total as decimal(25,2)) as total_cost,
       cast(previous as decimal(25,2)) as previous, p.percent_change
from p join project pr on pr.project_id = p.project_id
where p.month = date '2024-01-01'
"""
