"""Cost analyses beyond the fixed reports: shares, rankings, roll-ups, trends and sketches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.functions import months_apart, total
from billtide.operators.aggregate import dimension_names, invoice_totals, totals_by_name, with_month
from billtide.schema import Warehouse


def _date(value):
    return F.lit(_dt.date.fromisoformat(value) if isinstance(value, str) else value)


def hierarchy_cost_rollup(w: Warehouse) -> DataFrame:
    """All-time cost at every organization and folder level of the project hierarchy.

    A hierarchy 'organizations/A/folders/B' has the prefixes 'organizations/A' and
    'organizations/A/folders/B' (whole name/id pairs). Facts are summed per project
    first, so the expansion into prefixes runs over one row per project.
    """
    per_project = w.cost.groupBy("project_id").agg(F.sum("cost").alias("cost"))
    parts = F.split(F.col("project_hierarchy"), "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.floor(F.size(parts) / 2).cast("int")),
        lambda i: F.struct(F.array_join(F.slice(parts, 1, i * 2), "/").alias("prefix"), i.alias("depth")))
    expanded = (per_project.join(w.project.select("project_id", "project_hierarchy"), "project_id")
                .where(F.size(parts) >= 2)
                .select("project_id", "cost", F.explode(prefixes).alias("p")))
    return expanded.groupBy(F.col("p.prefix").alias("hierarchy_prefix"), F.col("p.depth").alias("depth")).agg(
        total(F.sum("cost")).alias("total_cost"), F.countDistinct("project_id").alias("projects"))


HIERARCHY_COST_ROLLUP_SQL = """
with pp as (select c.project_id, sum(c.cost) as cost, p.project_hierarchy as h
            from cost c join project p on p.project_id = c.project_id group by 1, 3),
parts as (select project_id, cost, string_split(h, '/') as a from pp),
x as (select project_id, cost, array_to_string(a[1:2*i], '/') as hierarchy_prefix, i as depth
      from parts, range(1, cast(floor(len(a) / 2) as bigint) + 1) t(i))
select hierarchy_prefix, cast(depth as int) as depth, cast(sum(cost) as decimal(25,2)) as total_cost,
       count(distinct project_id) as projects
from x group by 1, 2
"""


def monthly_net_gross(w: Warehouse) -> DataFrame:
    """Per invoice month: charges, credits (signed) and their net."""
    credit = F.col("credit_type").isNotNull()
    return with_month(w.cost).groupBy("month").agg(
        total(F.coalesce(F.sum(F.when(~credit, F.col("cost"))), F.lit(0))).alias("charges"),
        total(F.coalesce(F.sum(F.when(credit, F.col("cost"))), F.lit(0))).alias("credits"),
        total(F.sum("cost")).alias("net_cost"))


MONTHLY_NET_GROSS_SQL = """
select cast(date_trunc('month', invoice_date) as date) as month,
       cast(coalesce(sum(cost) filter (where credit_type is null), 0) as decimal(25,2)) as charges,
       cast(coalesce(sum(cost) filter (where credit_type is not null), 0) as decimal(25,2)) as credits,
       cast(sum(cost) as decimal(25,2)) as net_cost
from cost group by 1
"""


def monthly_credit_savings(w: Warehouse) -> DataFrame:
    """Signed credit total and count per credit type and invoice month."""
    return (with_month(w.cost.where(F.col("credit_type").isNotNull()))
            .groupBy("credit_type", "month")
            .agg(total(F.sum("cost")).alias("saved_cost"), F.count(F.lit(1)).alias("credits")))


MONTHLY_CREDIT_SAVINGS_SQL = """
select credit_type, cast(date_trunc('month', invoice_date) as date) as month,
       cast(sum(cost) as decimal(25,2)) as saved_cost, count(*) as credits
from cost where credit_type is not null group by 1, 2
"""


def service_cost_share(w: Warehouse) -> DataFrame:
    """Each service name's percent share of the month's service-attributed cost."""
    per = totals_by_name(w, with_month(w.cost), ["service"], ["month"], {"service_cost": "cost"})
    month_total = F.sum("service_cost").over(Window.partitionBy("month"))
    share = F.when(month_total != 0,
                   F.lit(100.0) * F.col("service_cost").cast("double") / month_total.cast("double"))
    return per.select("month", "service_name", "service_cost", share.alias("share_percent"))


SERVICE_COST_SHARE_SQL = """
with t as (select cast(date_trunc('month', c.invoice_date) as date) as month, s.service_name,
                  sum(c.cost) as service_cost
           from cost c join service s on s.service_id = c.service_id group by 1, 2)
select month, service_name, cast(service_cost as decimal(25,2)) as service_cost,
       case when sum(service_cost) over (partition by month) <> 0
            then 100.0 * cast(service_cost as double) / cast(sum(service_cost) over (partition by month) as double)
       end as share_percent
from t
"""


def top_projects_per_month(w: Warehouse, top: int = 5) -> DataFrame:
    """The ``top`` costliest project names of each invoice month, ranked 1, 2, 3..."""
    per = totals_by_name(w, with_month(w.cost), ["project"], ["month"], {"total_cost": "cost"})
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("total_cost"), "project_name"))
    return (per.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int").alias("rank"), "project_name", "total_cost"))


TOP_PROJECTS_PER_MONTH_SQL = """
with t as (select cast(date_trunc('month', c.invoice_date) as date) as month, p.project_name, sum(c.cost) as total_cost
           from cost c join project p on p.project_id = c.project_id group by 1, 2),
r as (select *, row_number() over (partition by month order by total_cost desc, project_name) as rank from t)
select month, cast(rank as int) as rank, project_name, cast(total_cost as decimal(25,2)) as total_cost
from r where rank <= 5
"""


def new_projects_by_month(w: Warehouse) -> DataFrame:
    """Projects whose first invoice month it is, and what they cost in that month."""
    per = invoice_totals(with_month(w.cost), ["project_id"], period="month")
    first = F.min("month").over(Window.partitionBy("project_id"))
    return (per.withColumn("first_month", first).where(F.col("month") == F.col("first_month"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("new_projects"),
                                  total(F.sum("total")).alias("first_month_cost")))


NEW_PROJECTS_BY_MONTH_SQL = """
with pm as (select project_id, cast(date_trunc('month', invoice_date) as date) as month, sum(cost) as cost
            from cost where project_id is not null group by 1, 2),
f as (select *, min(month) over (partition by project_id) as first_month from pm)
select month, count(*) as new_projects, cast(sum(cost) as decimal(25,2)) as first_month_cost
from f where month = first_month group by 1
"""


def late_charges(w: Warehouse) -> DataFrame:
    """Facts whose usage ended before their invoice month: count, cost and lateness."""
    late = w.cost.where(F.col("usage_end_date") < F.trunc("invoice_date", "month"))
    return (with_month(late).groupBy("month").agg(
        F.count(F.lit(1)).alias("late_facts"), total(F.sum("cost")).alias("late_cost"),
        F.max(months_apart(F.col("invoice_date"), F.col("usage_end_date"))).alias("max_months_late")))


LATE_CHARGES_SQL = """
select cast(date_trunc('month', invoice_date) as date) as month, count(*) as late_facts,
       cast(sum(cost) as decimal(25,2)) as late_cost,
       cast(max((year(invoice_date) * 12 + month(invoice_date)) - (year(usage_end_date) * 12 + month(usage_end_date))) as int)
         as max_months_late
from cost where usage_end_date < date_trunc('month', invoice_date) group by 1
"""


def usage_by_sku_unit(w: Warehouse) -> DataFrame:
    """All-time usage, cost and fact count per SKU name and usage unit."""
    return totals_by_name(w, w.cost, ["sku"], ["usage_unit"],
                          {"total_usage": "usage_amount", "total_cost": "cost"}, counts=["facts"]) \
        .select("sku_name", "usage_unit", "total_usage", "total_cost", "facts")


USAGE_BY_SKU_UNIT_SQL = """
select k.sku_name, c.usage_unit, cast(sum(c.usage_amount) as decimal(25,2)) as total_usage,
       cast(sum(c.cost) as decimal(25,2)) as total_cost, count(*) as facts
from cost c join sku k on k.sku_id = c.sku_id group by 1, 2
"""


def cost_by_project_id(w: Warehouse) -> DataFrame:
    """All-time cost and fact count per project id, with its (possibly shared) name."""
    per = w.cost.groupBy("project_id").agg(total(F.sum("cost")).alias("total_cost"),
                                           F.count(F.lit(1)).alias("facts"))
    return per.join(dimension_names(w, "project"), "project_id").select(
        "project_id", "project_name", "total_cost", "facts")


COST_BY_PROJECT_ID_SQL = """
select c.project_id, p.project_name, cast(sum(c.cost) as decimal(25,2)) as total_cost, count(*) as facts
from cost c join project p on p.project_id = c.project_id group by 1, 2
"""


def cumulative_monthly_cost(w: Warehouse) -> DataFrame:
    """Monthly cost and its running total since the first month.

    The running sum is a window over the monthly totals, one row per month.
    """
    monthly = with_month(w.cost).groupBy("month").agg(total(F.sum("cost")).alias("monthly_cost"))
    running = F.sum("monthly_cost").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_cost", total(running)).orderBy("month")


CUMULATIVE_MONTHLY_COST_SQL = """
with m as (select cast(date_trunc('month', invoice_date) as date) as month, sum(cost) as monthly_cost
           from cost group by 1)
select month, cast(monthly_cost as decimal(25,2)) as monthly_cost,
       cast(sum(monthly_cost) over (order by month) as decimal(25,2)) as cumulative_cost
from m order by month
"""


def cost_rollup_service_project(w: Warehouse) -> DataFrame:
    """Cost by service and project name with service subtotals and a grand total."""
    per = w.cost.groupBy("service_id", "project_id").agg(F.sum("cost").alias("cost"))
    named = per.join(dimension_names(w, "service"), "service_id").join(dimension_names(w, "project"), "project_id")
    rolled = named.rollup("service_name", "project_name").agg(
        total(F.sum("cost")).alias("total_cost"), F.grouping_id().alias("g"))
    level = (F.when(F.col("g") == 0, "service_project").when(F.col("g") == 1, "service")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "service_name", "project_name", "total_cost")


COST_ROLLUP_SERVICE_PROJECT_SQL = """
with n as (select s.service_name, p.project_name, c.cost
           from cost c join service s on s.service_id = c.service_id join project p on p.project_id = c.project_id)
select 'service_project' as level, service_name, project_name, cast(sum(cost) as decimal(25,2)) as total_cost
from n group by 2, 3
union all
select 'service', service_name, null, cast(sum(cost) as decimal(25,2)) from n group by 2
union all
select 'total', null, null, cast(sum(cost) as decimal(25,2)) from n having count(*) > 0
"""


def approx_distinct_skus_by_project(w: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """Per project: exact fact count and an estimate (HyperLogLog++) of distinct SKUs."""
    return (w.cost.where(F.col("project_id").isNotNull()).groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.approx_count_distinct("sku_id", relative_error).alias("distinct_skus")))


def approx_monthly_active_projects(w: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """Per invoice month: exact fact count and an estimate of distinct projects billed."""
    return (with_month(w.cost).groupBy("month")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.approx_count_distinct("project_id", relative_error).alias("active_projects")))


def approx_cost_quantiles_by_service(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of charge line costs per service name.

    ``percentile_approx`` keeps a mergeable sketch per group, so a service holding
    most facts is summarized map-side; the rank error is at most facts/accuracy.
    """
    charges = (w.cost.where(F.col("credit_type").isNull()).select("service_id", "cost")
               .join(dimension_names(w, "service"), "service_id"))
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    return (charges.groupBy("service_name").agg(F.count(F.lit(1)).alias("facts"), q.alias("q"))
            .select("service_name", "facts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def monthly_cost_forecast(w: Warehouse, forecast_month="2026-01-01", origin="2022-01-01") -> DataFrame:
    """Next month's cost per service name from a least-squares line through its monthly totals.

    x counts months since ``origin``; the fit needs only five sums per service, so it
    is an ordinary aggregate over the monthly totals.
    """
    per = totals_by_name(w, with_month(w.cost), ["service"], ["month"], {"y": "cost"})
    x = months_apart(F.col("month"), _date(origin)).cast("double")
    pts = per.select("service_name", x.alias("x"), F.col("y").cast("double").alias("y"))
    s = pts.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("months"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    n = F.col("months").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("months") > 1) & (denom != 0),
                   (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    xf = months_apart(_date(forecast_month), _date(origin)).cast("double")
    return s.select("service_name", "months", slope.alias("slope"),
                    ((F.col("sy") - slope * F.col("sx")) / n + slope * xf).alias("forecast_cost"))


MONTHLY_COST_FORECAST_SQL = """
with t as (select s.service_name, cast(date_trunc('month', c.invoice_date) as date) as month, sum(c.cost) as y
           from cost c join service s on s.service_id = c.service_id group by 1, 2),
p as (select service_name, cast((year(month) * 12 + month(month)) - (2022 * 12 + 1) as double) as x,
             cast(y as double) as y from t),
a as (select service_name, count(*) as months, sum(x) as sx, sum(y) as sy, sum(x * y) as sxy, sum(x * x) as sxx
      from p group by 1),
b as (select *, case when months > 1 and (months * sxx - sx * sx) <> 0
                     then (months * sxy - sx * sy) / (months * sxx - sx * sx) else 0.0 end as slope from a)
select service_name, months, slope,
       (sy - slope * sx) / months + slope * cast((2026 * 12 + 1) - (2022 * 12 + 1) as double) as forecast_cost
from b
"""


def monthly_cost_by_project_service(w: Warehouse) -> DataFrame:
    """Monthly cost per project name and service name together."""
    return totals_by_name(w, with_month(w.cost), ["project", "service"], ["month"], {"total_cost": "cost"}) \
        .select("project_name", "service_name", "month", "total_cost")


MONTHLY_COST_BY_PROJECT_SERVICE_SQL = """
select p.project_name, s.service_name, cast(date_trunc('month', c.invoice_date) as date) as month,
       cast(sum(c.cost) as decimal(25,2)) as total_cost
from cost c join project p on p.project_id = c.project_id join service s on s.service_id = c.service_id
group by 1, 2, 3
"""


def credit_rate_by_project(w: Warehouse) -> DataFrame:
    """Per project id: charges, signed credits and the percent of charges credits offset."""
    credit = F.col("credit_type").isNotNull()
    per = w.cost.groupBy("project_id").agg(
        total(F.sum(F.when(~credit, F.col("cost")))).alias("charges"),
        total(F.coalesce(F.sum(F.when(credit, F.col("cost"))), F.lit(0))).alias("credits"))
    rate = F.when(F.col("charges") > 0,
                  F.lit(100.0) * (-F.col("credits")).cast("double") / F.col("charges").cast("double"))
    return per.join(dimension_names(w, "project"), "project_id").select(
        "project_id", "project_name", "charges", "credits", rate.alias("credit_rate_percent"))


CREDIT_RATE_BY_PROJECT_SQL = """
with t as (select c.project_id, p.project_name,
                  sum(c.cost) filter (where c.credit_type is null) as charges,
                  coalesce(sum(c.cost) filter (where c.credit_type is not null), 0) as credits
           from cost c join project p on p.project_id = c.project_id group by 1, 2)
select project_id, project_name, cast(charges as decimal(25,2)) as charges, cast(credits as decimal(25,2)) as credits,
       case when charges > 0 then 100.0 * cast(-credits as double) / cast(charges as double) end as credit_rate_percent
from t
"""


def cost_anomaly_detection(w: Warehouse, min_history: int = 3, z_threshold: float = 3.0,
                           min_change=100) -> DataFrame:
    """Invoice totals of a project, service or SKU far outside that id's own history.

    For every id and invoice date the net total is compared with the mean and
    standard deviation of the id's totals on all earlier invoice dates. A total is
    flagged when at least ``min_history`` earlier totals exist, it lies at least
    ``z_threshold`` deviations from their mean, and differs from it by more than
    ``min_change``. The windows run over per-invoice totals, one row per id and date.
    """
    parts = []
    for dim in ("project", "service", "sku"):
        key = f"{dim}_id"
        totals = invoice_totals(w.cost, [key])
        hist = Window.partitionBy(key).orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
        stats = totals.select(
            F.lit(dim).alias("dimension"), F.col(key).alias("id"), "invoice_date",
            F.col("total").alias("total_cost"),
            F.count("total").over(hist).alias("history_invoices"),
            F.avg(F.col("total").cast("double")).over(hist).alias("history_mean"),
            F.stddev_samp(F.col("total").cast("double")).over(hist).alias("history_stddev"))
        names = getattr(w, dim).select(F.col(key).alias("id"), F.col(f"{dim}_name").alias("name"))
        parts.append(stats.join(names, "id"))
    allstats = parts[0].unionByName(parts[1]).unionByName(parts[2])
    deviation = F.col("total_cost").cast("double") - F.col("history_mean")
    z = F.when(F.col("history_stddev") > 0, deviation / F.col("history_stddev"))
    flagged = (allstats.withColumn("z_score", z)
               .where((F.col("history_invoices") >= min_history)
                      & (F.abs(deviation) > F.lit(float(min_change)))
                      & ((F.abs(F.col("z_score")) >= z_threshold)
                         | (F.col("history_stddev") == 0))))
    return flagged.select(
        "dimension", "id", "name", "invoice_date", "total_cost", "history_invoices",
        "history_mean", "history_stddev", "z_score",
        F.when(deviation > 0, "spike").otherwise("drop").alias("direction"))
