"""Cost placed where it belongs: by month of use, by what changed, and by project with shared charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.functions import invoice_month, parse_amount, strip_cr, total
from billtide.operators import ingest
from billtide.schema import TOTAL


def monthly_accrued_cost(cost: DataFrame) -> DataFrame:
    """Per calendar month, the cost of what was used in it and the cost invoiced in it.

    A fact's cost is spread evenly over the days of its usage period, both ends included; a
    period given backwards is turned round. Facts are summed per period first, so only distinct
    periods are spread over months.
    """
    first, last = F.least("usage_start_date", "usage_end_date"), F.greatest("usage_start_date", "usage_end_date")
    periods = cost.groupBy(first.alias("first"), last.alias("last")).agg(F.sum("cost").alias("cost"))
    months = periods.withColumn("month", F.explode(F.sequence(
        F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))))
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    share = F.col("cost").cast("double") * days / (F.datediff("last", "first") + 1)
    accrued = months.groupBy("month").agg(F.sum(share).alias("accrued_cost"))
    invoiced = cost.groupBy(invoice_month(F.col("invoice_date")).alias("month")).agg(total(F.sum("cost")).alias("invoiced_cost"))
    return accrued.join(invoiced, "month", "full").select(
        "month", F.coalesce("accrued_cost", F.lit(0.0)).alias("accrued_cost"),
        F.coalesce("invoiced_cost", F.lit(0)).cast(TOTAL).alias("invoiced_cost"))


MONTHLY_ACCRUED_COST_SQL = """
with f as (select least(usage_start_date, usage_end_date) a, greatest(usage_start_date, usage_end_date) b, cost from cost),
d as (select cast(date_trunc('month', day) as date) as month, cost / (date_diff('day', a, b) + 1.0) as part
      from (select *, unnest(generate_series(a, b, interval 1 day)) as day from f)),
u as (select month, sum(cast(part as double)) as accrued from d group by 1),
i as (select cast(date_trunc('month', invoice_date) as date) as month, sum(cost) as invoiced from cost group by 1)
select coalesce(u.month, i.month), coalesce(accrued, 0), cast(coalesce(invoiced, 0) as decimal(25,2))
from u full join i on u.month = i.month
"""

ITEM = ["project_id", "service_id", "sku_id"]


def monthly_cost_bridge(cost: DataFrame, project: DataFrame) -> DataFrame:
    """Each project's change in cost from one calendar month to the next, by what happened to its line items.

    An item is a project, service and SKU. Items are summed per month and set beside their total
    of the month before by one more sum, so no item is joined to itself.
    """
    items = cost.groupBy(invoice_month(F.col("invoice_date")).alias("month"), *ITEM).agg(F.sum("cost").alias("cost"))
    last = cost.agg(F.max(invoice_month(F.col("invoice_date")))).first()[0]
    nothing = F.lit(None).cast(TOTAL)
    before = items.select(F.add_months("month", 1).alias("month"), *ITEM, nothing.alias("now"), total(F.col("cost")).alias("before"))
    now = items.select("month", *ITEM, total(F.col("cost")).alias("now"), nothing.alias("before"))
    both = (now.unionByName(before.where(F.col("month") <= F.lit(last))).groupBy("month", *ITEM)
            .agg(F.max("now").alias("now"), F.max("before").alias("before")))
    change = F.col("now") - F.col("before")
    summed = lambda value, name: total(F.coalesce(F.sum(value), F.lit(0))).alias(name)
    bridge = both.groupBy("month", "project_id").agg(
        summed(F.col("before"), "previous_cost"),
        summed(F.when(F.col("before").isNull(), F.col("now")), "new_cost"),
        summed(F.when(F.col("now").isNull(), -F.col("before")), "stopped_cost"),
        summed(F.when(change > 0, change), "increases"),
        summed(F.when(change < 0, change), "decreases"),
        summed(F.col("now"), "cost"))
    return (bridge.join(project.select("project_id", "project_name"), "project_id", "left")
            .select("month", "project_id", "project_name", "previous_cost", "new_cost", "stopped_cost", "increases",
                    "decreases", "cost"))


MONTHLY_COST_BRIDGE_SQL = """
with i as (select cast(date_trunc('month', invoice_date) as date) as month, project_id, service_id, sku_id, sum(cost) as c
           from cost group by all),
j as (select coalesce(n.month, cast(b.month + interval 1 month as date)) as month,
             case when n.month is null then b.project_id else n.project_id end as project_id, n.c as now, b.c as before
      from i n full join i b on n.month = b.month + interval 1 month and n.project_id is not distinct from b.project_id
        and n.service_id is not distinct from b.service_id and n.sku_id is not distinct from b.sku_id),
s as (select month, project_id, coalesce(sum(before), 0) p, coalesce(sum(now) filter (before is null), 0) n,
             -coalesce(sum(before) filter (now is null), 0) s, coalesce(sum(now - before) filter (now > before), 0) u,
             coalesce(sum(now - before) filter (now < before), 0) d, coalesce(sum(now), 0) c
      from j where month <= (select max(month) from i) group by all)
select month, s.project_id, project_name, p, n, s, u, d, c from s left join project using (project_id)
"""


def _costs(lines: DataFrame) -> DataFrame:
    """Export rows with a readable cost, without summary rows."""
    rows = ingest.normalize_amounts(ingest.drop_summary_rows(ingest.parse_export_rows(lines)))
    return rows.select("source_file", "project_id", parse_amount(F.col("cost")).alias("cost")).where("cost IS NOT NULL")


def project_chargeback(lines: DataFrame) -> DataFrame:
    """Per export file and project, its own cost and its share of the charges that name no project.

    Shares are in proportion to own cost and add up to the cent: each is rounded down, and the
    cents still missing go to the projects that lost most by it.
    """
    sums = _costs(lines).groupBy("source_file", "project_id").agg(total(F.sum("cost")).alias("direct_cost"))
    of_file = Window.partitionBy("source_file")
    cents = lambda amount: (amount * 100).cast("decimal(18,0)")
    direct = F.when(F.col("project_id").isNotNull(), F.col("direct_cost"))
    shared = F.when(F.col("project_id").isNull(), F.col("direct_cost"))
    sums = (sums.withColumn("all", cents(F.coalesce(F.sum(direct).over(of_file), F.lit(0))))
            .withColumn("shared", cents(F.coalesce(F.sum(shared).over(of_file), F.lit(0))))
            .where("project_id IS NOT NULL"))
    exact = F.col("shared") * cents(F.col("direct_cost"))
    whole = F.when(F.col("all") != 0, F.call_function("div", exact, F.col("all")))
    rest = exact - F.col("whole") * F.col("all")
    parts = sums.withColumn("whole", whole).withColumn("rest", rest)
    below = (F.col("rest") != 0) & ((F.col("rest") < 0) != (F.col("all") < 0))  # rounded up: towards zero
    parts = (parts.withColumn("part", F.col("whole") - below.cast("int"))
             .withColumn("lost", F.abs(F.col("rest") + F.when(below, F.col("all")).otherwise(0))))
    missing = F.col("shared") - F.sum("part").over(of_file)
    turn = F.row_number().over(of_file.orderBy(F.desc("lost"), "project_id"))
    parts = parts.withColumn("shared_cost", ((F.col("part") + (turn <= missing).cast("int")) / F.lit(100)).cast(TOTAL))
    return parts.select("source_file", "project_id", "direct_cost", "shared_cost",
                        total(F.col("direct_cost") + F.col("shared_cost")).alias("total_cost"))


def export_coverage(lines: DataFrame) -> DataFrame:
    """Per billing account and month, its usable export files and how many different contents they have.

    Months run from the account's first to its last, so 0 files mark a missing export. Contents
    are compared by sums of line hashes that depend on the line's number, not by the text itself.
    """
    text = strip_cr(F.col("value"))
    hashed = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_no", text).cast("decimal(38,0)"))
    contents = lines.groupBy("source_file").agg(F.struct(F.count(F.lit(1)), hashed(1), hashed(2)).alias("content"))
    accounts = (ingest.parse_export_rows(lines).where("unused IS NOT NULL")
                .select("source_file", F.col("unused").alias("billing_account_id")).distinct())
    files = (accounts.join(ingest.invoice_dates(lines), "source_file").join(contents, "source_file")
             .groupBy("billing_account_id", invoice_month(F.col("invoice_date")).alias("month"))
             .agg(F.count(F.lit(1)).alias("files"), F.countDistinct("content").alias("distinct_files")))
    months = files.groupBy("billing_account_id").agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    return months.join(files, ["billing_account_id", "month"], "left").fillna(0, ["files", "distinct_files"])
