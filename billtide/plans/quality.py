"""Data quality checks of a stored billing star."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.operators.merge import has_full_key
from billtide.schema import COST_SCHEMA, NATURAL_KEY, Warehouse
from billtide.functions import total

ID_COLUMNS = {"project": "project_id", "service": "service_id", "sku": "sku_id", "cost": "cost_id"}
REQUIRED_VALUES = {
    "project": ["project_name", "project_hierarchy"],
    "service": ["service_name"],
    "cost": ["usage_start_date", "usage_end_date", "unrounded_cost", "cost", "invoice_date"],
}


def _violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """A row per broken rule of each row of ``df``, found in one pass."""
    broken = F.array_compact(F.array(*[F.when(is_broken, F.lit(rule)) for rule, is_broken in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                     F.col(ID_COLUMNS[table]).cast("string").alias("key_value"))


def _id_violations(df: DataFrame, table: str) -> DataFrame:
    """Ids that several rows hold, and ids of rows that lack a required value."""
    missing = reduce(or_, [F.col(c).isNull() for c in REQUIRED_VALUES.get(table, [])], F.lit(False))
    ids = df.groupBy(ID_COLUMNS[table]).agg(F.count(F.lit(1)).alias("n"), F.bool_or(missing).alias("missing"))
    return _violations(ids, table, {"duplicate_id": F.col("n") > 1, "missing_value": F.col("missing")})


def warehouse_integrity_check(w: Warehouse) -> DataFrame:
    """One row per violated key, required value or reference of the star.

    Facts are read three times: to count ids, to find natural keys that repeat, and to judge every fact
    by its references and its key. The repeated keys of a sound warehouse are few, so that the last
    pass shuffles no facts.
    """
    repeated = (w.cost.where(has_full_key(w.cost)).groupBy(*NATURAL_KEY)
                .agg(F.min("cost_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    facts = w.cost.select("cost_id", *NATURAL_KEY).join(repeated, NATURAL_KEY, "left")
    rules = {"duplicate_natural_key": F.col("cost_id") > F.col("first_id")}
    for dim in ("project", "service", "sku"):
        key, known = f"{dim}_id", f"known_{dim}"
        facts = facts.join(getattr(w, dim).select(key).distinct().withColumn(known, F.lit(True)), key, "left")
        rules[f"unknown_{key}"] = F.col(key).isNotNull() & F.col(known).isNull()
    found = _violations(facts, "cost", rules).distinct()
    return reduce(DataFrame.unionByName, [_id_violations(getattr(w, table), table) for table in ID_COLUMNS], found)


def unused_dimension_rows(w: Warehouse) -> DataFrame:
    """Dimension rows that no fact refers to."""
    parts = []
    for dim in ("project", "service", "sku"):
        key = f"{dim}_id"
        used = w.cost.where(F.col(key).isNotNull()).select(key).distinct()
        parts.append(getattr(w, dim).join(used, key, "left_anti").select(
            F.lit(dim).alias("dimension"), F.col(key).alias("id"), F.col(f"{dim}_name").alias("name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def invalid_usage_periods(w: Warehouse) -> DataFrame:
    """Facts whose usage period starts after it ends."""
    return (w.cost.where(F.col("usage_start_date") > F.col("usage_end_date"))
            .select("cost_id", "usage_start_date", "usage_end_date", "invoice_date", "project_id", "cost"))


def repeated_charges(w: Warehouse) -> DataFrame:
    """Groups of facts equal in every column but the id, with the cost the copies add.

    Grouping treats NULL as equal to NULL, and the group count is combined
    map-side, so a group holding a large share of facts costs no more than others.
    """
    cols = [f.name for f in COST_SCHEMA.fields if f.name != "cost_id"]
    groups = w.cost.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), F.min("cost_id").alias("first_cost_id"))
    return (groups.where(F.col("copies") > 1)
            .withColumn("extra_cost", total(F.col("cost") * (F.col("copies") - 1))))


WAREHOUSE_INTEGRITY_CHECK_SQL = """
select 'project' as table_name, 'duplicate_id' as rule, project_id as key_value from project group by project_id having count(*) > 1
union select 'service', 'duplicate_id', service_id from service group by service_id having count(*) > 1
union select 'sku', 'duplicate_id', sku_id from sku group by sku_id having count(*) > 1
union select 'cost', 'duplicate_id', cast(cost_id as varchar) from cost group by cost_id having count(*) > 1
union select 'project', 'missing_value', project_id from project where project_name is null or project_hierarchy is null
union select 'service', 'missing_value', service_id from service where service_name is null
union select 'cost', 'missing_value', cast(cost_id as varchar) from cost
  where usage_start_date is null or usage_end_date is null or unrounded_cost is null or cost is null or invoice_date is null
union select 'cost', 'unknown_project_id', cast(cost_id as varchar) from cost c
  where project_id is not null and not exists (select 1 from project p where p.project_id = c.project_id)
union select 'cost', 'unknown_service_id', cast(cost_id as varchar) from cost c
  where service_id is not null and not exists (select 1 from service s where s.service_id = c.service_id)
union select 'cost', 'unknown_sku_id', cast(cost_id as varchar) from cost c
  where sku_id is not null and not exists (select 1 from sku k where k.sku_id = c.sku_id)
union select 'cost', 'duplicate_natural_key', cast(cost_id as varchar) from (
  select cost_id, min(cost_id) over (partition by credit_type, cost_type, usage_start_date, usage_end_date,
                                                  project_id, service_id, sku_id) as f
  from cost where credit_type is not null and cost_type is not null and usage_start_date is not null
    and usage_end_date is not null and project_id is not null and service_id is not null and sku_id is not null)
  where cost_id > f
"""

UNUSED_DIMENSION_ROWS_SQL = """
select 'project' as dimension, project_id as id, project_name as name from project
  where project_id not in (select project_id from cost where project_id is not null)
union all select 'service', service_id, service_name from service
  where service_id not in (select service_id from cost where service_id is not null)
union all select 'sku', sku_id, sku_name from sku
  where sku_id not in (select sku_id from cost where sku_id is not null)
"""

INVALID_USAGE_PERIODS_SQL = """
select cost_id, usage_start_date, usage_end_date, invoice_date, project_id, cost
from cost where usage_start_date > usage_end_date
"""

REPEATED_CHARGES_SQL = """
select credit_type, cost_type, usage_start_date, usage_end_date, usage_amount, usage_unit, project_id, service_id,
       sku_id, unrounded_cost, cost, invoice_date, count(*) as copies, min(cost_id) as first_cost_id,
       cast(cost * (count(*) - 1) as decimal(25,2)) as extra_cost
from cost group by credit_type, cost_type, usage_start_date, usage_end_date, usage_amount, usage_unit, project_id,
         service_id, sku_id, unrounded_cost, cost, invoice_date
having count(*) > 1
"""
