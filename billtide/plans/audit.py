"""Audits of export files against themselves and against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.functions import strip_cr
from billtide.functions.money import AMOUNT_PATTERN
from billtide.operators import ingest
from billtide.operators.checks import REQUIRED, missing_reason
from billtide.operators.merge import has_full_key
from billtide.plans.load import cleaned_rows, file_facts
from billtide.schema import NATURAL_KEY, TOTAL, TYPED_COST_COLUMNS
from billtide.session import materialize


def _amount(text):
    clean = F.translate(strip_cr(text), ",", "")
    return F.when(clean.rlike(AMOUNT_PATTERN), clean.try_cast(TOTAL))


def invoice_total_check(lines: DataFrame, preamble_lines: int = ingest.PREAMBLE_LINES) -> DataFrame:
    """Per file with a header: the stated total, the footer total and the sum of its lines.

    The footer is the last line like one; every other line counts in the sum.
    ``matches`` is true only when all three are present and equal.
    """
    headers = materialize(ingest.header_lines(lines))
    stated_line = (lines.where((F.col("line_no") <= preamble_lines)
                               & F.col("value").startswith(ingest.TOTAL_DUE_LABEL))
                   .groupBy("source_file").agg(F.min_by("value", "line_no").alias("value")))
    stated = stated_line.select(
        "source_file",
        _amount(F.from_csv(strip_cr(F.col("value")), "label string, amount string",
                           ingest.CSV_OPTIONS)["amount"]).alias("stated_total"))
    rows = ingest.normalize_amounts(ingest.parse_export_rows(lines, headers))
    footer = (F.coalesce(*[F.col(c) for c in ingest.EXPORT_FIELDS[:3]]).isNull()
              & F.col("cost_type").eqNullSafe("Total"))
    amount = _amount(F.col("cost"))
    per_file = rows.groupBy("source_file").agg(
        F.max_by(F.when(footer, F.struct(amount.alias("amount"))), F.when(footer, F.col("line_no"))).alias("footer"),
        F.sum(amount).alias("sum"), F.count(amount).alias("n"))
    footer_total = F.col("footer.amount")
    others = F.col("n") - footer_total.isNotNull().cast("int")
    per_file = per_file.select(
        "source_file", footer_total.alias("footer_total"),
        F.when(others > 0, F.col("sum") - F.coalesce(footer_total, F.lit(0))).cast(TOTAL).alias("line_total"))
    out = (headers.select("source_file").join(stated, "source_file", "left")
           .join(per_file, "source_file", "left"))
    agree = (F.col("stated_total").isNotNull() & F.col("footer_total").isNotNull()
             & F.col("line_total").isNotNull()
             & (F.col("stated_total") == F.col("footer_total"))
             & (F.col("footer_total") == F.col("line_total")))
    return out.select("source_file", "stated_total", "footer_total", "line_total",
                      F.coalesce(agree, F.lit(False)).alias("matches"))


def ignored_project_renames(lines: DataFrame, project: DataFrame) -> DataFrame:
    """Project names in loadable exports that differ from the warehouse's name for that id."""
    files = materialize(file_facts(lines))
    ok = files.where(F.col("status") == "ok").select("source_file", "header_line")
    rows = ingest.clean_rows(ingest.parse_export_rows(lines, ok, keep_line=True))
    exported = ingest.extract_projects(rows).where(F.col("project_id").isNotNull())
    named = exported.join(project.select("project_id", F.col("project_name").alias("warehouse_name")),
                          "project_id")
    return (named.where(F.col("project_name") != F.col("warehouse_name"))
            .groupBy("project_id", F.col("project_name").alias("export_name"))
            .agg(F.first("warehouse_name").alias("warehouse_name"),
                 F.min("source_file").alias("first_file"),
                 F.countDistinct("source_file").alias("files"))
            .select("project_id", "warehouse_name", "export_name", "first_file", "files"))


def expected_facts(lines: DataFrame, range_lines: int = 1 << 20) -> DataFrame:
    """The facts that a rebuild from ``lines`` must load, by the rules alone, to compare a load with row by row.

    ``fact_no`` counts the facts of a file from 1. Unlike a load, this merges no dimension: an id is
    known if any cleaned row of the folder names it in full. Facts are numbered within ranges of
    ``range_lines`` lines, so that a file of any size is numbered by many tasks.
    """
    files = materialize(file_facts(lines).where("status = 'ok'"))
    rows = materialize(cleaned_rows(lines, files))
    facts = ingest.cast_costs(ingest.stamp_invoice_date(ingest.extract_costs(rows), files))
    facts = facts.where(F.coalesce("reject_reason", missing_reason(REQUIRED["cost"])).isNull()).drop("reject_reason")
    for key, named in (("project_id", ["project_name", "project_hierarchy"]), ("service_id", ["service_name"]), ("sku_id", ["sku_name"])):
        known = rows.dropna(subset=[key, *named]).select(key).distinct().withColumn("_known", F.lit(True))
        facts = facts.join(known, key, "left").where(F.col(key).isNull() | F.col("_known")).drop("_known")
    facts = materialize(facts)
    keyed = facts.dropna(subset=NATURAL_KEY)
    first = keyed.groupBy(*NATURAL_KEY).agg(F.min(F.struct("source_file", "line_no")).alias("at")).select("at.*")
    kept = materialize(keyed.join(first, ["source_file", "line_no"], "left_semi").unionByName(facts.where(~has_full_key(facts)))
                       .withColumn("range", F.expr(f"line_no div {int(range_lines)}")))
    earlier = Window.partitionBy("source_file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (kept.groupBy("source_file", "range").count()
              .select("source_file", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    number = F.row_number().over(Window.partitionBy("source_file", "range").orderBy("line_no"))
    return (kept.withColumn("number", number).join(before, ["source_file", "range"])
            .select("source_file", "line_no", (F.col("before") + F.col("number")).alias("fact_no"), *TYPED_COST_COLUMNS))
