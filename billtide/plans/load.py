"""Load billing exports into the warehouse: rebuild, append, restartable append, refresh.

All files of a load are processed at once as Spark jobs: per-file facts (header
line, invoice date) come from one aggregate over the lines; the cleaned rows are
materialized once and feed the three dimension extracts and the facts.
Dimensions are merged first, facts are checked against the merged dimensions
of the whole batch, de-duplicated on their natural key and given ids.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, reduce
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.functions import strict_date, strip_cr
from billtide.operators import ingest
from billtide.operators.checks import REQUIRED, check_references, check_required, missing_reason
from billtide.operators.joins import broadcast_if_small
from billtide.operators.merge import assign_cost_ids, merge_costs, merge_dimension
from billtide.schema import REJECTS_SCHEMA, TYPED_COST_COLUMNS, Warehouse
from billtide.session import Scratch, materialize
from billtide.sources.exports import scan_exports
from billtide.sources.warehouse import (
    commit_loads,
    committed_files,
    describe_loads,
    facts_of_usage,
    last_cost_id,
    next_load_id,
    open_warehouse,
    read_stored_table,
    write_load,
    write_tables,
)

LOADED_FACT_COLUMNS = ["source_file", "line_no", "cost_id", *TYPED_COST_COLUMNS]

DIMENSION_ATTRIBUTES = {
    "project": ("project_id", ["project_name", "project_hierarchy"]),
    "service": ("service_id", ["service_name"]),
    "sku": ("sku_id", ["sku_name"]),
}
DIMENSION_NAMES = [name for _, names in DIMENSION_ATTRIBUTES.values() for name in names]


def file_facts(lines: DataFrame, preamble_lines: int = ingest.PREAMBLE_LINES) -> DataFrame:
    """Per file, in one pass over its lines: header line, invoice date and status."""
    date_hit = (F.col("line_no") <= preamble_lines) & F.col("value").rlike(ingest.INVOICE_DATE_PATTERN)
    per_file = lines.groupBy("source_file").agg(
        F.min(F.when(F.col("value").startswith(ingest.HEADER_MARKER), F.col("line_no"))).alias("header_line"),
        F.min_by(F.when(date_hit, F.col("value")), F.when(date_hit, F.col("line_no"))).alias("date_line"),
        F.max("line_no").alias("last_line"),
    )
    field = strip_cr(F.get(F.split(F.col("date_line"), ","), 1))
    return per_file.select(
        "source_file",
        "header_line",
        strict_date(field).alias("invoice_date"),
        F.when(F.col("header_line").isNull(), F.lit(0).cast("bigint"))
        .otherwise(F.col("last_line") - F.col("header_line")).alias("data_lines"),
    ).withColumn(
        "status",
        F.when(F.col("header_line").isNull(), F.lit("no_header"))
        .when(F.col("invoice_date").isNull(), F.lit("no_invoice_date"))
        .otherwise(F.lit("ok")),
    )


def cleaned_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed data lines of loadable files after the unattributed, summary and tax drops."""
    ok = files.where(F.col("status") == "ok").select("source_file", "header_line")
    rows = ingest.parse_export_rows(lines, ok, keep_line=True)
    return ingest.clean_rows(rows).drop("line_text")


def _rejects(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in REJECTS_SCHEMA.fields])


def incoming_dimension_rows(rows: DataFrame, dim: str) -> tuple[DataFrame, DataFrame]:
    """The dimension's rows in cleaned export rows, split into ``(passing, rejects)`` by the values they must have."""
    extract = {"project": ingest.extract_projects, "service": ingest.extract_services, "sku": ingest.extract_skus}
    return check_required(extract[dim](rows, with_line=True), dim)


def new_dimension_rows(rows: DataFrame, existing: DataFrame, dim: str) -> DataFrame:
    """What merging the dimension's rows in cleaned export rows adds to ``existing``."""
    key, attributes = DIMENSION_ATTRIBUTES[dim]
    return merge_dimension(existing, incoming_dimension_rows(rows, dim)[0], key, attributes)


class LoadPlan:
    """What loading ``lines`` adds to ``existing``; nothing is written to the warehouse.

    Each part is worked out when it is first asked for, so a single step runs only what it needs. Parts that
    others share are kept by ``store``. ``facts`` gives the existing facts whose usage starts in a range of
    dates, and ``last_cost_id`` the largest id in use; by default both are looked up in ``existing.cost``.
    With ``in_file_order``, facts know only the ids that their own and earlier files name.
    """

    def __init__(self, lines: DataFrame, existing: Warehouse, store: Callable[[DataFrame], DataFrame] = materialize,
                 facts: Optional[Callable[[date, date], DataFrame]] = None, last_cost_id: Optional[int] = None,
                 in_file_order: bool = False):
        self._lines, self._existing, self._store = lines, existing, store
        self._facts, self._last_cost_id, self._in_file_order = facts or existing.cost, last_cost_id, in_file_order

    @cached_property
    def files(self) -> DataFrame:
        """One row per source file with ``header_line, invoice_date, data_lines, status``; see :func:`file_facts`."""
        return self._store(file_facts(self._lines))

    @cached_property
    def _rows(self) -> DataFrame:
        """Cleaned rows typed as facts, with the names for the dimensions and the first reason against the fact."""
        rows = ingest.normalize_amounts(cleaned_rows(self._lines, self.files))
        stamped = ingest.stamp_invoice_date(rows, self.files.where(F.col("status") == "ok"))
        reason = F.coalesce("reject_reason", missing_reason(REQUIRED["cost"]))
        return self._store(ingest.cast_costs(stamped, keep=DIMENSION_NAMES).withColumn("reject_reason", reason))

    def _incoming(self, dim: str) -> tuple[DataFrame, DataFrame]:
        return incoming_dimension_rows(self._rows, dim)

    def _added(self, dim: str) -> DataFrame:
        key, attributes = DIMENSION_ATTRIBUTES[dim]
        return self._store(merge_dimension(getattr(self._existing, dim), self._incoming(dim)[0], key, attributes))

    @cached_property
    def project(self) -> DataFrame:
        """New project rows with the ``source_file`` that first names them; so for services and SKUs."""
        return self._added("project")

    @cached_property
    def service(self) -> DataFrame:
        return self._added("service")

    @cached_property
    def sku(self) -> DataFrame:
        return self._added("sku")

    @property
    def _typed(self) -> DataFrame:
        return self._rows.where(F.col("project_id").isNotNull()).drop(*DIMENSION_NAMES)

    @property
    def extracted(self) -> DataFrame:
        """Per file, the fact rows that reached the type conversion."""
        return self._typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("extracted"))

    @cached_property
    def _referenced(self) -> tuple[DataFrame, DataFrame]:
        known = {}
        for dim, (key, _) in DIMENSION_ATTRIBUTES.items():
            before = getattr(self._existing, dim).select(key, F.lit(None).cast("string").alias("known_from"))
            known[dim] = before.unionByName(getattr(self, dim).select(key, F.col("source_file").alias("known_from")))
        return check_references(self._typed.where(F.col("reject_reason").isNull()).drop("reject_reason"), known, self._in_file_order)

    @cached_property
    def _merged(self) -> tuple[DataFrame, DataFrame]:
        return merge_costs(self._facts, self._referenced[0], self._store)

    @cached_property
    def cost(self) -> DataFrame:
        """Appended facts with ``source_file``, ``line_no`` and ``cost_id``."""
        start = self._last_cost_id
        if start is None:
            start = self._existing.cost.agg(F.max("cost_id")).first()[0] or 0
        return assign_cost_ids(self._merged[0], start).select(*LOADED_FACT_COLUMNS)

    @property
    def missing_values(self) -> DataFrame:
        """Rejected dimension and fact rows that lack a required value."""
        facts = self._typed.where(F.col("reject_reason").startswith("missing_")).withColumn("target", F.lit("cost"))
        return reduce(DataFrame.unionByName, [_rejects(facts), *[_rejects(self._incoming(dim)[1]) for dim in DIMENSION_ATTRIBUTES]])

    @property
    def unknown_references(self) -> DataFrame:
        """Rejected facts that name an unknown project, service or SKU."""
        return _rejects(self._referenced[1])

    @property
    def duplicates(self) -> DataFrame:
        """Facts skipped because their key is loaded already."""
        return _rejects(self._merged[1].withColumns({"target": F.lit("cost"), "reject_reason": F.lit("duplicate_key")}))

    @property
    def rejects(self) -> DataFrame:
        """Every rejected file, line and dimension row, one reason each."""
        files = self.files.where(F.col("status") != "ok").select(
            "source_file", F.lit(None).alias("line_no"), F.lit("file").alias("target"), F.col("status").alias("reject_reason"))
        unreadable = self._typed.where(F.col("reject_reason").startswith("bad_")).withColumn("target", F.lit("cost"))
        return reduce(DataFrame.unionByName, [_rejects(files), _rejects(unreadable), self.missing_values, self.unknown_references,
                                              self.duplicates])


def load_exports(spark: SparkSession, export_dir, root: str, mode: str = "rebuild",
                 files_per_commit: Optional[int] = None, in_file_order: bool = False) -> DataFrame:
    """Load every export file in ``export_dir`` (a folder, or a list of files) into ``root``.

    ``mode``:

    - 'rebuild': replace the warehouse with one built from this folder alone.
    - 'append': add to the committed warehouse; existing dimension rows win and
      existing fact keys count as loaded. The whole folder commits at once.
    - 'restart': as 'append', but each file is a load of its own, and files already
      committed are skipped, so a stopped run can be started again. All files are
      written by one job and then committed in ``source_file`` order, in groups of
      ``files_per_commit`` (default: all at once).
    - 'refresh': as 'append', but the facts of every invoice date that a file covers
      are replaced by those of the files. Facts of other dates are neither read nor
      rewritten, so a corrected export can be loaded again, any number of times.

    With ``in_file_order``, each file is loaded as if the later ones had not arrived:
    its facts are rejected if only a later file names their project, service or SKU.

    Returns the facts appended by this call, with ``source_file``, ``line_no`` and
    ``cost_id``.
    """
    if mode not in ("rebuild", "append", "restart", "refresh"):
        raise ValueError(f"unknown load mode {mode!r}")
    # The names of committed files, one for each, so that their text is not read again.
    committed = [row["source_file"] for row in committed_files(spark, root).collect()] if mode == "restart" else []
    lines = scan_exports(spark, export_dir, skip=committed)
    scratch = Scratch(spark, "load", "zstd")
    if mode == "rebuild":
        plan = LoadPlan(lines, Warehouse.empty(spark), scratch.store, last_cost_id=0, in_file_order=in_file_order)
    else:
        def facts(first: date, last: date) -> DataFrame:
            found = facts_of_usage(spark, root, first, last)
            return found.join(plan.files.select("invoice_date"), "invoice_date", "left_anti") if mode == "refresh" else found

        plan = LoadPlan(lines, open_warehouse(spark, root), scratch.store, facts, last_cost_id(spark, root), in_file_order)
    load_id = next_load_id(spark, root)
    tables = {name: getattr(plan, name) for name in ("project", "service", "sku", "cost", "rejects")}
    if mode != "restart":
        replaced = F.when(F.col("header_line").isNotNull(), F.col("invoice_date")) if mode == "refresh" else F.lit(None)
        write_load(root, load_id, tables, plan.files.select("source_file", replaced.alias("replaced_date")), mode)
        scratch.remove()
        return _loaded(spark, root, load_id, load_id)

    # One row per file: a window over all of them stays small.
    loads = scratch.store(plan.files.select("source_file", (F.row_number().over(Window.orderBy("source_file")) - 1 + F.lit(load_id)).alias("load_id")))
    count = loads.count()
    if count:
        write_tables(root, {name: rows.join(broadcast_if_small(loads), "source_file") for name, rows in tables.items()})
        entries = scratch.store(describe_loads(root, loads, "append", load_id, load_id + count - 1))
        for start in range(load_id, load_id + count, files_per_commit or count):
            commit_loads(root, entries.where(F.col("load_id").between(start, start + (files_per_commit or count) - 1)))
    scratch.remove()
    return _loaded(spark, root, load_id, load_id + count - 1)


def _loaded(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """The facts of loads ``first`` to ``last``."""
    return read_stored_table(spark, root, "cost").where(F.col("load_id").between(first, last)).select(*LOADED_FACT_COLUMNS)


def export_file_summary(plan: LoadPlan) -> DataFrame:
    """Per export file: data lines split into dropped, loaded and rejected.

    For every file with a header and invoice date,
    ``data_lines = dropped_lines + loaded_facts + rejected_lines``.
    """
    loaded = plan.cost.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_facts"))
    rejected = (plan.rejects.where((F.col("target") == "cost")).groupBy("source_file")
                .agg(F.countDistinct("line_no").alias("rejected_lines")))
    ok = F.col("status") == "ok"
    return (plan.files.join(loaded, "source_file", "left").join(rejected, "source_file", "left")
            .join(plan.extracted, "source_file", "left")
            .select(
                "source_file", "invoice_date",
                F.col("header_line").cast("bigint").alias("header_line"),
                F.col("data_lines").cast("bigint").alias("data_lines"),
                F.when(ok, F.col("data_lines") - F.coalesce(F.col("extracted"), F.lit(0)))
                .otherwise(F.lit(0)).cast("bigint").alias("dropped_lines"),
                F.when(ok, F.coalesce(F.col("loaded_facts"), F.lit(0))).otherwise(F.lit(0))
                .cast("bigint").alias("loaded_facts"),
                F.when(ok, F.coalesce(F.col("rejected_lines"), F.lit(0))).otherwise(F.lit(0))
                .cast("bigint").alias("rejected_lines"),
            ))
