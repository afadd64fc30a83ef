"""Audits of export files: numbered facts, the account of every line, and ignored renames."""

from pyspark.sql import functions as F

from billtide import jobs
from billtide.plans.audit import expected_facts, ignored_project_renames
from billtide.schema import PROJECT_SCHEMA
from billtide.sources import read_export_lines, scan_exports
from tests import export_fixture


def test_facts_are_numbered_across_ranges_of_lines(spark, data_root):
    lines = read_export_lines(spark, f"{data_root}/sf0.001/export_line.parquet")
    found = expected_facts(lines, range_lines=7).select("source_file", "line_no", "fact_no").collect()
    want, last = [], None
    for row in sorted(found):
        number = number + 1 if row.source_file == last else 1
        last = row.source_file
        want.append((row.source_file, row.line_no, number))
    assert found and sorted(map(tuple, found)) == want


def test_summary_accounts_for_every_line(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = read_export_lines(spark, f"{folder}/export_line.parquet")
    facts = {r.source_file: r["count"] for r in expected_facts(lines).groupBy("source_file").count().collect()}
    sizes = {r.source_file: r.n for r in lines.groupBy("source_file").agg(F.max("line_no").alias("n")).collect()}
    summary = jobs.export_file_summary(spark, folder).collect()
    assert sorted(r.source_file for r in summary) == sorted(sizes)
    for r in summary:
        assert r.data_lines == (sizes[r.source_file] - r.header_line if r.header_line else 0)
        assert r.loaded_facts == facts.get(r.source_file, 0)
        if r.header_line and r.invoice_date:
            assert r.data_lines == r.dropped_lines + r.loaded_facts + r.rejected_lines
        else:
            assert r.dropped_lines == r.loaded_facts == r.rejected_lines == 0


def test_renames_that_a_load_ignores(spark, workdir):
    export_fixture.write(workdir, "a.csv", export_fixture.F1)
    export_fixture.write(workdir, "b.csv", export_fixture.F1.replace(",Alpha,", ",ALPHA,"))
    export_fixture.write(workdir, "c.csv", export_fixture.F1.replace(",Alpha,", ",ALPHA,"))
    export_fixture.write(workdir, "d.csv", export_fixture.F1.replace("Invoice date,2024-01-31", "Invoice date,soon")
                         .replace(",Alpha,", ",Undated,"))
    project = spark.createDataFrame([("p1", "Alpha", "org/a"), ("p7", "Other", "org/o")], PROJECT_SCHEMA)
    found = ignored_project_renames(scan_exports(spark, workdir), project).collect()
    assert [*map(tuple, found)] == [("p1", "Alpha", "ALPHA", "b.csv", 2)]
