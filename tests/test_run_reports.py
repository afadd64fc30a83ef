"""All reports of one run against each report by itself."""

from billtide import jobs
from billtide.plans.run_reports import report_set
from billtide.sources import read_star


def test_every_report_equals_its_single_run(spark, data_root, workdir):
    folder = f"{data_root}/sf0.001"
    summary = jobs.run_reports(spark, folder, f"{workdir}/out").collect()
    single = report_set(read_star(spark, folder), jobs.DEFAULT_INVOICE_DATE, jobs.DEFAULT_PROJECT_ID)
    assert [row.report for row in summary] == list(single) and len(summary) == 17
    for row in summary:
        written, expected = spark.read.parquet(row.path), single[row.report]
        assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in expected.schema]
        rows = expected.collect()
        assert sorted(map(repr, written.collect())) == sorted(map(repr, rows)) and row.rows == len(rows)
