import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from billtide.operators import ingest
from billtide.sources import scan_exports
from tests.export_fixture import F1, with_labels, write


def test_scan_numbers_lines_and_decodes_names(spark, workdir):
    write(workdir, "acct a (1).csv", F1, crlf=True)
    write(workdir, "é%+x.txt", "one\ntwo\n")
    write(workdir, "empty.csv", "")
    got = scan_exports(spark, workdir).collect()
    names = {r.source_file for r in got}
    assert names == {"acct a (1).csv", "é%+x.txt"}
    crlf = sorted((r.line_no, r.value) for r in got if r.source_file == "acct a (1).csv")
    assert [n for n, _ in crlf] == list(range(1, 20))
    assert crlf[1][1] == "Invoice date,2024-01-31"
    assert not any(v.endswith("\r") for _, v in crlf)


def test_scan_line_numbers_survive_many_splits(spark, workdir):
    text = "".join(f"line {i:05d}\n" for i in range(1, 3001))
    write(workdir, "big.csv", text)
    write(workdir, "small.csv", "a\nb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = scan_exports(spark, workdir)
        assert df.rdd.getNumPartitions() > 5
        got = df.where(F.col("source_file") == "big.csv").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((r.line_no, r.value) for r in got) == [(i, f"line {i:05d}") for i in range(1, 3001)]


@pytest.fixture()
def lines(spark, workdir):
    write(workdir, "2024-01.csv", F1)
    write(workdir, "2024-01 labels.csv", with_labels(F1), crlf=True)
    # made-up broken exports: no header; a date on line 9; a slash date
    write(workdir, "noheader.csv", "Invoice date,2024-01-31\nfoo,bar\n")
    write(workdir, "late-date.csv", "\n".join(["x,y"] * 8 + ["Invoice date,2024-01-31", F1.split("\n")[8]]) + "\n")
    write(workdir, "slash.csv", F1.replace("Invoice date,2024-01-31", "Invoice date,2024/01/31"))
    return scan_exports(spark, workdir)


def test_invoice_dates_strict(lines):
    got = {r.source_file: str(r.invoice_date) for r in ingest.invoice_dates(lines).collect()}
    assert got == {"2024-01.csv": "2024-01-31", "2024-01 labels.csv": "2024-01-31", "noheader.csv": "2024-01-31"}


def test_parse_keeps_quoted_commas_and_ignores_extra_fields(lines):
    rows = {(r.source_file, r.line_no): r for r in ingest.parse_export_rows(lines).collect()}
    r = rows[("2024-01.csv", 11)]
    assert r.sku_name == "Disk, standard" and r.usage_amount == "1,234,567.891" and r.cost == "1,200.01"
    assert rows[("2024-01 labels.csv", 11)] == r.__class__(*(["2024-01 labels.csv"] + list(r)[1:]))
    assert rows[("2024-01.csv", 12)].usage_amount is None
    assert ("noheader.csv", 2) not in rows


def test_drops_and_extracts(lines):
    rows = ingest.parse_export_rows(lines.where(F.col("source_file") == "2024-01.csv"), keep_line=True)
    clean = ingest.clean_rows(rows)
    kept = sorted(r.line_no for r in clean.collect())
    assert kept == [10, 11, 12, 13, 14, 15, 18]
    services = sorted(r.service_id for r in ingest.extract_services(clean).collect())
    assert services == ["s1", "s2", "s3"]
    skus = sorted(r.sku_id for r in ingest.extract_skus(clean).collect())
    assert skus == ["k1", "k2", "k4"]
    facts = ingest.extract_costs(clean)
    assert sorted(r.line_no for r in facts.collect()) == [10, 11, 12, 13, 14, 15]


def test_tax_drop_is_whole_field_only(spark):
    rows = spark.createDataFrame(
        [("f", 1, *(["a"] * 17)), ("f", 2, "a", "a", "Tax", *(["a"] * 14)),
         ("f", 3, "a", "a", "a", "a", "a", "a", "a", "Tax advice", *(["a"] * 9)),
         ("f", 4, "Tax", *(["a"] * 15), "Tax"), ("f", 5, "a", None, *(["a"] * 15))],
        ", ".join(["source_file string", "line_no bigint"] + [f"{c} string" for c in ingest.EXPORT_FIELDS]))
    assert sorted(r.line_no for r in ingest.drop_tax(rows).collect()) == [1, 3, 4, 5]


def test_cast_costs_rounds_and_rejects(spark):
    cols = ["source_file", "line_no", *ingest.RAW_COST_FIELDS, "invoice_date"]
    base = ["p", "s", "k", None, "Usage", "2024-01-01", "2024-01-31", "1.005", "h", "229.004", "-956.695"]
    bad_date = list(base)
    bad_date[5] = "2025-02-30"
    bad_cost = list(base)
    bad_cost[10] = "1.2.3"
    sci = list(base)
    sci[9] = "1e3"
    df = spark.createDataFrame(
        [("f", 1, *base, None), ("f", 2, *bad_date, None), ("f", 3, *bad_cost, None), ("f", 4, *sci, None)],
        ", ".join(f"{c} {'bigint' if c == 'line_no' else 'date' if c == 'invoice_date' else 'string'}"
                  for c in cols))
    got = {r.line_no: r for r in ingest.cast_costs(df).collect()}
    assert got[1].reject_reason is None and got[1].usage_amount == D("1.01")
    assert got[1].unrounded_cost == D("229.00") and got[1].cost == D("-956.70")
    assert got[2].reject_reason == "bad_usage_start_date" and got[2].usage_start_date is None
    assert got[3].reject_reason == "bad_cost"
    assert got[4].reject_reason == "bad_unrounded_cost"


def test_scan_reads_every_extension(spark, workdir):
    write(workdir, "a.CSV", "x\n")
    write(workdir, "b", "y\n")
    assert sorted(r.source_file for r in scan_exports(spark, workdir).collect()) == ["a.CSV", "b"]
    assert os.path.isdir(workdir)


def test_scan_keeps_every_line_when_splits_change_afterwards(spark, workdir):
    for name in "abc":
        write(workdir, f"{name}.csv", "".join(f"{name} {i}\n" for i in range(1, 20001)))
    settings = {"spark.sql.files.openCostInBytes": "1000", "spark.sql.files.minPartitionNum": "4"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = scan_exports(spark, workdir)
        spark.conf.set("spark.sql.files.minPartitionNum", "16")
        got = lines.collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(got) == 60000 and all(r.value == f"{r.source_file[0]} {r.line_no}" for r in got)


def test_scan_names_files_that_would_be_skipped(spark, workdir):
    write(workdir, "a.csv", "one\n")
    write(workdir, "_b.csv", "two\n")
    with pytest.raises(ValueError, match="_b.csv"):
        scan_exports(spark, workdir)
