import os
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from billtide import jobs
from billtide.plans import load
from billtide.plans.audit import expected_facts
from billtide.plans.load import load_exports
from billtide.functions import strip_cr
from billtide.schema import COST_SCHEMA, LINES_SCHEMA, TABLE_SCHEMAS, TYPED_COST_COLUMNS
from billtide.sources import open_warehouse, reset_warehouse, scan_exports
from billtide.sources.warehouse import facts_of_usage, last_cost_id
from billtide.streaming import exports
from billtide.streaming.exports import ingest_exports
from tests.export_fixture import F1, write


def _folder(base, name, files):
    path = os.path.join(base, name)
    os.makedirs(path)
    for fname, text in files.items():
        write(path, fname, text)
    return path


def test_rebuild_golden(spark, workdir):
    folder = _folder(workdir, "in", {"2024-01.csv": F1})
    root = os.path.join(workdir, "wh")
    facts = load_exports(spark, folder, root, "rebuild")
    got = sorted((r.line_no, r.cost) for r in facts.collect())
    assert got == [(10, D("229.00")), (11, D("1200.01")), (12, D("-29.00")), (14, D("2.00")), (15, D("2.00"))]
    w = open_warehouse(spark, root)
    assert sorted(r.project_id for r in w.project.collect()) == ["p1", "p2"]
    assert sorted(r.service_id for r in w.service.collect()) == ["s1", "s2", "s3"]
    assert sorted(r.sku_id for r in w.sku.collect()) == ["k1", "k2", "k4"]
    assert w.cost.agg(F.sum("cost")).first()[0] == D("1404.01")
    rejects = [(r.line_no, r.target, r.reject_reason) for r in w.rejects.collect()]
    assert rejects == [(13, "cost", "duplicate_key")]
    ids = [r.cost_id for r in w.cost.orderBy("line_no").collect()]
    assert ids == sorted(ids) and len(set(ids)) == 5
    again = load_exports(spark, folder, root, "rebuild")
    assert sorted((r.line_no, r.cost) for r in again.collect()) == got
    assert open_warehouse(spark, root).cost.count() == 5


def test_append_twice_doubles_charges_only(spark, workdir):
    folder = _folder(workdir, "in", {"2024-01.csv": F1})
    root = os.path.join(workdir, "wh")
    load_exports(spark, folder, root, "rebuild")
    second = load_exports(spark, folder, root, "append")
    assert sorted(r.line_no for r in second.collect()) == [10, 11, 14, 15]
    w = open_warehouse(spark, root)
    assert w.cost.count() == 9
    assert w.cost.select("cost_id").distinct().count() == 9


def test_renames_ignored_and_later_sku_name_counts(spark, workdir):
    later = F1.replace("Invoice date,2024-01-31", "Invoice date,2024-02-29").replace(
        "Alpha,p1", "Renamed,p1")
    nameless = F1.replace(",Egress,k4,", ",,k9,").replace("Network,s3", "Network,s3")
    named_later = later.replace(",Egress,k4,", ",Egress,k9,")
    folder = _folder(workdir, "in", {"a-2024-01.csv": nameless, "b-2024-02.csv": named_later})
    root = os.path.join(workdir, "wh")
    load_exports(spark, folder, root, "rebuild")
    w = open_warehouse(spark, root)
    assert {r.project_name for r in w.project.where(F.col("project_id") == "p1").collect()} == {"Alpha"}
    assert w.sku.where(F.col("sku_id") == "k9").first().sku_name == "Egress"


def test_bad_rows_and_files_are_rejected(spark, workdir):
    bad = F1.replace("hour,2,2.00\nAcme", "hour,2,abc\nAcme", 1)
    folder = _folder(workdir, "in", {"bad.csv": bad, "noheader.csv": "Invoice date,2024-01-31\nx\n",
                                     "nodate.csv": F1.replace("Invoice date", "Invoice Date"),
                                     "empty-body.csv": "\n".join(F1.split("\n")[:9]) + "\n"})
    root = os.path.join(workdir, "wh")
    load_exports(spark, folder, root, "rebuild")
    rejects = {(r.source_file, r.line_no, r.reject_reason) for r in open_warehouse(spark, root).rejects.collect()}
    assert ("bad.csv", 14, "bad_cost") in rejects
    assert ("noheader.csv", None, "no_header") in rejects
    assert ("nodate.csv", None, "no_invoice_date") in rejects
    assert not any(f == "empty-body.csv" for f, _, _ in rejects)


def test_restart_equals_one_append(spark, workdir, monkeypatch):
    files = {f"f{i}.csv": F1.replace("2024-01-31", f"2024-0{i}-28").replace("Alpha,p1", f"Alpha,p{i}")
             for i in range(1, 6)}
    folder = _folder(workdir, "in", files)
    root_a = os.path.join(workdir, "a")
    root_b = os.path.join(workdir, "b")
    one = load_exports(spark, folder, root_a, "append")
    commit, commits = load.commit_loads, []

    def failing_commit(*args):
        commits.append(args)
        if len(commits) > 2:
            raise OSError("storage is gone")
        commit(*args)

    monkeypatch.setattr(load, "commit_loads", failing_commit)
    with pytest.raises(OSError):
        load_exports(spark, folder, root_b, "restart", files_per_commit=1)
    monkeypatch.undo()
    assert open_warehouse(spark, root_b).cost.select("source_file").distinct().count() == 2
    load_exports(spark, folder, root_b, "restart")
    load_exports(spark, folder, root_b, "restart")
    key = ["source_file", "line_no", "cost", "invoice_date", "project_id"]
    a = sorted(tuple(r) for r in open_warehouse(spark, root_a).cost.select(*key).collect())
    b = sorted(tuple(r) for r in open_warehouse(spark, root_b).cost.select(*key).collect())
    assert a == b == sorted(tuple(r) for r in one.select(*key).collect())
    assert open_warehouse(spark, root_b).cost.select("cost_id").distinct().count() == len(b)


def test_missing_values_and_unknown_ids_are_rejected(spark, workdir):
    text = (F1.replace("229,hour,229.004,229.00", "229,hour,229.004,").replace("Disk, standard", "").replace('"",k2', ",k5")
            .replace("Beta,p2,org/b", "Beta,p2,"))
    root = os.path.join(workdir, "wh")
    load_exports(spark, _folder(workdir, "in", {"a.csv": text}), root, "rebuild")
    rejects = {(r.line_no, r.target, r.reject_reason) for r in open_warehouse(spark, root).rejects.collect()}
    assert rejects == {(10, "cost", "missing_cost"), (11, "cost", "unknown_sku_id"), (13, "cost", "duplicate_key"),
                       (14, "project", "missing_project_hierarchy"), (14, "cost", "unknown_project_id"),
                       (15, "cost", "unknown_project_id")}


def test_reset_leaves_empty_typed_tables(spark, workdir):
    root = os.path.join(workdir, "wh")
    load_exports(spark, _folder(workdir, "in", {"a.csv": F1}), root, "rebuild")
    before = open_warehouse(spark, root)
    after = reset_warehouse(spark, root)
    for name in ("project", "service", "sku", "cost"):
        assert getattr(after, name).isEmpty() and getattr(after, name).schema == getattr(before, name).schema


def test_stream_loads_files_whatever_their_names(spark, workdir):
    folder = _folder(workdir, "in", {"100% a.csv": F1, "a [1].csv": F1.replace("2024-01-31", "2024-02-29")})
    root = os.path.join(workdir, "wh")
    ingest_exports(spark, folder, root, os.path.join(workdir, "checkpoint"))
    files = {r.source_file for r in open_warehouse(spark, root).cost.select("source_file").distinct().collect()}
    assert files == {"100% a.csv", "a [1].csv"}


def test_a_backlog_of_micro_batches_is_loaded_together_and_after_a_stop(spark, workdir, monkeypatch):
    files = {f"{name}.csv": F1.replace("2024-01-31", f"2024-0{month}-28") for month, name in enumerate("abc", 1)}
    folder = _folder(workdir, "in", files)
    for at, name in enumerate(files):
        os.utime(os.path.join(folder, name), (1_600_000_000 + at, 1_600_000_000 + at))
    root, checkpoint, loads = os.path.join(workdir, "wh"), os.path.join(workdir, "checkpoint"), []

    def stopped(*args, **kwargs):
        raise OSError("the load is stopped here")

    def counted(spark, paths, *args, **kwargs):
        loads.append(len(paths))
        return load_exports(spark, paths, *args, **kwargs)

    monkeypatch.setattr(exports, "load_exports", stopped)
    with pytest.raises(OSError):
        ingest_exports(spark, folder, root, checkpoint, files_per_batch=1)
    monkeypatch.setattr(exports, "load_exports", counted)
    for _ in range(2):
        ingest_exports(spark, folder, root, checkpoint, files_per_batch=1)
    assert loads == [3]
    load_exports(spark, folder, os.path.join(workdir, "once"), "append", in_file_order=True)
    assert _facts(spark, root) == _facts(spark, os.path.join(workdir, "once"))


def test_micro_batches_out_of_name_order_load_in_turn():
    arrivals = [(2, "in/c.csv"), (0, "in/a.csv"), (0, "in/b.csv"), (3, "in/b2.csv"), (4, "in/d.csv")]
    assert exports.in_name_order(arrivals) == [(2, ["in/a.csv", "in/b.csv", "in/c.csv"]), (4, ["in/b2.csv", "in/d.csv"])]


def test_merges_write_their_tables(spark, workdir):
    star = _folder(workdir, "star", {})
    old = {"project": [("p1", "Old name", "org")], "service": [("s1", "Compute")], "sku": [("k1", "Core")]}
    for name, rows in old.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{star}/{name}.parquet")
    spark.createDataFrame([], COST_SCHEMA).write.parquet(f"{star}/cost.parquet")
    lines = [("a.csv", i, line) for i, line in enumerate(F1.rstrip("\n").split("\n"), 1)]
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(f"{star}/export_line.parquet")
    jobs.merge_projects(spark, star, f"{workdir}/project")
    assert {tuple(r) for r in spark.read.parquet(f"{workdir}/project").collect()} == {("p1", "Old name", "org"), ("p2", "Beta", "org/b")}
    assert {r.sku_id for r in jobs.merge_skus(spark, star).collect()} == {"k1", "k2", "k4"}
    appended = jobs.merge_costs(spark, star, f"{workdir}/merged")
    assert sorted(r.line_no for r in appended.collect()) == [10, 11, 12, 14, 15]
    assert [(r.line_no, r.reject_reason) for r in spark.read.parquet(f"{workdir}/merged/rejects").collect()] == [(13, "duplicate_key")]


def test_a_rebuild_loads_the_expected_facts(spark, workdir):
    files = {"a.csv": F1, "b.csv": F1.replace("2024-01-31", "2024-02-29").replace("5,GiB,5,5.00", "5,GiB,5,abc").replace("Beta,p2,org/b", "Beta,p3,"),
             "undated.csv": F1.replace("Invoice date", "Date")}
    folder = _folder(workdir, "in", files)
    loaded = load_exports(spark, folder, os.path.join(workdir, "wh"), "rebuild")
    expected = expected_facts(scan_exports(spark, folder))
    columns = [c for c in expected.columns if c != "fact_no"]
    key = lambda row: (row.source_file, row.line_no)
    assert sorted(expected.select(columns).collect(), key=key) == sorted(loaded.select(columns).collect(), key=key)
    assert sorted(r.fact_no for r in expected.where("source_file = 'a.csv'").collect()) == [1, 2, 3, 4, 5]


def _facts(spark, root):
    rows = open_warehouse(spark, root).cost.select("source_file", "line_no", *TYPED_COST_COLUMNS).collect()
    return sorted(map(tuple, rows), key=repr)


def test_refresh_replaces_the_dates_of_its_files(spark, workdir):
    january, february = F1, F1.replace("2024-01-31", "2024-02-29")
    root = os.path.join(workdir, "wh")
    load_exports(spark, _folder(workdir, "in", {"jan.csv": january, "feb.csv": february}), root, "rebuild")
    before = {row[0]: row for row in _facts(spark, root)}
    corrected = _folder(workdir, "new", {"jan-2.csv": january.replace("Beta,p2,org/b,Compute,s1,Core,k1,,Usage,2024-01-01,2024-01-31,2,hour,2,2.00",
                                                                     "Beta,p2,org/b,Compute,s1,Core,k1,,Usage,2024-01-01,2024-01-31,2,hour,7,7.00")})
    added = load_exports(spark, corrected, root, "refresh")
    # The promotion counts again: its earlier copy was in the replaced month.
    assert sorted((r.line_no, r.cost) for r in added.collect()) == [
        (10, D("229.00")), (11, D("1200.01")), (12, D("-29.00")), (14, D("7.00")), (15, D("7.00"))]
    once = _facts(spark, root)
    assert {row[0] for row in once} == {"jan-2.csv", "feb.csv"} and before["feb.csv"] in once
    load_exports(spark, corrected, root, "refresh")
    assert _facts(spark, root) == once
    ids = [r.cost_id for r in open_warehouse(spark, root).cost.collect()]
    assert len(set(ids)) == len(ids)


def test_files_that_arrive_together_load_as_if_one_by_one(spark, workdir):
    nameless = F1.replace(",Egress,k4,", ",,k9,").replace("Acme,ACCT-1,,,,Network", "Acme,ACCT-1,Alpha,p1,org/a,Network")
    files = {"a.csv": nameless, "b.csv": nameless.replace(",,k9,", ",Egress,k9,").replace("Alpha,p1", "Renamed,p1"), "c.csv": nameless}
    folder = _folder(workdir, "in", files)
    together, apart = os.path.join(workdir, "together"), os.path.join(workdir, "apart")
    load_exports(spark, folder, together, "restart", in_file_order=True)
    for name in files:
        load_exports(spark, [os.path.join(folder, name)], apart, "append")
    assert _facts(spark, together) == _facts(spark, apart)
    one, other = open_warehouse(spark, together), open_warehouse(spark, apart)
    for table in ("project", "service", "sku", "rejects"):
        assert sorted(map(repr, getattr(one, table).collect())) == sorted(map(repr, getattr(other, table).collect()))
    assert ("a.csv", "unknown_sku_id") in {(r.source_file, r.reject_reason) for r in one.rejects.collect()}


def test_an_append_reads_only_facts_of_its_own_dates(spark, workdir, capsys):
    root = os.path.join(workdir, "wh")
    load_exports(spark, _folder(workdir, "in", {"a.csv": F1}), root, "rebuild")
    assert last_cost_id(spark, root) == open_warehouse(spark, root).cost.agg(F.max("cost_id")).first()[0]
    facts_of_usage(spark, root, date(2024, 1, 1), date(2024, 1, 31)).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(usage_start_date,2024-01-01)" in plan and "LessThanOrEqual(usage_start_date,2024-01-31)" in plan
    assert facts_of_usage(spark, root, date(2024, 1, 1), date(2024, 1, 31)).count() == 5
    assert facts_of_usage(spark, root, date(2024, 2, 1), date(2024, 2, 29)).count() == 0


def test_only_line_feeds_end_a_line(spark, workdir):
    folder = _folder(workdir, "in", {"a.csv": "one\rmore\r\ntwo\r\r\n\nlast"})
    lines = sorted((r.line_no, r.value) for r in scan_exports(spark, folder).collect())
    assert lines == [(1, "one\rmore"), (2, "two\r"), (3, ""), (4, "last")]
    value = spark.createDataFrame([("abc\r\r",), ("abc\r",), ("a\rb",), ("abc\r\n",)], "value string").select(strip_cr(F.col("value")))
    assert [r[0] for r in value.collect()] == ["abc\r", "abc", "a\rb", "abc\r\n"]
