"""Chargeback, export coverage and audits on small exports (all values made up for the tests)."""

from datetime import date
from decimal import Decimal as D

from billtide.plans import allocation
from billtide.plans.audit import invoice_total_check
from tests.export_fixture import F1


def _lines(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.rstrip("\n").split("\n"), 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def _export(*costs, total=None, stated=None, day="2024-01-31", account="A1"):
    head = [f"Invoice date,{day}", *([f"Total amount due,{stated}"] if stated else []), "Billing account name,and more"]
    body = [f"Acme,{account},{p and 'Name'},{p},org,S,s,K,k,,Usage,2024-01-01,2024-01-31,,,{c},{c}" for p, c in costs]
    foot = [f",,,,,,,,,,Total,,,,,{total},{total}"] if total else []
    return "\n".join(head + body + foot) + "\n"


def test_shared_charges_add_up_to_the_cent(spark):
    files = {"even": _export(("a", "1.00"), ("b", "1.00"), ("c", "1.00"), ("", "0.10"), ("", "x")),
             "minus": _export(("a", "-1.00"), ("b", "3.00"), ("c", "1.00"), ("", "-0.10")),
             "zero": _export(("a", "1.00"), ("b", "-1.00"), ("", "5.00")), "none": _export(("a", "2.00"))}
    got = {(r.source_file, r.project_id): (r.shared_cost, r.total_cost) for r in allocation.project_chargeback(_lines(spark, files)).collect()}
    assert [got["even", p][0] for p in "abc"] == [D("0.04"), D("0.03"), D("0.03")]
    # Exact parts are 3.33, -10 and -3.33 cents: rounded down to 3, -10 and -4, and a cent goes to the last.
    assert [got["minus", p][0] for p in "abc"] == [D("0.03"), D("-0.10"), D("-0.03")]
    assert got["zero", "a"] == (None, None) and got["none", "a"] == (D("0.00"), D("2.00"))


def test_coverage_shows_gaps_and_repeated_downloads(spark):
    jan, mar = _export(("a", "1")), _export(("a", "2"), day="2024-03-31")
    files = {"jan": jan, "jan (1)": jan.replace("\n", "\r\n"), "mar": mar, "mar corrected": mar.replace(",2,2", ",3,3"),
             "undated": _export(("a", "1"), day="soon"), "other": _export(("a", "1"), account="A2")}
    got = {(r.billing_account_id, r.month): (r.files, r.distinct_files) for r in allocation.export_coverage(_lines(spark, files)).collect()}
    assert got == {("A1", date(2024, 1, 1)): (2, 1), ("A1", date(2024, 2, 1)): (0, 0), ("A1", date(2024, 3, 1)): (2, 2),
                   ("A2", date(2024, 1, 1)): (1, 1)}


def test_invoice_totals_count_every_line_but_the_footer(spark):
    bare = ",,,,,,,,,,,,,,,5,5.00"
    files = {"right": _export(("a", "10.00"), stated="10.00", total="10.00"),
             "bare line": _export(("a", "10.00"), stated="15.00").rstrip("\n") + f"\n{bare}\n,,,,,,,,,,Total,,,,,15,15.00\n",
             "early footer": _export(("a", "10.00"), stated="12.00", total="2.00").rstrip("\n") + "\n,,,,,,,,,,Total,,,,,12,12.00\n",
             "wrong": _export(("a", "10.00"), stated="11.00", total="10.00"), "no footer": _export(("a", "10.00"), stated="10.00")}
    got = {r.source_file: (r.stated_total, r.footer_total, r.line_total, r.matches) for r in invoice_total_check(_lines(spark, files)).collect()}
    assert got == {"right": (D(10), D(10), D(10), True), "bare line": (D(15), D(15), D(15), True),
                   "early footer": (D(12), D(12), D(12), True), "wrong": (D(11), D(10), D(10), False),
                   "no footer": (D(10), None, D(10), False)}


def test_lines_are_parsed_once(spark):
    from billtide.operators import ingest
    cleaned = ingest.clean_rows(ingest.parse_export_rows(_lines(spark, {"one": F1}), keep_line=True))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
