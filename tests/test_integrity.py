"""The integrity check on a star with one fault of every kind."""

import datetime as dt
from decimal import Decimal

from billtide.plans.quality import warehouse_integrity_check
from billtide.schema import COST_SCHEMA, PROJECT_SCHEMA
from tests.star_fixture import build


def test_sound_star_has_no_violations(spark):
    assert warehouse_integrity_check(build(spark)).collect() == []


def test_every_kind_of_violation(spark):
    w = build(spark)
    day, one = dt.date(2024, 2, 1), Decimal(1)

    def fact(id, credit="PROMOTION", project="p1", service="s1", sku="k1", invoice=day):
        return id, credit, "Usage", day, day, one, "unit", project, service, sku, one, one, invoice

    w.cost = w.cost.union(spark.createDataFrame([
        fact(20), fact(21), fact(22),             # one natural key three times
        fact(23, credit=None), fact(24, credit=None),  # an incomplete key never repeats
        fact(25, None, "p9", "s9", "k9"),
        fact(26, None, None, None, None, None),
        fact(27, None, "p9"), fact(27, None, "p9"),
    ], COST_SCHEMA))
    w.project = w.project.union(spark.createDataFrame([("p1", "Again", "org/a"), ("p4", "Gamma", None)], PROJECT_SCHEMA))
    assert sorted(map(tuple, warehouse_integrity_check(w).collect())) == [
        ("cost", "duplicate_id", "27"),
        ("cost", "duplicate_natural_key", "21"),
        ("cost", "duplicate_natural_key", "22"),
        ("cost", "missing_value", "26"),
        ("cost", "unknown_project_id", "25"),
        ("cost", "unknown_project_id", "27"),
        ("cost", "unknown_service_id", "25"),
        ("cost", "unknown_sku_id", "25"),
        ("project", "duplicate_id", "p1"),
        ("project", "missing_value", "p4"),
    ]
