"""A thirteen-fact billing star with known report answers (values invented for tests)."""

import datetime as dt
from decimal import Decimal

from billtide.schema import COST_SCHEMA, PROJECT_SCHEMA, SERVICE_SCHEMA, SKU_SCHEMA, Warehouse

FACTS = [
    (1, "p1", "s1", "k1", None, "2023-11-30", "100", "100.00"),
    (2, "p1", "s2", "k2", None, "2023-11-30", "50", "20.00"),
    (3, "p2", "s1", "k1", None, "2023-11-30", "8", "8.00"),
    (4, "p1", "s1", "k1", None, "2023-12-31", "200", "200.00"),
    (5, "p1", "s2", "k2", None, "2023-12-31", "10", "4.00"),
    (6, "p2", "s1", "k1", None, "2023-12-31", "0", "0.00"),
    (7, "p1", "s1", "k1", None, "2024-01-31", "229", "229.00"),
    (8, "p1", "s1", "k1", "PROMOTION", "2024-01-31", None, "-29.00"),
    (9, "p1", "s2", "k2", None, "2024-01-31", "60", "24.00"),
    (10, "p1", "s2", "k2", None, "2024-01-31", "15", "6.00"),
    (11, "p2", "s1", "k1", None, "2024-01-31", "2", "2.00"),
    (12, "p3", "s2", "k3", None, "2024-01-31", None, "12.00"),
    (13, "p3", "s2", "k3", "DISCOUNT", "2024-01-31", None, "-1.50"),
]


def build(spark) -> Warehouse:
    rows = []
    for cid, p, s, k, credit, inv, usage, cost in FACTS:
        d = dt.date.fromisoformat(inv)
        rows.append((cid, credit, "Usage", d.replace(day=1), d, Decimal(usage) if usage else None, "unit",
                     p, s, k, Decimal(cost), Decimal(cost), d))
    return Warehouse(
        project=spark.createDataFrame([("p1", "Alpha", "org/a"), ("p2", "Beta", "org/b"), ("p3", "Alpha", "org/c")],
                                      PROJECT_SCHEMA),
        service=spark.createDataFrame([("s1", "Compute"), ("s2", "Storage")], SERVICE_SCHEMA),
        sku=spark.createDataFrame([("k1", "Core"), ("k2", "Disk"), ("k3", None)], SKU_SCHEMA),
        cost=spark.createDataFrame(rows, COST_SCHEMA),
    )
