from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from billtide.functions import percent_change, percent_change_sql

# current, previous, expected whole percent
VECTORS = [
    ("150.00", "100.00", 50),
    ("5.00", None, 0),
    ("5.00", "0.00", 500),
    ("201.00", "200.00", 1),
    ("200.99", "200.00", 0),
    ("199.00", "200.00", -1),
    ("229.00", "200.00", 15),
    ("-20.00", "-10.00", 100),
    ("10.00", "-10.00", -200),
    ("2010000.01", "2000000.01", 0),
    ("0.00", "0.00", 0),
    ("12.00", "8.00", 50),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(Decimal(c), Decimal(p) if p else None, e) for c, p, e in VECTORS]
    return spark.createDataFrame(rows, "cur decimal(25,2), prev decimal(25,2), expected bigint")


def test_spark_matches_vectors(vectors):
    got = vectors.select(percent_change(F.col("cur"), F.col("prev")).alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]


def test_duckdb_formula_matches_vectors():
    con = duckdb.connect()
    for cur, prev, expected in VECTORS:
        p = f"cast({prev} as decimal(25,2))" if prev else "cast(null as decimal(25,2))"
        c = f"cast({cur} as decimal(25,2))"
        got = con.execute(f"select {percent_change_sql(c, p)}").fetchall()[0][0]
        assert got == expected, (cur, prev)
