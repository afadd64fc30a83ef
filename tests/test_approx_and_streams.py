import math
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from billtide import jobs
from billtide.functions import percent_change
from billtide.sources import read_star
from billtide.streaming import costs as streams


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_sku_estimates_within_bound(spark, folder):
    cost = read_star(spark, folder).cost
    exact = {r[0]: r[1] for r in cost.where(F.col("project_id").isNotNull()).groupBy("project_id")
             .agg(F.countDistinct("sku_id")).collect()}
    for r in jobs.approx_distinct_skus_by_project(spark, folder).collect():
        assert abs(r.distinct_skus - exact[r.project_id]) <= max(1, 0.05 * exact[r.project_id])


def test_active_project_estimates_within_bound(spark, folder):
    cost = read_star(spark, folder).cost.withColumn("month", F.trunc("invoice_date", "month"))
    exact = {r[0]: r[1] for r in cost.groupBy("month").agg(F.countDistinct("project_id")).collect()}
    for r in jobs.approx_monthly_active_projects(spark, folder).collect():
        assert abs(r.active_projects - exact[r.month]) <= max(1, 0.05 * exact[r.month])


def test_quantiles_within_rank_bound(spark, folder):
    w = read_star(spark, folder)
    charges = (w.cost.where(F.col("credit_type").isNull()).join(w.service, "service_id")
               .groupBy("service_name").agg(F.sort_array(F.collect_list("cost")).alias("v")))
    values = {r.service_name: r.v for r in charges.collect()}
    for r in jobs.approx_cost_quantiles_by_service(spark, folder).collect():
        v = values[r.service_name]
        n = len(v)
        assert r.facts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_anomalies_have_history(spark, folder):
    rows = jobs.cost_anomaly_detection(spark, folder).collect()
    assert all(r.history_invoices >= 3 for r in rows)


def test_monthly_stream_survives_restart(spark, folder, workdir):
    cost = read_star(spark, folder).cost.drop("source_file", "line_no")
    source = os.path.join(workdir, "src")
    os.makedirs(source)
    for i, (lo, hi) in enumerate([(None, 5000), (5000, 12000), (12000, None)]):
        part = cost
        if lo is not None:
            part = part.where(F.col("cost_id") > lo)
        if hi is not None:
            part = part.where(F.col("cost_id") <= hi)
        stage = os.path.join(workdir, f"stage{i}")
        part.coalesce(1).write.parquet(stage)
        if i < 2:
            for p in os.listdir(stage):
                if p.endswith(".parquet"):
                    shutil.move(os.path.join(stage, p), os.path.join(source, f"c{i}-{p}"))
    out = os.path.join(workdir, "out")
    ckpt = os.path.join(workdir, "ckpt")
    streams.run_to_folder(streams.monthly_cost_updates(streams.cost_stream(spark, source, 1)), out, ckpt)
    stage = os.path.join(workdir, "stage2")
    for p in os.listdir(stage):
        if p.endswith(".parquet"):
            shutil.move(os.path.join(stage, p), os.path.join(source, f"c2-{p}"))
    streams.run_to_folder(streams.monthly_cost_updates(streams.cost_stream(spark, source, 1)), out, ckpt)
    got = sorted(tuple(r) for r in streams.current_totals(spark, out, streams.MONTHLY_COST_SCHEMA, ["month"]).collect())
    want = sorted(tuple(r) for r in jobs.monthly_cost(spark, folder).collect())
    assert got == want


def test_line_item_rises_over_batches_replays_and_ranges(spark, folder, workdir, monkeypatch):
    """Batches of any size, full and partial states and a replayed batch give the rises of the whole table."""
    cost = read_star(spark, folder).cost.drop("source_file", "line_no")
    monkeypatch.setattr(streams, "FULL_STATE_EVERY", 2)
    out, state = f"{workdir}/rises", f"{workdir}/state"
    for batch_id, (low, high) in enumerate([(0, 40), (41, 41), (42, 9000), (9001, 10**9)]):
        for _ in range(2):
            streams.write_line_item_rises(cost.where(F.col("cost_id").between(low, high)), batch_id, out, state, bucket_ids=1000)
    found = [*map(tuple, streams.emitted_rows(spark, out, streams.RISES_OUT_SCHEMA).collect())]
    series = Window.partitionBy(*streams.ITEM_SERIES).orderBy("cost_id")
    want = (cost.dropna(subset=streams.ITEM_SERIES).withColumn("previous_cost", F.lag("cost").over(series))
            .where("previous_cost is not null")
            .withColumn("percent_change", percent_change(F.col("cost"), F.col("previous_cost"))).where("percent_change > 0")
            .select(*streams.RISES_OUT_SCHEMA.fieldNames()))
    assert found and sorted(found) == sorted(map(tuple, want.collect()))
