"""Jobs that keep tables across runs: more input, repeated runs, failures in mid-write and empty feeds."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frostline.operators import models
from frostline.plans import jobs, queries
from frostline.sources.tables import replace_days
from frostline.streaming import ledger_table
from tests.compare import rows_of


def land(data: str, folder: str, share: float) -> None:
    """The first part of each feed by row order, as another file of its landing folder."""
    for name in ("sensor_feed", "order_feed", "factory_feed", "routes"):
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        table = pq.read_table(f"{data}/{name}.parquet")
        if name == "routes":
            pq.write_table(table, f"{folder}/{name}.parquet/all.parquet")
            continue
        landed = sum(pq.read_metadata(f"{folder}/{name}.parquet/{f}").num_rows for f in os.listdir(f"{folder}/{name}.parquet"))
        upto = round(table.num_rows * share)
        pq.write_table(table.slice(landed, upto - landed), f"{folder}/{name}.parquet/{upto}.parquet")


def test_ledger_and_predictions_take_in_new_files_and_survive_a_failure_in_mid_write(spark, data_root, scratch, monkeypatch):
    data, feeds, out = f"{data_root}/sf0.001", f"{scratch}/feeds", f"{scratch}/out"
    land(data, feeds, 0.5)
    first = jobs.stock_ledger_job(spark, feeds, out)
    assert rows_of(first, queries.LEDGER_COLUMNS) == rows_of(queries.stock_ledger(spark, feeds), queries.LEDGER_COLUMNS)
    land(data, feeds, 1)

    def fail(rows, path):
        replace_days(rows.filter("dayofmonth(event_date) % 2 = 0"), path)
        raise OSError("the write fails half-way in this test")

    with monkeypatch.context() as broken:
        broken.setattr(ledger_table, "replace_days", fail)
        with pytest.raises(Exception):
            jobs.stock_ledger_job(spark, feeds, out)
    got = jobs.inventory_prediction_job(spark, feeds, out)
    want = queries.inventory_prediction_rows(spark, data)
    assert got.columns == want.columns
    exact = ["warehouse_id", "kind", "slot", "msg_partition", "msg_offset", "ts", "quantity"]
    assert rows_of(got, exact) == rows_of(want, exact)
    key = ["kind", "slot", "msg_partition", "msg_offset"]
    both = got.join(want.select(*key, F.col("anomaly_score").alias("a"), F.col("predicted_demand").alias("p")), key)
    assert both.filter("abs(anomaly_score - a) > 1e-9 or (predicted_demand is null) <> (p is null)").count() == 0


def test_dashboard_panels_equal_their_queries(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    panels = jobs.dashboard_refresh_job(spark, data, scratch).collect()
    value = {(r.panel, r.id): r.value for r in panels}
    for panel, query in (("total_orders", queries.total_orders), ("delayed_orders", queries.delayed_orders_slack),
                         ("ongoing_orders", queries.ongoing_orders), ("inventory_anomalies", queries.anomaly_count)):
        assert value[panel, None] == query(spark, data).first()[0]
    levels = {str(r.warehouse_id): r.quantity for r in queries.inventory_levels(spark, data).collect()}
    assert levels == {i: v for (panel, i), v in value.items() if panel == "inventory_levels"}
    status = sorted((r.ts, r.vehicle_id, r.violation_status) for r in queries.vehicle_status_feed(spark, data).collect())
    assert status == sorted((r.ts, r.id, r.violation_status) for r in panels if r.panel == "vehicle_status")


def test_caller_model_scores_rows_with_features_only(spark):
    rows = spark.createDataFrame([(1, [0.0, 0.0, 1.0, 1.0]), (2, None)], "id int, scaled array<double>")
    got = models.score_deliveries_with(rows, models.mean_of_features).orderBy("id").collect()
    assert [r.delivery_anomaly for r in got] == [0.5, None]


def test_top_anomalies_are_the_highest_scores_in_order(spark, data_root):
    data = f"{data_root}/sf0.001"
    scores = queries.delivery_anomaly_scores(spark, data).filter("delivery_anomaly is not null").collect()
    best = sorted(scores, key=lambda r: (-round(r.delivery_anomaly, 9), r.msg_partition, r.msg_offset))[:10]
    top = queries.top_delivery_anomalies(spark, data, k=10).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [round(r.delivery_anomaly, 9) for r in top] == [round(r.delivery_anomaly, 9) for r in best]


EMPTY_RESULTS = {
    "sensor_violation_job": queries.JOB_COLUMNS, "order_confirmation_job": queries.CONFIRMED_COLUMNS,
    "stock_ledger_job": queries.LEDGER_COLUMNS, "dashboard_tables_job": ["table_name", "event_date", "rows"],
    "feed_landing_job": ["feed", "event_date", "status", "rows"],
}


@pytest.mark.parametrize("name", EMPTY_RESULTS)
def test_empty_feeds_give_empty_tables(spark, data_root, scratch, name):
    land(f"{data_root}/sf0.001", scratch, 0)
    result = getattr(jobs, name)(spark, scratch)
    assert result.columns == EMPTY_RESULTS[name] and result.count() == 0


def test_panels_over_empty_feeds_count_nothing(spark, data_root, scratch):
    land(f"{data_root}/sf0.001", scratch, 0)
    panels = jobs.dashboard_refresh_job(spark, scratch).collect()
    assert {r.panel: r.value for r in panels} == dict.fromkeys(
        ("total_orders", "delayed_orders", "ongoing_orders", "inventory_anomalies"), 0)
