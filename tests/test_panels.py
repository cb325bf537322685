"""Live order panels against the batch queries at many moments, over batches and a restart."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from frostline.operators import orders, panels, sensors, stock
from frostline.plans import inputs
from frostline.streaming import runs
from tests.test_streaming import split_feed, stage


def test_live_panels_equal_their_queries_at_each_moment(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    files = split_feed(f"{data}/order_feed.parquet", f"{scratch}/all", 4)
    for landed in (2, 4):
        stage(files, f"{scratch}/live", landed)
        history = runs.live_order_panels(spark, data, f"{scratch}/out", source=f"{scratch}/live", max_files=1).collect()
    estimated = inputs.estimated_orders(spark, data).cache()
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    shown = [(r.panel, r.id, seconds(r.shown_from), seconds(r.shown_until), r.value) for r in history]
    first, last = min(r[2] for r in shown), max(r[3] for r in shown)
    changes = spark.read.parquet(f"{scratch}/out/order_panel_changes").drop("batch_id")
    for at in (first, last, *random.Random(4).choices(range(first, last), k=6)):
        now = dt.datetime.fromtimestamp(at, dt.timezone.utc)
        known = estimated.filter(F.col("msg_time") <= F.lit(now))
        want = {("total_orders", None): orders.total_orders(known).first()[0],
                ("delayed_orders", None): orders.delayed_orders(known).first()[0],
                ("ongoing_orders", None): orders.ongoing_orders(known, now).first()[0]}
        want |= {("units_by_vaccine", None if r.vaccine_id is None else str(r.vaccine_id)): r.units
                 for r in orders.units_by_vaccine(known).collect()}
        assert {(panel, id): value for panel, id, start, end, value in shown if start <= at <= end} == want
        assert {(r.panel, r.id): r.value for r in panels.panels_at(changes, at).collect()} == want
    counts = sorted(r for r in shown if r[0] == "ongoing_orders")
    assert [a[3] + 1 for a in counts[:-1]] == [b[2] for b in counts[1:]] and (counts[0][2], counts[-1][3]) == (first, last)


def test_orders_leave_the_panel_without_a_new_message(spark):
    at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    order = spark.createDataFrame([(at, at + dt.timedelta(hours=2), 0, 5, 1)],
                                  "msg_time timestamp, estimated_ts timestamp, slack_s long, quantity int, vaccine_id int")
    changes, start = panels.order_panel_changes(order), int(at.timestamp())
    ongoing = lambda second: panels.panels_at(changes, second).filter("panel = 'ongoing_orders'").first()["value"]
    assert [ongoing(start - 1), ongoing(start), ongoing(start + 7199), ongoing(start + 7200)] == [0, 1, 1, 0]
    runs_until = panels.panel_history(changes, start + 10_000).filter("panel = 'ongoing_orders'").orderBy("shown_from").collect()
    assert [r.value for r in runs_until] == [1, 0]
    assert panels.panel_history(changes.limit(0)).collect() == []


def shown_at(history, second):
    return {(r.panel, r.id): r.value for r in history
            if r.shown_from.replace(tzinfo=dt.timezone.utc).timestamp() <= second <= r.shown_until.replace(tzinfo=dt.timezone.utc).timestamp()}


def stock_panels_of_batch_queries(rows, second):
    now = dt.datetime.fromtimestamp(second, dt.timezone.utc)
    known = rows.filter(F.col("msg_time") <= F.lit(now))
    levels = stock.inventory_levels(known, now).collect()
    recent = sensors.trailing(known, dt.timedelta(seconds=5), now)
    demand = recent.groupBy("vaccine_id").agg(F.max("predicted_demand").alias("peak")).collect()
    return ({("inventory_levels", str(r.warehouse_id)): r.quantity for r in levels}
            | {("peak_predicted_demand", str(r.vaccine_id)): r.peak for r in demand})


def test_stock_panels_with_late_rows_equal_their_queries(spark):
    draw, start = random.Random(8), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(150):  # made-up changes: some arrive late, some carry a time ahead of their arrival
        at = start + dt.timedelta(milliseconds=draw.randrange(120_000))
        late = dt.timedelta(milliseconds=draw.choice([0, 1, 900, 4_000, 19_000, 30_000, -2_500]))
        rows.append((draw.randrange(3), draw.randrange(2), at, at + late, draw.randrange(-5, 90), draw.choice([None, 1.5, 7.0, 9.25])))
    frame = spark.createDataFrame(rows, "warehouse_id int, vaccine_id int, ts timestamp, msg_time timestamp, quantity long, predicted_demand double").cache()
    first, second = frame.randomSplit([0.5, 0.5], 1)
    peaks = panels.stock_panel_peaks(first).unionByName(panels.stock_panel_peaks(second)).unionByName(panels.stock_panel_peaks(first)).cache()
    begin = int(start.timestamp())
    history = panels.peak_history(peaks, begin + 200).collect()
    for at in (begin - 5, begin, begin + 170, *draw.sample(range(begin, begin + 150), 8)):
        want = stock_panels_of_batch_queries(frame, at)
        assert {(r.panel, r.id): r.value for r in panels.peaks_at(peaks, at).collect()} == want == shown_at(history, at)
    assert panels.peak_history(peaks.limit(0)).collect() == []


def test_live_stock_panels_over_a_restart(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    files = split_feed(f"{data}/order_feed.parquet", f"{scratch}/all", 4)
    for landed in (2, 4):
        stage(files, f"{scratch}/live", landed)
        history = runs.live_stock_panels(spark, data, f"{scratch}/out", order_source=f"{scratch}/live", until=2_000_000_000).collect()
    rows = runs.stream_inventory_predictions(spark, data, f"{scratch}/plain").cache()
    moments = [int(r.msg_time.replace(tzinfo=dt.timezone.utc).timestamp()) + 1 for r in rows.select("msg_time").collect()]
    shown = 0
    for at in (max(moments), *random.Random(6).sample(moments, 6)):
        want = stock_panels_of_batch_queries(rows, at)
        assert shown_at(history, at) == want
        shown += len(want)
    assert shown
