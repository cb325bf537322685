"""Streaming jobs over feeds split into files: batch boundaries and restarts change nothing."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frostline.plans import inputs, queries
from frostline.streaming import runs
from tests.compare import rows_of


def split_feed(src: str, folder: str, parts: int, cuts=None) -> list[str]:
    """Write a feed table as ``parts`` files in landing (row) order, or by msg_time cuts."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    if cuts is None:
        n = table.num_rows
        bounds = [round(i * n / parts) for i in range(parts + 1)]
        slices = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    else:
        table = table.sort_by([("msg_time", "ascending")])
        t = table.column("msg_time")
        edges = [None, *cuts, None]
        slices = []
        for lo, hi in zip(edges[:-1], edges[1:]):
            mask = pc.and_(pc.greater_equal(t, lo) if lo is not None else pc.is_valid(t),
                           pc.less(t, hi) if hi is not None else pc.is_valid(t))
            slices.append(table.filter(mask))
    paths = []
    for i, part in enumerate(slices):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def stage(paths, folder, upto):
    """Make the first ``upto`` files visible to a stream folder (a later 'arrival')."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(target):
            shutil.copy2(p, target)


def test_sensor_flags_survive_restart(spark, data_root, scratch):
    data = f"{data_root}/odd"
    files = split_feed(f"{data}/sensor_feed.parquet", f"{scratch}/all", 4)
    live, out = f"{scratch}/live", f"{scratch}/out"
    stage(files, live, 2)
    runs.stream_sensor_flags(spark, data, out=out, source=live, max_files=1)
    stage(files, live, 4)
    got = runs.stream_sensor_flags(spark, data, out=out, source=live, max_files=1)
    want = queries.sensor_violation_rows(spark, data)
    cols = ["msg_partition", "msg_offset", "vehicle_id", "ts", "violation_flag"]
    assert got.count() == want.count()
    assert rows_of(got, cols) == rows_of(want, cols)
    topic = spark.read.parquet(f"{out}/flagged_sensor_topic")
    assert topic.count() == want.count()


def _arrival_fold(movements: pd.DataFrame) -> dict:
    out = {}
    order = ["msg_time", "kind", "msg_partition", "msg_offset", "slot"]
    for _, g in movements.sort_values(order).groupby("warehouse_id"):
        b = 0
        for r in g.itertuples():
            skip = r.kind == 1 and b == 0
            if not skip:
                b += r.delta
            out[(r.kind, r.msg_partition, r.msg_offset, r.slot)] = (b, skip)
    return out


def test_stream_ledger_keeps_balances_across_restart(spark, data_root, scratch):
    data = f"{data_root}/sf0.01"
    # The feeds are cut at different times, so each batch brings movements older than those applied.
    fac = split_feed(f"{data}/factory_feed.parquet", f"{scratch}/fac_all", 3,
                     [pd.Timestamp("2026-03-06"), pd.Timestamp("2026-03-11")])
    ords = split_feed(f"{data}/order_feed.parquet", f"{scratch}/ord_all", 3,
                      [pd.Timestamp("2026-03-04"), pd.Timestamp("2026-03-13")])
    out = f"{scratch}/out"
    stage(fac, f"{scratch}/fac", 2)
    stage(ords, f"{scratch}/ord", 2)
    runs.stream_stock_ledger(spark, data, out=out, factory_source=f"{scratch}/fac",
                             order_source=f"{scratch}/ord", max_files=1)
    stage(fac, f"{scratch}/fac", 3)
    stage(ords, f"{scratch}/ord", 3)
    got = runs.stream_stock_ledger(spark, data, out=out, factory_source=f"{scratch}/fac",
                                   order_source=f"{scratch}/ord", max_files=1).collect()
    movements = inputs.movements(spark, data).select("warehouse_id", "kind", "slot", "delta", "msg_partition",
                                                     "msg_offset", "msg_time").toPandas()
    expected = _arrival_fold(movements)
    assert len(got) == len(expected)
    for r in got:
        assert (r.quantity, r.skipped) == expected[(r.kind, r.msg_partition, r.msg_offset, r.slot)]
    current = runs.current_stock_upsert(spark, data, out=out, factory_source=f"{scratch}/fac",
                                        order_source=f"{scratch}/ord", max_files=1).collect()
    last = {}
    for r in sorted(got, key=lambda r: (r.msg_time, r.kind, r.msg_partition, r.msg_offset, r.slot)):
        last[r.warehouse_id] = r
    counts = movements.groupby("warehouse_id").size().to_dict()
    assert {r.warehouse_id: (r.balance, r.movements) for r in current} == \
        {w: (r.quantity, counts[w]) for w, r in last.items()}


def test_vehicle_status_upsert_ignores_arrival_order(spark, data_root, scratch):
    data = f"{data_root}/odd"
    files = split_feed(f"{data}/sensor_feed.parquet", f"{scratch}/all", 3)
    stage(files, f"{scratch}/live", 3)
    got = runs.vehicle_status_upsert(spark, data, out=f"{scratch}/out", source=f"{scratch}/live", max_files=1)
    want = queries.latest_vehicle_reading(spark, data)
    cols = ["vehicle_id", "ts", "speed", "latitude", "violation_flag"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_stream_dedupe_passes_first_arrival(spark, data_root, scratch):
    data = f"{data_root}/odd"
    files = split_feed(f"{data}/sensor_feed.parquet", f"{scratch}/all", 3)
    stage(files, f"{scratch}/live", 3)
    got = runs.stream_sensor_dedupe(spark, data, out=f"{scratch}/out", source=f"{scratch}/live", max_files=1)
    feed = pq.read_table(f"{data}/sensor_feed.parquet").to_pandas().drop_duplicates(["msg_partition", "msg_offset"])
    feed = feed[feed.value.notna()].sort_values(["msg_time", "msg_partition", "msg_offset"])
    feed["k"] = feed.msg_key.map(lambda b: None if b is None else bytes(b))
    first = feed.drop_duplicates(["k", "value"], keep="first")
    assert sorted(zip(first.msg_partition, first.msg_offset)) == \
        sorted((r.msg_partition, r.msg_offset) for r in got.select("msg_partition", "msg_offset").collect())


def test_windowed_counts_hold_every_on_time_reading_across_a_restart(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    files = split_feed(f"{data}/sensor_feed.parquet", f"{scratch}/all", 4)
    for landed in (2, 4):
        stage(files, f"{scratch}/live", landed)
        got = runs.stream_violation_counts_watermarked(spark, data, out=f"{scratch}/out", source=f"{scratch}/live",
                                                       max_files=1).collect()
    counted = {(r.vehicle_id, r.window_start): r.readings for r in got}
    assert len(counted) == len(got)
    every = {(r.vehicle_id, r.window_start): r.readings for r in queries.violation_counts_per_minute(spark, data).collect()}
    assert all(n <= every[key] for key, n in counted.items())
    # On time: no older than ten minutes before the latest reading landed so far.
    flagged = queries.sensor_violation_rows(spark, data).select("msg_partition", "msg_offset", "vehicle_id", "ts").toPandas()
    order = pq.read_table(f"{data}/sensor_feed.parquet").to_pandas()[["msg_partition", "msg_offset"]]
    landed = order.drop_duplicates().merge(flagged, on=["msg_partition", "msg_offset"], how="left")
    newest = landed.ts.cummax().shift(1)
    on_time = landed[landed.ts.notna() & landed.vehicle_id.notna() & (newest.isna() | (landed.ts >= newest - pd.Timedelta(minutes=10)))]
    for (vehicle, minute), n in on_time.groupby(["vehicle_id", on_time.ts.dt.floor("min")]).size().items():
        assert counted[vehicle, minute.to_pydatetime()] >= n


def test_feed_landing_is_idempotent(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    first = runs.feed_landing(spark, data, out=f"{scratch}/land")
    again = runs.feed_landing(spark, data, out=f"{scratch}/land")
    def total(df):
        return {r.feed: r.n for r in df.groupBy("feed").agg(F.sum("rows").alias("n")).collect()}

    assert total(first) == total(again)
    for feed in ("sensor", "order", "factory"):
        distinct = spark.read.parquet(f"{data}/{feed}_feed.parquet").select("msg_partition", "msg_offset") \
            .distinct().count()
        assert total(first)[feed] == distinct


def test_order_stream_matches_batch(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    got = runs.stream_order_confirmation(spark, data, out=f"{scratch}/out")
    want = queries.order_confirmation_rows(spark, data)
    cols = ["msg_partition", "msg_offset", "transit_hours", "estimated_delivery"]
    assert rows_of(got, cols) == rows_of(want, cols)
    moves = spark.read.parquet(f"{scratch}/out/order_movements")
    mcols = ["msg_partition", "msg_offset", "warehouse_id", "kind", "slot", "delta", "ts"]
    assert rows_of(moves, mcols) == rows_of(queries.order_movements(spark, data), mcols)
    messages = spark.read.parquet(f"{scratch}/out/confirmed_orders_topic")
    assert messages.count() == want.count()
    a = {(r.msg_partition, r.msg_offset): r.delivery_anomaly for r in got.collect()}
    b = {(r.msg_partition, r.msg_offset): r.delivery_anomaly for r in want.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def test_stream_running_receipts_match_batch(spark, data_root, scratch):
    data = f"{data_root}/sf0.01"
    got = runs.stream_running_receipts(spark, data, out=f"{scratch}/out")
    want = queries.running_receipts(spark, data)
    # Within one batch the stream orders by arrival; totals per warehouse agree.
    def last(df):
        return {r.warehouse_id: r.q for r in df.groupBy("warehouse_id").agg(F.max("quantity").alias("q")).collect()}

    assert last(got) == last(want)
    assert got.count() == want.count()


def test_dashboard_tables_rerun_adds_nothing(spark, data_root, scratch):
    from frostline.plans import jobs
    data = f"{data_root}/sf0.001"
    first = {(r.table_name, r.event_date): r.rows for r in jobs.dashboard_tables_job(spark, data, out=scratch).collect()}
    again = {(r.table_name, r.event_date): r.rows for r in jobs.dashboard_tables_job(spark, data, out=scratch).collect()}
    assert first == again
    assert sum(v for (t, _), v in first.items() if t == "inventory_updates") == \
        queries.stock_ledger(spark, data).count()


def test_stream_ledger_with_no_movements_is_empty(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    for feed in ("factory", "order"):
        table = pq.read_table(f"{data}/{feed}_feed.parquet").slice(0, 0)
        os.makedirs(f"{scratch}/{feed}", exist_ok=True)
        pq.write_table(table, f"{scratch}/{feed}/part-000.parquet")
    got = runs.stream_stock_ledger(spark, data, out=f"{scratch}/out", factory_source=f"{scratch}/factory",
                                   order_source=f"{scratch}/order")
    assert got.count() == 0
    assert "quantity" in got.columns


def test_upsert_tables_start_empty(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    os.makedirs(f"{scratch}/sensor", exist_ok=True)
    pq.write_table(pq.read_table(f"{data}/sensor_feed.parquet").slice(0, 0), f"{scratch}/sensor/part-000.parquet")
    got = runs.vehicle_status_upsert(spark, data, out=f"{scratch}/out", source=f"{scratch}/sensor")
    assert got.count() == 0 and got.columns[0] == "vehicle_id"
