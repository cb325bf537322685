"""Balances kept in a stream's state, and forecasts long after the models were fitted."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from frostline.operators import models, stock
from frostline.operators.ledger import ledger
from frostline.plans import inputs, queries
from frostline.streaming import balances, runs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_movements(n=400, days=14, seed=3):
    """Movements of one warehouse that arrive as they happen, with a few days on which nothing does."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        at = int((START.timestamp() + pick.random() * days * 86_400) * 1e6)
        if (at // balances.DAY) % 5:
            kind = pick.randrange(2)
            rows.append((1, kind, 1, 0, i, at, at, "", -pick.randint(1, 3) if kind else pick.randint(1, 4)))
    return rows


def test_history_equals_the_windows_of_the_batch_query(spark):
    rows = sorted(made_up_movements(), key=lambda r: r[5])
    account, found = balances.NEW_ACCOUNT, []
    for at in range(0, len(rows), 37):
        applied, account = balances.apply_movements(1, rows[at:at + 37], account)
        found += applied.to_dict("records")
    frame = spark.createDataFrame([(1, *r) for r in rows], "warehouse_id int, " + ", ".join(f"`{k}` {v}" for k, v in balances.MOVEMENT.items()))
    batch = ledger(frame.withColumn("ts", F.timestamp_micros("happened")))
    want = {r.msg_offset: (r.quantity, r.skipped) for r in batch.collect()}
    assert {r["msg_offset"]: (r["quantity"], r["skipped"]) for r in found} == want
    windows = {(r.day - dt.date(1970, 1, 1)).days + 1: r.window for r in
               models.demand_windows(stock.daily_stock_position(batch)).collect()}
    checked = 0
    for row in found:
        window = windows.get(row["happened"] // balances.DAY)
        assert (window is None) == (row["history"] is None)
        if window:
            assert [x for i, x in enumerate(window) if i % 4 < 2] == row["history"]
            checked += 1
    assert checked > 50


def test_forecasts_go_on_days_after_the_models_were_fitted(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    known = inputs.ledger_rows(spark, data)
    last_fitted = dt.datetime(2026, 3, 11)
    got = runs.stream_inventory_predictions(spark, data, scratch, history=known.filter(F.col("ts") < F.lit(last_fitted)), period=86_400)
    late = got.filter(F.col("ts") >= F.lit(last_fitted + dt.timedelta(days=3)))
    assert late.count() > 0 == late.filter("predicted_demand is null").count()
    assert got.count() == queries.stock_movements(spark, data).count()


def test_no_cut_into_slots_changes_a_balance(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    key = ["warehouse_id", "kind", "msg_partition", "msg_offset", "slot", "quantity", "skipped"]
    first, *others = [sorted(map(tuple, runs.stream_stock_ledger(spark, data, f"{scratch}/{period}", period=period).select(*key).collect()))
                      for period in (7_200, 86_400, 10_000_000)]
    assert first and all(first == other for other in others)


class MapInMemory(dict):
    """A map state that keeps its values in a dictionary."""
    containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__


def test_movements_of_a_slot_enter_the_state_together():
    rows, timers = made_up_movements(), []
    keeper = balances.Balances(86_400)
    keeper.handle, keeper.waiting, keeper.parts = SimpleNamespace(registerTimer=timers.append), MapInMemory(), MapInMemory()
    frames = (pd.DataFrame(rows[at:at + 20], columns=list(balances.MOVEMENT)) for at in range(0, len(rows), 20))
    assert list(keeper.handleInputRows((1,), frames, None)) == []
    slots = {r[5] // balances.DAY for r in rows}
    assert set(keeper.waiting) == {(slot, 0) for slot in slots} and len(timers) == len(slots)
    assert sorted(r for (held,) in keeper.waiting.values() for r in held) == sorted(rows)
