"""Sensor queries without reference SQL: sketches within their error bounds."""

from __future__ import annotations

import math

import pandas as pd

from frostline.plans import queries


def test_percentiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.vehicle_id: r for r in queries.approx_temperature_percentiles(spark, d).collect()}
    readings = queries.decode_sensor_messages(spark, d).select("vehicle_id", "temperature").toPandas()
    readings = readings[readings.vehicle_id.notna() & readings.temperature.notna()]
    readings = readings[~readings.temperature.apply(math.isnan)]
    assert set(got) == set(readings.vehicle_id)
    for vid, temps in readings.groupby("vehicle_id")["temperature"]:
        values = sorted(temps)
        n = len(values)
        row = got[vid]
        assert row.n == n
        for k, p in ((50, row.p50), (95, row.p95), (99, row.p99)):
            target = math.ceil(k / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_active_vehicles_within_relative_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.hour_start: r for r in queries.approx_active_vehicles_per_hour(spark, d).collect()}
    readings = queries.decode_sensor_messages(spark, d).select("vehicle_id", "ts").toPandas().dropna()
    readings["hour"] = readings.ts.dt.floor("h")
    exact = readings.groupby("hour").agg(readings=("vehicle_id", "size"), vehicles=("vehicle_id", "nunique"))
    assert len(exact) == len(got)
    for hour, row in exact.iterrows():
        est = got[pd.Timestamp(hour).to_pydatetime()]
        assert est.readings == row.readings
        assert est.vehicles >= 1 and abs(est.vehicles - row.vehicles) <= 0.05 * row.vehicles + 1e-9
