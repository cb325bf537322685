"""Scaling, anomaly models and the demand forecast against NumPy and hand-made cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from frostline.operators import models
from frostline.plans import queries


def test_minmax_examples(spark):
    df = spark.createDataFrame([([10.0, 5.0],), ([20.0, 5.0],), ([30.0, 5.0],), (None,)], "features array<double>")
    stats = models.fit_minmax(df, names=["a", "b"])
    assert stats.rows == 3 and stats.mins == (10.0, 5.0) and stats.maxs == (30.0, 5.0)
    new = spark.createDataFrame([([10.0, 5.0],), ([20.0, 5.0],), ([30.0, 5.0],), ([40.0, 7.0],), (None,)],
                                "features array<double>")
    scaled = [r.scaled for r in models.minmax_scale(new, stats).collect()]
    assert scaled[:4] == [[0.0, 0.0], [0.5, 0.0], [1.0, 0.0], [1.5, 0.0]] and scaled[4] is None
    back = models.minmax_unscale(models.minmax_scale(new, stats), stats).collect()
    for r in back[:4]:
        assert math.isclose(r.unscaled[0], r.features[0])


def test_reconstruction_matches_numpy_pca(spark, data_root):
    scaled = queries._scaled(spark, f"{data_root}/sf0.01").filter(F.col("scaled").isNotNull())
    model = models.fit_reconstruction(scaled)
    x = np.array([r.scaled for r in scaled.select("scaled").collect()])
    mean = x.mean(axis=0)
    _, vecs = np.linalg.eigh(np.cov((x - mean).T, bias=True))
    v = vecs[:, -1]
    v = v if v[np.flatnonzero(np.abs(v) > 1e-12)[0]] > 0 else -v
    assert np.allclose(model.mean, mean)
    assert np.allclose(model.component, v, atol=1e-6)
    # Scores equal the NumPy reconstruction error.
    both = models.score_deliveries(scaled, model).select("scaled", "delivery_anomaly").collect()
    xs = np.array([r.scaled for r in both])
    scores = np.array([r.delivery_anomaly for r in both])
    recon = mean + ((xs - mean) @ v)[:, None] * v
    assert np.allclose(scores, np.abs(recon - xs).mean(axis=1))


def test_planted_outlier_scores_highest(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(0.5, 0.05, size=(200, 1)) * np.ones((1, 4)) + rng.normal(0, 0.01, size=(200, 4))
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(base)] + [(999, [0.9, 0.1, 0.9, 0.1])]
    df = spark.createDataFrame(rows, "id int, scaled array<double>")
    scored = models.score_deliveries(df, models.fit_reconstruction(df))
    assert scored.orderBy(F.col("delivery_anomaly").desc()).first().id == 999


def test_constant_features_have_no_component(spark):
    df = spark.createDataFrame([([0.5, 0.5, 0.5, 0.5],)] * 5, "scaled array<double>")
    model = models.fit_reconstruction(df)
    assert model.component is None
    assert all(r.delivery_anomaly == 0.0 for r in models.score_deliveries(df, model).collect())


def test_balance_model_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0,), (100,), (50,), (50,)], "quantity long")
    model = models.fit_balance_model(df)
    assert model.mean_scaled == 0.5
    scored = models.score_inventory(df, model)
    assert sorted(r.anomaly_score for r in scored.collect()) == [0.0, 0.0, 0.5, 0.5]
    assert models.anomaly_count(scored).first().anomalies == 2


def _daily(spark, rows):
    return spark.createDataFrame(rows, "warehouse_id int, day date, received long, requested long, "
                                       "shipped long, closing long")


def test_demand_windows_need_seven_days(spark):
    d0 = dt.date(2026, 3, 2)
    six = _daily(spark, [(1, d0 + dt.timedelta(days=i), 0, 10 + i, 10, 100) for i in range(6)])
    assert models.demand_windows(six).count() == 0
    nine = _daily(spark, [(1, d0 + dt.timedelta(days=i), 0, 10 + i, 10, 100 + i) for i in range(9)])
    rows = models.demand_windows(nine).orderBy("day").collect()
    assert [r.day for r in rows] == [d0 + dt.timedelta(days=i) for i in (6, 7, 8)]
    first = rows[0]
    assert len(first.window) == 28
    assert first.window[:4] == [10.0, 100.0, 100.0 / 15.0, 0.0]
    assert first.window[24:] == [16.0, 106.0, 106.0 / 15.0, 0.0]
    assert first.target == 17.0 and rows[-1].target is None


def test_daily_position_carries_empty_days(spark, data_root):
    daily = queries.daily_stock_position(spark, f"{data_root}/sf0.01").orderBy("warehouse_id", "day").collect()
    prev = {}
    for r in daily:
        if r.received == 0 and r.requested == 0 and r.warehouse_id in prev:
            assert r.closing == prev[r.warehouse_id]
        prev[r.warehouse_id] = r.closing


def test_forecast_is_finite_and_uses_only_the_past(spark, data_root):
    windows = queries.demand_windows(spark, f"{data_root}/sf0.01")
    full = {(r.warehouse_id, r.day): r.predicted_demand for r in models.forecast_demand(windows).collect()}
    assert full and all(math.isfinite(v) for v in full.values())
    # Dropping the last day must not change any earlier forecast.
    last = windows.agg(F.max("day")).first()[0]
    cut = {(r.warehouse_id, r.day): r.predicted_demand
           for r in models.forecast_demand(windows.filter(F.col("day") < last)).collect()}
    for k, v in cut.items():
        assert math.isclose(v, full[k], rel_tol=1e-9, abs_tol=1e-9)


def test_fitted_forecaster_matches_numpy_ridge(spark, data_root):
    windows = queries.demand_windows(spark, f"{data_root}/sf0.01")
    model = models.fit_forecaster(windows, alpha=1.0)
    rows = windows.filter(F.col("target").isNotNull()).collect()
    x = np.array([r.window for r in rows])
    y = np.array([r.target for r in rows])
    ref = models._ridge(x, y, 1.0)
    assert np.allclose(model.coef, ref.coef, atol=1e-6) and math.isclose(model.intercept, ref.intercept,
                                                                          rel_tol=1e-6, abs_tol=1e-6)


def test_score_with_applies_a_callers_model(spark):
    def make_predict_fn():
        weights = np.array([1.0, 2.0, 0.0, -1.0])

        def predict(batch):
            return batch @ weights
        return predict

    df = spark.createDataFrame([([1.0, 1.0, 1.0, 1.0],), ([0.0, 2.0, 5.0, 1.0],)], "features array<double>")
    got = sorted(r.prediction for r in models.score_with(df, make_predict_fn, "features", [4]).collect())
    assert got == [2.0, 3.0]


def test_hourly_positions_feed_hourly_windows(spark, data_root):
    from frostline.operators import stock
    from frostline.plans import inputs
    ledger_rows = inputs.ledger_rows(spark, f"{data_root}/sf0.001")
    hourly = stock.stock_position(ledger_rows, "1 hour")
    rows = hourly.orderBy("warehouse_id", "period_start").collect()
    final = {r.warehouse_id: r.balance for r in stock.final_stock_balances(ledger_rows).collect()}
    last = {}
    for r in rows:
        last[r.warehouse_id] = r.closing
    assert last == final
    windows = models.demand_windows(hourly, time_col="period_start")
    assert windows.count() > 0 and all(len(r.window) == 28 for r in windows.collect())
