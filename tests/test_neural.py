"""Trained networks: gradients against differences, curves that no line fits, held-out rows and empty tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.operators import models, neural
from frostline.plans import learned


@pytest.mark.parametrize("network, width", [(neural.Autoencoder(), 4), (neural.Recurrent(3, 5), 12)])
def test_gradients_equal_small_differences(network, width):
    draw = np.random.default_rng(1)
    weights, x = draw.normal(0, 0.5, network.size), draw.normal(size=(5, width))
    outputs, slopes = network.gradients(weights, x)
    assert np.allclose(outputs, network.predict(weights, x))
    for i, nudge in enumerate(1e-6 * np.eye(network.size)):
        change = (network.predict(weights + nudge, x) - network.predict(weights - nudge, x)) / 2e-6
        assert np.allclose(slopes[:, :, i], change, atol=1e-6)


def test_autoencoder_follows_a_curve_and_finds_what_leaves_it(spark):
    at = np.random.default_rng(2).uniform(-1, 1, 600)
    curve = np.stack([at, at**2, -at, at**2], axis=1)
    rows = [(i, row.tolist()) for i, row in enumerate(curve)] + [(-1, None)]
    seen = spark.createDataFrame(rows[:400] + rows[-1:], "id int, scaled array<double>")
    unseen = spark.createDataFrame(rows[400:] + [(999, [0.0, 0.9, 0.0, 0.9])], "id int, scaled array<double>")
    network = neural.train(seen, neural.Autoencoder((4, 4, 1, 4, 4)), F.col("scaled"), F.col("scaled"))
    both = models.score_deliveries(models.score_deliveries_with(unseen, network, out="curved"), models.fit_reconstruction(seen), out="linear")
    found = {r.id: r for r in both.collect()}
    normal = [r for i, r in found.items() if 0 <= i < 999]
    assert np.mean([r.curved for r in normal]) < 0.25 * np.mean([r.linear for r in normal])
    assert found[999].curved > max(r.curved for r in normal) and found[-1].curved is None


def test_recurrent_network_learns_a_product_over_time(spark):
    x = np.random.default_rng(3).uniform(-1, 1, (800, 4))
    rows = [(row.tolist(), [float(row[0] * row[3] * 10 + 50)]) for row in x]
    frame = spark.createDataFrame(rows, "window array<double>, target array<double>")
    model = neural.train(frame.limit(600), neural.Recurrent(1, 5), F.col("window"), F.col("target"), alpha=0.01)
    missed = [abs(r.p - r.target[0]) for r in frame.withColumn("p", neural.predict_one(model, F.col("window"))).collect()]
    assert np.mean(missed) < 0.5 * np.mean([abs(y[0] - 50) for _, y in rows])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(None,)], "scaled array<double>")
    assert neural.train(empty, neural.Autoencoder(), F.col("scaled"), F.col("scaled")) is None
    assert empty.select(neural.predict_one(None, F.col("scaled")).alias("p")).first().p is None


def test_held_out_rows_are_the_last_days(spark, data_root):
    rows = learned.recurrent_demand_forecast(spark, f"{data_root}/sf0.01").collect()
    assert max(r.day for r in rows if not r.held_out) < min(r.day for r in rows if r.held_out)
    assert all(np.isfinite(r.predicted_demand) and np.isfinite(r.ridge_demand) for r in rows)
