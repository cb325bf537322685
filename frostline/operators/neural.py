"""Small non-linear models trained by Spark: a delivery autoencoder and a recurrent demand forecaster.

Both are fitted by damped least squares. In each pass every task adds up, over its
own rows, the squared error, its gradient and the products of the row gradients;
Spark sums these by position, and the few thousand numbers that remain give the
next step. Rows never leave their tasks, so a pass costs one scan at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from frostline.session import materialize


def _layers(weights: np.ndarray, widths: tuple) -> list[tuple[np.ndarray, np.ndarray]]:
    found, at = [], 0
    for a, b in pairwise(widths):
        found.append((weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + a * b + b]))
        at += a * b + b
    return found


@dataclass(frozen=True)
class Autoencoder:
    """Squeezes a row through its narrowest layer and rebuilds it; all layers but the last are curved (tanh)."""
    widths: tuple = (4, 6, 2, 6, 4)

    @property
    def size(self) -> int:
        return sum((a + 1) * b for a, b in pairwise(self.widths))

    def _activations(self, weights: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
        layers, found = _layers(weights, self.widths), [x]
        for i, (w, b) in enumerate(layers, 1):
            z = found[-1] @ w + b
            found.append(z if i == len(layers) else np.tanh(z))
        return found

    def predict(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self._activations(weights, x)[-1]

    def gradients(self, weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Outputs (rows, outputs) and the gradient of each by each weight (rows, outputs, weights)."""
        seen, outputs = self._activations(weights, x), self.widths[-1]
        flow = np.broadcast_to(np.eye(outputs), (len(x), outputs, outputs))
        parts = []
        for (w, _), a in zip(reversed(_layers(weights, self.widths)), reversed(seen[:-1])):
            parts += [flow, (a[:, None, :, None] * flow[:, :, None, :]).reshape(len(x), outputs, -1)]
            flow = (flow @ w.T) * (1 - a * a)[:, None, :]
        return seen[-1], np.concatenate(parts[::-1], axis=2)


@dataclass(frozen=True)
class Recurrent:
    """Reads a window step by step into a hidden state, which gives one number at the end."""
    inputs: int = 4
    hidden: int = 4

    @property
    def size(self) -> int:
        return (self.inputs + self.hidden + 2) * self.hidden + 1

    def _states(self, weights: np.ndarray, x: np.ndarray) -> tuple:
        (into, bias), (out, shift) = _layers(weights, (self.inputs + self.hidden, self.hidden))[0], (
            weights[-self.hidden - 1:-1], weights[-1])
        steps, state = [], np.zeros((len(x), self.hidden))
        for step in x.reshape(len(x), -1, self.inputs).swapaxes(0, 1):
            steps.append(np.hstack([step, state]))
            state = np.tanh(steps[-1] @ into + bias)
        return steps, state, into, out, shift

    def predict(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        _, state, _, out, shift = self._states(weights, x)
        return (state @ out + shift)[:, None]

    def gradients(self, weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`Autoencoder.gradients`, followed back through all steps of the window."""
        steps, last, into, out, shift = self._states(weights, x)
        by_into, by_bias, state = np.zeros((len(x), *into.shape)), np.zeros_like(last), last
        flow = np.broadcast_to(out, last.shape)
        for step in reversed(steps):
            flow = flow * (1 - state * state)
            by_into += step[:, :, None] * flow[:, None, :]
            by_bias += flow
            state, flow = step[:, self.inputs:], flow @ into[self.inputs:].T
        parts = [by_into.reshape(len(x), -1), by_bias, last, np.ones((len(x), 1))]
        return (last @ out + shift)[:, None], np.hstack(parts)[:, None, :]


def _totals(rows: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum ``terms(x, y)``, a flat array per batch of rows, over the whole table; None without rows."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.iloc[at:at + 2048]
                found = terms(np.stack(part["x"].to_numpy()), np.stack(part["y"].to_numpy()))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"position": np.arange(len(total)), "value": total})

    sums = rows.select("x", "y").mapInPandas(partial, "position long, value double").groupBy("position").agg(F.sum("value"))
    found = sorted(tuple(r) for r in sums.collect())
    return np.array([value for _, value in found]) if found else None


def _scale(n: float, total: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean * mean, 0))
    return mean, np.where(spread > 1e-7 * np.maximum(1, np.abs(mean)), spread, 1.0)


@dataclass(frozen=True)
class Trained:
    """A fitted network with the scales of its inputs and outputs: a function from rows to predictions."""
    network: Autoencoder | Recurrent
    weights: np.ndarray
    x_scale: tuple
    y_scale: tuple

    def __call__(self, x: np.ndarray) -> np.ndarray:
        (xm, xs), (ym, ys) = self.x_scale, self.y_scale
        return self.network.predict(self.weights, (np.asarray(x, float) - xm) / xs) * ys + ym


def train(rows: DataFrame, network: Autoencoder | Recurrent, x: Column, y: Column, passes: int = 60,
          alpha: float = 1.0, seed: int = 7) -> Trained | None:
    """Fit ``network`` so that ``x`` predicts ``y``, both array columns; None if no row has both.

    Errors of all outputs count alike, in the units of ``y``. ``alpha`` holds weights
    near zero, as in ridge regression. Passes end early once they gain less than a
    ten-thousandth. Reruns agree up to the rounding of sums.
    """
    rows = materialize(rows.select(x.alias("x"), y.alias("y")).filter("x is not null and y is not null"))
    sums = _totals(rows, lambda a, b: np.concatenate([[len(a)], a.sum(0), (a * a).sum(0), b.sum(0), (b * b).sum(0)]))
    if sums is None:
        return None
    n, wide = sums[0], len(rows.first()["x"])
    x_scale = _scale(n, *sums[1:1 + 2 * wide].reshape(2, -1))
    mean, spread = _scale(n, *sums[1 + 2 * wide:].reshape(2, -1))
    y_scale, shrink = (mean, np.sqrt(np.mean(spread * spread))), alpha / n

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def terms(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            out, slopes = network.gradients(weights, (a - x_scale[0]) / x_scale[1])
            miss, slopes = (out - (b - y_scale[0]) / y_scale[1]).reshape(-1), slopes.reshape(-1, network.size)
            return np.concatenate([[miss @ miss], slopes.T @ miss, (slopes.T @ slopes).reshape(-1)])

        found = _totals(rows, terms) / n
        gradient, products = found[1:1 + network.size], found[1 + network.size:].reshape(network.size, -1)
        return (found[0] + shrink * weights @ weights, gradient + shrink * weights,
                products + shrink * np.eye(network.size))

    weights = np.random.default_rng(seed).normal(0, 0.5, network.size)
    loss, gradient, products = measure(weights)
    damping = 0.01
    for _ in range(passes):
        step = np.linalg.solve(products + damping * np.diag(np.diag(products)), gradient)
        trial = measure(weights - step)
        if trial[0] < loss:
            gain, weights, damping = 1 - trial[0] / loss, weights - step, damping / 5
            loss, gradient, products = trial
            if gain < 1e-4:
                break
        else:
            damping *= 10
            if damping > 1e8:
                break
    return Trained(network, weights, x_scale, y_scale)


def predict_one(model: Trained | None, features: Column) -> Column:
    """The first prediction for each row's features; null without features or model."""
    if model is None:
        return F.lit(None).cast("double")

    @F.pandas_udf("double")
    def of_batch(column: pd.Series) -> pd.Series:
        found, known = pd.Series(np.nan, column.index), column.notna()
        if known.any():
            found[known] = model(np.stack(column[known].to_numpy()))[:, 0]
        return found

    return F.when(features.isNotNull(), of_batch(features))
