"""Model fitting and scoring: min-max scaling, anomaly scores and the demand forecast.

Models are fitted once over a whole table with Spark aggregates; the fitted
parameters are a handful of numbers, which scoring applies as literal column
expressions, so scoring stays inside whole-stage code generation. A caller
may substitute a trained model of their own with :func:`score_with`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERY_FEATURES = ["transit_hours", "distance", "quantity", "order_hour"]
WINDOW_DAYS = 7
DAY_FEATURES = ["demand", "stock", "delivery_time", "other"]


# ---------------------------------------------------------------- min-max scaling

def _num(v):
    return None if v is None else float(v)


@dataclass(frozen=True)
class MinMaxStats:
    """Per-position minimum and maximum of a feature array, and the rows fitted on."""
    names: tuple
    mins: tuple
    maxs: tuple
    rows: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        data = [(i, n, _num(self.mins[i]), _num(self.maxs[i]), int(self.rows)) for i, n in enumerate(self.names)]
        return spark.createDataFrame(
            data, "position int, feature string, min_value double, max_value double, rows bigint")


def fit_minmax(df: DataFrame, col: str = "features", names=DELIVERY_FEATURES) -> MinMaxStats:
    """Fit min and max of each array position over rows with a non-null array (one aggregate)."""
    rows = df.filter(F.col(col).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(names)):
        aggs += [F.min(F.col(col)[i]).alias(f"lo{i}"), F.max(F.col(col)[i]).alias(f"hi{i}")]
    r = rows.agg(*aggs).first()
    return MinMaxStats(tuple(names), tuple(r[f"lo{i}"] for i in range(len(names))),
                       tuple(r[f"hi{i}"] for i in range(len(names))), int(r["n"]))


def minmax_scale(df: DataFrame, stats: MinMaxStats, col: str = "features", out: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)`` per position, 0 where max equals min; not clipped."""
    parts = []
    for i, (lo, hi) in enumerate(zip(stats.mins, stats.maxs)):
        x = F.col(col)[i]
        if lo is None or hi is None or hi == lo:
            parts.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            parts.append((x - F.lit(lo)) / F.lit(hi - lo))
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.array(*parts)))


def minmax_unscale(df: DataFrame, stats: MinMaxStats, col: str = "scaled", out: str = "unscaled") -> DataFrame:
    """Invert the scaling: ``min + s * (max - min)``."""
    parts = []
    for i, (lo, hi) in enumerate(zip(stats.mins, stats.maxs)):
        lo = lo if lo is not None else 0.0
        span = (hi - lo) if hi is not None else 0.0
        parts.append(F.lit(lo) + F.col(col)[i] * F.lit(span))
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.array(*parts)))


# ---------------------------------------------------------------- delivery anomaly

@dataclass(frozen=True)
class ReconstructionModel:
    """One-component linear reconstruction: ``mean + ((x - mean) . v) v``."""
    mean: tuple
    component: tuple | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        comp = self.component or (None,) * len(self.mean)
        return spark.createDataFrame([(i, _num(self.mean[i]), _num(comp[i])) for i in range(len(self.mean))],
                                     "position int, mean double, component double")


def fit_reconstruction(df: DataFrame, col: str = "scaled", size: int = 4) -> ReconstructionModel:
    """Fit the mean and first principal direction from one aggregate of sums and cross products.

    The sufficient statistics are ``size + size*(size+1)/2`` sums whatever the
    row count; the eigen-decomposition of the small covariance matrix runs
    on the driver.
    """
    rows = df.filter(F.col(col).isNotNull())
    x = [F.col(col)[i] for i in range(size)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(size)]
    aggs += [F.sum(x[i] * x[j]).alias(f"c{i}_{j}") for i in range(size) for j in range(i, size)]
    r = rows.agg(*aggs).first()
    n = int(r["n"])
    if n == 0:
        return ReconstructionModel(tuple([None] * size), None)
    mean = np.array([r[f"s{i}"] for i in range(size)], dtype=float) / n
    cov = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    if values[-1] <= 1e-12 * max(1.0, float(np.abs(cov).max())):
        return ReconstructionModel(tuple(mean), None)
    v = vectors[:, -1]
    nz = np.flatnonzero(np.abs(v) > 1e-12)
    if len(nz) and v[nz[0]] < 0:
        v = -v
    return ReconstructionModel(tuple(mean), tuple(float(a) for a in v))


def reconstruction_error(model: ReconstructionModel, col: str = "scaled") -> Column:
    """Mean absolute error between the features and their reconstruction."""
    size = len(model.mean)
    x = [F.col(col)[i] for i in range(size)]
    if model.component is None:
        recon = [F.lit(m) for m in model.mean]
    else:
        proj = sum(((x[i] - F.lit(model.mean[i])) * F.lit(model.component[i]) for i in range(size)), F.lit(0.0))
        recon = [F.lit(model.mean[i]) + proj * F.lit(model.component[i]) for i in range(size)]
    err = sum((F.abs(recon[i] - x[i]) for i in range(size)), F.lit(0.0)) / F.lit(float(size))
    return F.when(F.col(col).isNotNull(), err)


def score_deliveries(scaled: DataFrame, model: ReconstructionModel, col: str = "scaled",
                     out: str = "delivery_anomaly") -> DataFrame:
    """Delivery anomaly score per order (null when its features are null)."""
    return scaled.withColumn(out, reconstruction_error(model, col))


def mean_of_features(rows: np.ndarray) -> np.ndarray:
    """A stand-in for a trained model: every feature is reconstructed as the row's mean."""
    return np.repeat(rows.mean(axis=1, keepdims=True), rows.shape[1], axis=1)


def score_deliveries_with(scaled: DataFrame, model, col: str = "scaled", out: str = "delivery_anomaly") -> DataFrame:
    """Delivery anomaly score from a caller's trained model, on tables and streams alike.

    ``model`` takes an array of many rows of features and returns as many rows
    of reconstructed ones. Rows without features have a null score and never
    reach it.
    """

    @F.pandas_udf("double")
    def error(features: pd.Series) -> pd.Series:
        scores, known = pd.Series(np.nan, features.index), features.notna()
        if known.any():
            rows = np.stack(features[known].to_numpy()).astype(float)
            scores[known] = np.abs(np.asarray(model(rows)) - rows).mean(axis=1)
        return scores

    return scaled.withColumn(out, F.when(F.col(col).isNotNull(), error(F.col(col))))


# ---------------------------------------------------------------- inventory anomaly

@dataclass(frozen=True)
class BalanceModel:
    """Default inventory model: min-max scaled balance against its mean."""
    lo: float | None
    hi: float | None
    mean_scaled: float | None


def fit_balance_model(ledger_rows: DataFrame, col: str = "quantity") -> BalanceModel:
    """Fit lo, hi and the mean scaled balance in one aggregate (the mean is linear in the balance)."""
    r = ledger_rows.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.avg(col).alias("m")).first()
    if r["lo"] is None:
        return BalanceModel(None, None, None)
    lo, hi, m = float(r["lo"]), float(r["hi"]), float(r["m"])
    return BalanceModel(lo, hi, 0.0 if hi == lo else (m - lo) / (hi - lo))


def score_inventory(ledger_rows: DataFrame, model: BalanceModel, col: str = "quantity",
                    out: str = "anomaly_score") -> DataFrame:
    """``|s - mean s|`` with ``s`` the min-max scaled balance."""
    if model.lo is None:
        return ledger_rows.withColumn(out, F.lit(None).cast("double"))
    if model.hi == model.lo:
        s = F.lit(0.0)
    else:
        s = (F.col(col) - F.lit(model.lo)) / F.lit(model.hi - model.lo)
    return ledger_rows.withColumn(out, F.abs(s - F.lit(model.mean_scaled)))


def anomaly_count(scored: DataFrame, threshold: float = 0.5, col: str = "anomaly_score") -> DataFrame:
    """Rows whose score reaches the threshold."""
    return scored.agg(F.count_if(F.col(col) >= threshold).alias("anomalies"))


# ---------------------------------------------------------------- demand forecast

def day_features(daily: DataFrame) -> Column:
    """The four per-day forecast inputs: demand, stock, delivery time (stock / 15), other (0)."""
    return F.array(F.col("requested").cast("double"), F.col("closing").cast("double"),
                   F.col("closing").cast("double") / F.lit(15.0), F.lit(0.0))


def demand_windows(daily: DataFrame, steps: int = WINDOW_DAYS, time_col: str = "day") -> DataFrame:
    """Per warehouse and period: the last ``steps`` periods of features and the next period's demand.

    ``daily`` has one row per warehouse and period with no gaps (see
    ``daily_stock_position``, or ``stock_position`` for other periods, with
    ``time_col="period_start"``), so a row frame of ``steps`` rows is
    ``steps`` periods. The window function runs over that per-period table.
    """
    by_day = Window.partitionBy("warehouse_id").orderBy(time_col)
    frame = by_day.rowsBetween(-(steps - 1), 0)
    return (daily.withColumn("_f", day_features(daily))
            .withColumn("_w", F.collect_list("_f").over(frame))
            .withColumn("target", F.lead(F.col("requested").cast("double"), 1).over(by_day))
            .filter(F.size("_w") == steps)
            .select("warehouse_id", F.col("warehouse_id").alias("vaccine_id"), time_col,
                    F.flatten("_w").alias("window"), "target"))


@dataclass(frozen=True)
class RidgeModel:
    """Linear forecast ``intercept + coef . window`` in units."""
    intercept: float
    coef: tuple


def _ridge_from_stats(n: float, sx: np.ndarray, sxx: np.ndarray, sy: float, sxy: np.ndarray,
                      alpha: float) -> RidgeModel:
    """Ridge regression on standardised inputs, solved from sums and cross products."""
    mu, ym = sx / n, sy / n
    sd = np.sqrt(np.maximum(np.diag(sxx) / n - mu * mu, 0.0))
    sd[sd < 1e-12] = 1.0
    gram = (sxx - n * np.outer(mu, mu)) / np.outer(sd, sd)
    rhs = (sxy - n * mu * ym) / sd
    w = np.linalg.solve(gram + alpha * np.eye(len(mu)), rhs)
    coef = w / sd
    return RidgeModel(float(ym - coef @ mu), tuple(float(c) for c in coef))


def _ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> RidgeModel:
    return _ridge_from_stats(float(len(x)), x.sum(axis=0), x.T @ x, float(y.sum()), x.T @ y, alpha)


def _fallback(window: np.ndarray, steps: int) -> np.ndarray:
    # Mean daily demand over the window: used when no earlier window has a target.
    return window.reshape(len(window), steps, -1)[:, :, 0].mean(axis=1)


def _stat_terms(size: int) -> list[Column]:
    """Per-window terms whose sums are the ridge sufficient statistics.

    Order: count, sum y, sum x_i, sum x_i y, then x_i x_j for i <= j.
    """
    x = [F.col("window")[i] for i in range(size)]
    y = F.col("target")
    return ([F.lit(1.0), y] + x + [xi * y for xi in x]
            + [x[i] * x[j] for i in range(size) for j in range(i, size)])


def _ridge_from_terms(terms: np.ndarray, size: int, alpha: float) -> RidgeModel | None:
    n = float(terms[0])
    if n <= 0:
        return None
    sx, sxy = terms[2:2 + size], terms[2 + size:2 + 2 * size]
    sxx = np.zeros((size, size))
    sxx[np.triu_indices(size)] = terms[2 + 2 * size:]
    sxx = sxx + np.triu(sxx, 1).T
    return _ridge_from_stats(n, sx, sxx, float(terms[1]), sxy, alpha)


def forecast_demand(windows: DataFrame, alpha: float = 1.0, steps: int = WINDOW_DAYS) -> DataFrame:
    """Next-day demand per window from a ridge model fitted on strictly earlier windows.

    For each scored day the training set is every window of an earlier day
    with a known target, so no forecast sees its own future. Training needs
    only sums and cross products of the windows: they are aggregated per day,
    accumulated over earlier days with a running window on the per-day table
    (one row per day), and each day's model is solved once in the
    ``applyInPandas`` group of that day's windows (one per warehouse).
    """
    size = steps * len(DAY_FEATURES)
    terms = _stat_terms(size)
    per_day = (windows.filter(F.col("target").isNotNull()).groupBy("day")
               .agg(*[F.sum(t).alias(f"_t{k}") for k, t in enumerate(terms)]))
    days = windows.select("day").distinct().join(per_day, "day", "left")
    # The per-day table has one row per calendar day, so this window is small.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cumulative = days.select("day", F.array(*[F.coalesce(F.sum(f"_t{k}").over(earlier), F.lit(0.0))
                                              for k in range(len(terms))]).alias("_stats"))
    schema = "warehouse_id int, day date, predicted_demand double"

    def fit_and_score(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = np.stack(pdf["window"].to_numpy()).astype(float)
        pred = _fallback(xs, steps)
        model = _ridge_from_terms(np.asarray(pdf["_stats"].iloc[0], dtype=float), size, alpha)
        if model is not None:
            fitted = model.intercept + xs @ np.array(model.coef)
            pred = np.where(np.isfinite(fitted), fitted, pred)
        return pd.DataFrame({"warehouse_id": pdf["warehouse_id"].astype("int32").to_numpy(),
                             "day": pdf["day"].to_numpy(), "predicted_demand": pred})

    scored = windows.select("warehouse_id", "day", "window").join(cumulative, "day")
    preds = scored.groupBy("day").applyInPandas(fit_and_score, schema)
    return windows.join(preds, ["warehouse_id", "day"]).select(
        "warehouse_id", "vaccine_id", "day", "target", "predicted_demand")


def fit_forecaster(windows: DataFrame, alpha: float = 1.0, size: int = WINDOW_DAYS * 4) -> RidgeModel | None:
    """Fit one ridge forecaster on every window with a known target.

    One Spark aggregate gathers the sufficient statistics (sums and cross
    products); only those few hundred numbers reach the driver for the solve.
    """
    terms = _stat_terms(size)
    row = windows.filter(F.col("target").isNotNull()).agg(*[F.sum(t).alias(f"_t{k}") for k, t in enumerate(terms)]) \
        .first()
    values = np.array([0.0 if row[f"_t{k}"] is None else row[f"_t{k}"] for k in range(len(terms))], dtype=float)
    return _ridge_from_terms(values, size, alpha)


def linear_forecast(model: RidgeModel | None, window: Column, size: int = WINDOW_DAYS * 4) -> Column:
    """Apply a fitted forecaster to a window column as a column expression."""
    if model is None:
        days = [window[i * 4] for i in range(size // 4)]
        return sum(days, F.lit(0.0)) / F.lit(float(len(days)))
    return sum((window[i] * F.lit(c) for i, c in enumerate(model.coef)), F.lit(model.intercept))


def score_with(df: DataFrame, make_predict_fn, col: str, shape: list[int], batch_size: int = 4096,
               out: str = "prediction") -> DataFrame:
    """Score a feature array column with a caller's trained model, in Arrow batches.

    ``make_predict_fn`` loads the model once per Python worker and returns a
    function from a batch array of ``shape`` to predictions, as
    :func:`pyspark.ml.functions.predict_batch_udf` expects.
    """
    from pyspark.ml.functions import predict_batch_udf
    udf = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[shape])
    return df.withColumn(out, udf(F.col(col)))
