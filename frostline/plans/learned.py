"""Trained non-linear models beside the linear ones, with errors on rows that neither has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from frostline.operators import models, neural
from frostline.plans import queries
from frostline.session import materialize


def autoencoder_delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's delivery anomaly by a trained autoencoder, and by the linear model.

    Every fifth order, by a hash of its record, is held out of both fits. Orders
    without features have null scores.
    """
    held_out = F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(5)) == 0
    features = materialize(queries._features(spark, data_dir).select("msg_partition", "msg_offset", "features", held_out.alias("held_out")))
    scaled = models.minmax_scale(features, models.fit_minmax(features.filter("not held_out")))
    seen = scaled.filter("not held_out")
    linear = models.score_deliveries(scaled, models.fit_reconstruction(seen), out="linear_anomaly")
    network = neural.train(seen, neural.Autoencoder(), F.col("scaled"), F.col("scaled"))
    scored = (linear.withColumn("delivery_anomaly", F.lit(None).cast("double")) if network is None
              else models.score_deliveries_with(linear, network))
    return scored.select("msg_partition", "msg_offset", "held_out", "delivery_anomaly", "linear_anomaly")


def recurrent_demand_forecast(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Next-day demand per warehouse and day by a trained recurrent network, and by ridge regression.

    The last ``share`` of the days is held out: both models learn from windows of
    earlier days alone.
    """
    windows = materialize(queries.demand_windows(spark, data_dir))
    first, last = windows.agg(F.min("day"), F.max("day")).first()
    start = last and last - (last - first) * share
    windows = windows.withColumn("held_out", F.col("day") >= F.lit(start).cast("date"))
    seen = windows.filter("not held_out")
    ridge = models.linear_forecast(models.fit_forecaster(seen), F.col("window"))
    network = neural.train(seen, neural.Recurrent(), F.col("window"), F.when(F.col("target").isNotNull(), F.array("target")))
    return windows.select("warehouse_id", "vaccine_id", "day", "target", "held_out",
                          neural.predict_one(network, F.col("window")).alias("predicted_demand"), ridge.alias("ridge_demand"))


def _errors(rows: DataFrame, errors: dict) -> DataFrame:
    """Rows and mean error per model, for the rows it learned from and those held out."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), error.alias("error")) for name, error in errors.items()]))
    return (rows.select("held_out", each.alias("e")).filter("e.error is not null").groupBy("e.model", "held_out")
            .agg(F.count("*").alias("rows"), F.avg("e.error").alias("mean_error")))


def delivery_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the autoencoder and the linear model rebuild orders that they have seen and not seen."""
    return _errors(autoencoder_delivery_scores(spark, data_dir),
                   {"autoencoder": F.col("delivery_anomaly"), "linear": F.col("linear_anomaly")})


def forecast_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the recurrent and the ridge forecast miss the next day's demand, in units."""
    return _errors(recurrent_demand_forecast(spark, data_dir),
                   {"recurrent": F.abs(F.col("predicted_demand") - F.col("target")),
                    "ridge": F.abs(F.col("ridge_demand") - F.col("target"))})
