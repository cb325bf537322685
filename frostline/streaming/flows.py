"""Streaming transformations: the same operators applied to unbounded feeds.

Replayed broker records are dropped with state keyed by (msg_partition,
msg_offset), one small key per record and without an age limit: a record that
arrives first after weeks is still new. Keep that state in RocksDB on large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.frames import computed_once
from frostline.operators import decode, models, orders, sensors, stock


def drop_replays(feed: DataFrame) -> DataFrame:
    """One row per broker record on a stream, however late it arrives."""
    return feed.dropDuplicates(["msg_partition", "msg_offset"])


def flagged_stream(feed: DataFrame, limits: sensors.Limits = sensors.Limits()) -> DataFrame:
    """Sensor feed to decoded, flagged readings (every distinct record kept)."""
    return sensors.flag_violations(decode.decode_sensor(drop_replays(feed)), limits)


def confirmed_stream(feed: DataFrame, routes: DataFrame, scaler: models.MinMaxStats,
                     model: models.ReconstructionModel) -> DataFrame:
    """Order feed to confirmed orders: stream-static route join, estimate and anomaly score."""
    routed = orders.attach_routes(decode.decode_orders(drop_replays(feed)), routes)
    est = orders.estimate_delivery(orders.delivery_features(routed))
    return models.score_deliveries(models.minmax_scale(est, scaler), model)


def movement_stream(factory_feed: DataFrame, order_feed: DataFrame | None = None) -> DataFrame:
    """The feeds to stock movements, as they arrive; replayed records are still among them."""
    receipts = computed_once(stock.factory_movements(decode.decode_factory(factory_feed)))
    if order_feed is None:
        return stock.usable(receipts)
    return stock.stock_movements(receipts, computed_once(stock.order_movements(decode.decode_orders(order_feed))))


def windowed_violation_counts(readings: DataFrame, lateness: str = "10 minutes", width: str = "1 minute",
                              limits: sensors.Limits = sensors.Limits()) -> DataFrame:
    """Per-vehicle tumbling-window counts, updated until the watermark closes the window.

    ``readings`` are decoded sensor rows (replays not yet dropped). The
    watermark is on event time: replayed copies share a record's event time,
    so they are de-duplicated under the same watermark. Spark drops rows that
    lie on the watermark, so it trails by a millisecond more than ``lateness``.
    """
    rows = (readings.filter(F.col("ts").isNotNull()).withWatermark("ts", f"{lateness} 1 millisecond")
            .dropDuplicates(["msg_partition", "msg_offset", "ts"]))
    counted = sensors.flag_violations(
        rows.filter(F.col("vehicle_id").isNotNull()), limits)
    return (counted.groupBy("vehicle_id", F.window("ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("violation_flag")).alias("violations"))
            .select("vehicle_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "violations"))


def first_message_changes(feed: DataFrame) -> DataFrame:
    """Earliest record per (msg_key, value) message, updated as records arrive.

    A streaming aggregate keyed by the key and the SHA-256 of the value
    keeps the minimum (msg_time, msg_partition, msg_offset) per message; in
    update mode each micro-batch emits the messages whose earliest record
    changed, so the latest change per message is its first arrival whatever
    the batch boundaries. Records go to their message's part of the state
    before they are sorted, so no task sorts a whole input split.
    """
    first = F.struct("msg_time", "msg_partition", "msg_offset", "value")
    return (feed.filter(F.col("value").isNotNull())
            .withColumn("digest", F.sha2(F.col("value"), 256))
            .repartition("msg_key", "digest")
            .groupBy("msg_key", "digest")
            .agg(F.min(first).alias("first"))
            .select("msg_key", "digest", F.col("first.msg_offset").alias("msg_offset"),
                    F.col("first.msg_partition").alias("msg_partition"), F.col("first.value").alias("value"),
                    F.col("first.msg_time").alias("msg_time")))
