"""Typed inputs built from a data folder of landed tables.

Each function reads the tables it needs from ``data_dir`` and returns the
decoded, de-duplicated rows the operators take. Nothing here collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import decode, orders as ops_orders, sensors, stock
from frostline.operators.ledger import ledger
from frostline.session import materialize
from frostline.sources.feeds import distinct_records, read_feed, read_routes, table_path


def sensor_readings(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Decoded sensor readings, one per distinct record."""
    return distinct_records(decode.decode_sensor(read_feed(spark, table_path(data_dir, "sensor_feed")),
                                                 keep_value))


def latest_sensor_time(spark: SparkSession, data_dir: str):
    """Largest event time among sensor readings.

    A maximum ignores replayed copies, so this skips de-duplication: one
    scan, JSON pruned to the time field, partial aggregation, no shuffle of rows.
    """
    decoded = decode.decode_sensor(read_feed(spark, table_path(data_dir, "sensor_feed")))
    return sensors.latest_time(decoded)


def flagged_readings(spark: SparkSession, data_dir: str, limits: sensors.Limits = sensors.Limits()) -> DataFrame:
    """Decoded readings with their violation flag."""
    return sensors.flag_violations(sensor_readings(spark, data_dir), limits)


def flagged_readings_between(spark: SparkSession, data_dir: str, start, end=None,
                             limits: sensors.Limits = sensors.Limits()) -> DataFrame:
    """Flagged readings with ``start <= ts`` (and ``ts < end`` when given).

    Replayed copies share their event time, so the time filter runs before
    de-duplication and only the rows in the range reach the shuffle.
    """
    decoded = decode.decode_sensor(read_feed(spark, table_path(data_dir, "sensor_feed")))
    kept = decoded.filter(F.col("ts") >= F.lit(start))
    if end is not None:
        kept = kept.filter(F.col("ts") < F.lit(end))
    return sensors.flag_violations(distinct_records(kept), limits)


def hospital_orders(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Decoded orders, one per distinct record."""
    return distinct_records(decode.decode_orders(read_feed(spark, table_path(data_dir, "order_feed")),
                                                 keep_value))


def factory_updates(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Decoded factory updates, one per distinct record."""
    return distinct_records(decode.decode_factory(read_feed(spark, table_path(data_dir, "factory_feed")),
                                                  keep_value))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_routes(spark, table_path(data_dir, "routes"))


def routed_orders(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    """Orders with their route's transit hours."""
    return ops_orders.attach_routes(hospital_orders(spark, data_dir, keep_value), routes(spark, data_dir))


def estimated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with estimated delivery and slack."""
    return ops_orders.estimate_delivery(routed_orders(spark, data_dir))


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt and order movements ready for the ledger."""
    return stock.stock_movements(stock.factory_movements(factory_updates(spark, data_dir)),
                                 stock.order_movements(hospital_orders(spark, data_dir)))


def ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock ledger over both feeds (materialised in the checkpoint folder)."""
    return materialize(ledger(movements(spark, data_dir)))
