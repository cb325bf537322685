"""Decode landed JSON messages into typed rows.

Decoding is row-wise and keeps every record: an unreadable message gives a
row whose message fields are all null. The functions take a landed feed (batch
or stream) and leave de-duplication of replayed records to the caller, so a
stream can bound that state with a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.functions.events import parse_event_time, strict_double, variant_text, variant_text_id
from frostline.functions.schemas import FACTORY_MESSAGE, ORDER_MESSAGE, SENSOR_MESSAGE

_RAW = "_raw"
_MSG = "_msg"


def _parsed(feed: DataFrame, schema) -> DataFrame:
    """Parse ``value`` as one JSON object; anything else gives a null message.

    The text is read as the only element of an array, so that trailing text, a
    second object or a cut-off one spoils the whole message. Text fields are
    read as variants, which keep the JSON type that was sent; a mistyped field
    nulls only itself.
    """
    typed = T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType)
                          for f in schema.fields])
    listed = F.from_json(F.concat(F.lit("["), F.col(_RAW), F.lit("]")), T.ArrayType(typed), {"allowSingleQuotes": "false"})
    return (feed.withColumn(_RAW, F.col("value").cast("string")).withColumn("_parsed", listed)
            .withColumn(_MSG, F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)))).drop("_parsed"))


def _keep(feed: DataFrame, keep_value: bool) -> list:
    cols = ["msg_partition", "msg_offset", "msg_time"]
    return cols + (["msg_key", "value"] if keep_value else [])


def decode_sensor(feed: DataFrame, keep_value: bool = False) -> DataFrame:
    """Vehicle sensor readings with the fixed sensor schema.

    ``vehicle_id`` is text (a JSON number gives its decimal text), the
    measurements are doubles (a quoted number is null, a NaN literal stays
    NaN), coordinates come from the location object, and ``ts`` is the
    parsed event time.
    """
    raw, msg = F.col(_RAW), F.col(_MSG)
    doubles = [strict_double(msg[name], raw, name).alias(name)
               for name in ("temperature", "humidity", "radiation", "speed")]
    coords = [strict_double(msg["location"][name], raw, name).alias(name)
              for name in ("latitude", "longitude")]
    timestamp = variant_text(msg["timestamp"])
    out = _parsed(feed, SENSOR_MESSAGE).select(
        *_keep(feed, keep_value),
        variant_text_id(msg["vehicle_id"]).alias("vehicle_id"),
        *doubles, *coords, timestamp.alias("timestamp"))
    return out.withColumn("ts", parse_event_time(F.col("timestamp")))


def decode_orders(feed: DataFrame, keep_value: bool = False) -> DataFrame:
    """Hospital orders with the fixed order schema; warehouse w holds vaccine w."""
    msg = F.col(_MSG)
    out = _parsed(feed, ORDER_MESSAGE).select(
        *_keep(feed, keep_value),
        msg["hospital_id"].alias("hospital_id"),
        msg["vaccine_id"].alias("vaccine_id"),
        msg["vaccine_id"].alias("warehouse_id"),
        msg["quantity"].alias("quantity"),
        variant_text(msg["timestamp"]).alias("timestamp"),
        variant_text(msg["expected_delivery"]).alias("expected_delivery"))
    return (out.withColumn("ts", parse_event_time(F.col("timestamp")))
            .withColumn("expected_ts", parse_event_time(F.col("expected_delivery"))))


def decode_factory(feed: DataFrame, keep_value: bool = False) -> DataFrame:
    """Factory updates with the fixed factory schema: two shipment lines each."""
    msg = F.col(_MSG)
    ints = [msg[f.name].alias(f.name) for f in FACTORY_MESSAGE.fields if f.name != "timestamp"]
    out = _parsed(feed, FACTORY_MESSAGE).select(
        *_keep(feed, keep_value), *ints,
        variant_text(msg["timestamp"]).alias("timestamp"))
    return out.withColumn("ts", parse_event_time(F.col("timestamp")))


SENSOR_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "vehicle_id", "temperature", "humidity",
                  "radiation", "speed", "latitude", "longitude", "timestamp", "ts"]
ORDER_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "hospital_id", "vaccine_id", "warehouse_id",
                 "quantity", "timestamp", "expected_delivery", "ts", "expected_ts"]
FACTORY_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "factory_id", "vaccine_id_1",
                   "quantity_id_1", "batch_id_1", "vaccine_id_2", "quantity_id_2", "batch_id_2",
                   "timestamp", "ts"]
