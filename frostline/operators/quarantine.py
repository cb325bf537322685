"""Quarantine: records that cannot serve downstream, each with the first failing reason.

The checks run on decoded rows that kept their raw ``value``. Reasons are
tested in a fixed order and the first that applies is reported; records that
pass every check are absent. Each function also has a ``valid_*`` twin that
keeps the passing records, so a landing job splits a feed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.events import is_json_object
from frostline.functions.frames import computed_once

QUARANTINE_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "reason", "value"]


def _unreadable(fields: list[str]) -> Column:
    # A message with any decoded field is an object; only when every field is
    # null is the text parsed again to tell '{}' from garbage.
    all_null = F.lit(True)
    for f in fields:
        all_null = all_null & F.col(f).isNull()
    return F.col("value").isNull() | (all_null & ~is_json_object(F.col("value").cast("string")))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, cond in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def _split(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("reason", _first_reason(checks))


def sensor_checks() -> list[tuple[str, Column]]:
    fields = ["vehicle_id", "temperature", "humidity", "radiation", "speed", "latitude", "longitude",
              "timestamp"]
    return [("unreadable", _unreadable(fields)),
            ("no_vehicle", F.col("vehicle_id").isNull() | F.col("vehicle_id").rlike(r"^\s*$")),
            ("bad_time", F.col("ts").isNull()),
            ("no_reading", F.col("temperature").isNull() & F.col("humidity").isNull()
             & F.col("radiation").isNull())]


def order_checks() -> list[tuple[str, Column]]:
    fields = ["hospital_id", "vaccine_id", "quantity", "timestamp", "expected_delivery"]
    return [("unreadable", _unreadable(fields)),
            ("missing_field", F.col("hospital_id").isNull() | F.col("vaccine_id").isNull()
             | F.col("quantity").isNull()),
            ("bad_time", F.col("ts").isNull()),
            ("bad_quantity", F.col("quantity") <= 0),
            ("no_route", F.col("transit_hours").isNull())]


def factory_checks() -> list[tuple[str, Column]]:
    fields = ["factory_id", "vaccine_id_1", "quantity_id_1", "batch_id_1", "vaccine_id_2",
              "quantity_id_2", "batch_id_2", "timestamp"]
    return [("unreadable", _unreadable(fields)),
            ("bad_time", F.col("ts").isNull()),
            ("bad_line_1", F.col("vaccine_id_1").isNull() | F.col("quantity_id_1").isNull()),
            ("bad_line_2", F.col("vaccine_id_2").isNull() | F.col("quantity_id_2").isNull())]


def with_reason(decoded: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the first failing check, null for a valid record."""
    return _split(decoded, checks)


def quarantined(decoded: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Records failing a check, as quarantine rows with their raw value.

    The reason is worked out before the filter: inside it, Spark would parse the message
    again for every field that a check looks at.
    """
    return computed_once(_split(decoded, checks).select(*QUARANTINE_COLUMNS)).filter(F.col("reason").isNotNull())


def sensor_quarantine(decoded: DataFrame) -> DataFrame:
    return quarantined(decoded, sensor_checks())


def order_quarantine(routed: DataFrame) -> DataFrame:
    """Order records that cannot be confirmed; ``routed`` carries ``transit_hours``."""
    return quarantined(routed, order_checks())


def factory_quarantine(decoded: DataFrame) -> DataFrame:
    return quarantined(decoded, factory_checks())
