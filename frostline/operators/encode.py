"""Encode rows as the JSON messages of the output topics.

``to_json`` omits null fields, so a message carries only what is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSOR_FIELDS = ["vehicle_id", "temperature", "humidity", "radiation", "speed"]


def encode_flagged(flagged: DataFrame) -> DataFrame:
    """Flagged readings as (key, value) messages keyed by vehicle id.

    The location object is rebuilt from the coordinates and left out when
    both are null. A NaN measurement is written as the JSON literal NaN,
    which the sensor decoder reads back as NaN.
    """
    location = F.when(F.col("latitude").isNotNull() | F.col("longitude").isNotNull(),
                      F.struct("latitude", "longitude"))
    payload = F.struct(*SENSOR_FIELDS, location.alias("location"), "timestamp", "violation_flag")
    text = F.to_json(payload)
    # to_json quotes non-finite doubles; write them as bare JSON literals instead.
    numbers = ["temperature", "humidity", "radiation", "speed", "latitude", "longitude"]
    special = F.lit(False)
    for c in numbers:
        special = special | F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))
    bare = F.regexp_replace(text, r'"(' + "|".join(numbers) + r')":"(NaN|Infinity|-Infinity)"', "\"$1\":$2")
    return flagged.select("*", F.col("vehicle_id").cast("binary").alias("key"),
                          F.when(special, bare).otherwise(text).alias("value"))


def encode_inventory_updates(ledger_rows: DataFrame) -> DataFrame:
    """Ledger rows as the unkeyed inventory-updates message (balance as ``quantity``)."""
    payload = F.struct("warehouse_id", "vaccine_id", "quantity", "timestamp")
    return ledger_rows.select("*", F.lit(None).cast("binary").alias("key"), F.to_json(payload).alias("value"))


def encode_rows(df: DataFrame, columns: list[str], key: str | None = None) -> DataFrame:
    """Any rows as (key, value) JSON messages over ``columns``; key optional."""
    k = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.to_json(F.struct(*columns)).alias("value"))


def encode_predictions(scored: DataFrame) -> DataFrame:
    """Scored ledger rows as the unkeyed inventory-predictions message."""
    return encode_rows(scored.withColumnsRenamed({"anomaly_score": "Anomaly_Score", "predicted_demand": "Predicted_Demand"}),
                       ["warehouse_id", "vaccine_id", "quantity", "timestamp", "Anomaly_Score", "Predicted_Demand"])
