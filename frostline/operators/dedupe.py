"""Producer-retry de-duplication of landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ["msg_offset", "msg_partition", "msg_key", "value", "msg_time"]


def first_arrivals(records: DataFrame) -> DataFrame:
    """Collapse retries: one row per (msg_key, value) message, its earliest record kept.

    ``records`` are distinct broker records. Null values are left out, null
    keys compare equal, and ``copies`` counts the records a message stood for.
    The aggregate is keyed by the message itself, which has many values, and
    is reduced map-side before the shuffle.
    """
    first = F.struct("msg_time", "msg_partition", "msg_offset")
    return (records.filter(F.col("value").isNotNull())
            .groupBy("msg_key", "value")
            .agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.msg_offset").alias("msg_offset"),
                    F.col("_first.msg_partition").alias("msg_partition"), "msg_key", "value",
                    F.col("_first.msg_time").alias("msg_time"), "copies"))
