"""Arrival lag of landed records: how late they land after their event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_lag(decoded: DataFrame, feed: str) -> DataFrame:
    """Per UTC day of arrival: records, missing times, late and early counts, largest lag.

    ``decoded`` holds distinct records with ``msg_time`` and ``ts``.
    """
    lag = (F.unix_micros("msg_time") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    return (decoded.select(F.to_date("msg_time").alias("day"), "ts", lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("ts").isNull()).alias("no_time"),
                 F.count_if(F.col("lag") > 300).alias("late_5m"),
                 F.count_if(F.col("lag") > 3600).alias("late_1h"),
                 F.count_if(F.col("lag") < 0).alias("early"),
                 F.max("lag").alias("max_lag_s"))
            .select(F.lit(feed).alias("feed"), "day", "records", "no_time", "late_5m", "late_1h", "early",
                    "max_lag_s"))
