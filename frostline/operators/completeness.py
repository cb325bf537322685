"""Which broker records a landed feed is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def offset_steps(feed: DataFrame, width: int = 1_000_000) -> DataFrame:
    """One row per landed offset, with its ``copies`` and the ``previous`` landed offset.

    Offsets are compared inside ranges of ``width``; a range's first offset
    follows the last one of the range before, so no partition is sorted whole.
    """
    offsets = (feed.groupBy("msg_partition", "msg_offset").agg(F.count("*").alias("copies"))
               .withColumn("range", F.floor(F.col("msg_offset") / width)))
    ranges = offsets.groupBy("msg_partition", "range").agg(F.max("msg_offset").alias("end")).select(
        "msg_partition", "range", F.lag("end").over(Window.partitionBy("msg_partition").orderBy("range")).alias("before"))
    inside = F.lag("msg_offset").over(Window.partitionBy("msg_partition", "range").orderBy("msg_offset"))
    return offsets.join(ranges, ["msg_partition", "range"]).select(
        "msg_partition", "msg_offset", "copies", F.coalesce(inside, "before").alias("previous"))


def offset_gaps(steps: DataFrame) -> DataFrame:
    """First and last offset of every run of missing ones."""
    return steps.filter("msg_offset - previous > 1").select(
        "msg_partition", (F.col("previous") + 1).alias("first_missing"), (F.col("msg_offset") - 1).alias("last_missing"))


def completeness(steps: DataFrame) -> DataFrame:
    """Rows, records and missing offsets per partition."""
    gap = F.coalesce(F.col("msg_offset") - F.col("previous") - 1, F.lit(0))
    return steps.groupBy("msg_partition").agg(
        F.sum("copies").alias("landed_rows"), F.count("*").alias("records"), F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"), F.sum(gap).alias("missing"), F.count_if(gap > 0).alias("gaps"),
        F.max(gap).alias("largest_gap"))
