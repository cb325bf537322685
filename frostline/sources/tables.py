"""Event-date partitioned tables for the dashboard and the landed feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.events import utc_day


def with_event_date(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``event_date``, the UTC date of the event time (null when the time is null)."""
    return df.withColumn("event_date", utc_day(F.col(ts_col)))


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a batch as a table partitioned by ``event_date``."""
    df.write.mode(mode).partitionBy("event_date").parquet(path)


def write_table_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append a stream to an ``event_date``-partitioned table, exactly once via the file sink log."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("event_date")
              .outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def date(day: dt.date) -> Column:
    """A date literal, also for years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def replace_days(rows: DataFrame, path: str) -> None:
    """Put ``rows`` in place of all rows of their days; other days stay. Repeating it changes nothing.

    ``rows`` must come from elsewhere than the table, so that a failed run can be repeated.
    """
    (rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def read_landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of a known schema; empty when nothing has been written yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None,
               schema: str | None = None) -> DataFrame:
    """Read an event-date table, pruning partitions to ``start <= event_date <= end``.

    With a ``schema`` (without ``event_date``) a table that is not there yet is empty.
    """
    df = read_landed(spark, path, f"{schema}, event_date date") if schema else spark.read.parquet(path)
    if start is not None:
        df = df.filter(F.col("event_date") >= date(start))
    if end is not None:
        df = df.filter(F.col("event_date") <= date(end))
    return df
