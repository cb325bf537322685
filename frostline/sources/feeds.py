"""Landed feeds, the route table and broker topics.

A landed feed has one row per broker record as it arrived:
``msg_offset, msg_partition, msg_key, value, msg_time``. The landing may
replay a record, so (msg_partition, msg_offset) identifies a record and its
copies are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.schemas import FEED_SCHEMA

RECORD_KEY = ["msg_partition", "msg_offset"]
FEEDS = ("sensor_feed", "order_feed", "factory_feed")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform_feed(df: DataFrame) -> DataFrame:
    """Cast landed columns to the feed schema (zoneless times are read as UTC)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files would leave most of them idle.

    A landed file of one Parquet row group is read by one task, however many splits it
    has; decoding JSON is CPU-bound, so moving the rows pays for itself where it makes
    the work at least four times as parallel. Inputs with a split for every core are read
    where they are; for smaller ones a count without columns tells which splits have rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < 2 * cores:
        busy = df.select(F.spark_partition_id().alias("split")).distinct().count()
        if busy * 4 <= cores:
            return df.repartition(cores)
    return df


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed feed table with the fixed feed schema."""
    return conform_feed(spread(spark.read.parquet(path)))


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    head, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and name:
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed feed files (a folder, or one file) as a stream, oldest files first."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_feed(reader.parquet(stream_path(path)))


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Route table: transit hours from each warehouse to each hospital."""
    return spark.read.parquet(path).select(
        F.col("route_id").cast("bigint"), F.col("warehouse_id").cast("int"),
        F.col("hospital_id").cast("int"), F.col("transit_hours").cast("int"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record: replayed copies of (msg_partition, msg_offset) count once.

    Copies are identical, so any one serves. De-duplicating on the record
    key (not on whole rows) lets Catalyst prune every column a query does
    not use before the shuffle; the shuffle key includes the offset, so it
    spreads evenly whatever the skew of vehicles or hospitals. Rows are moved
    first and sorted once, in parts whose size Spark bounds: copies are rare,
    so looking for them in each split beforehand would sort whole splits in vain.
    """
    return df.repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)


def kafka_options(bootstrap_servers: str, security: dict | None = None) -> dict:
    """Connection options for the Kafka source and sink (SASL settings passed through)."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    for key, value in (security or {}).items():
        opts[key if key.startswith("kafka.") else f"kafka.{key}"] = value
    return opts


def read_topic(spark: SparkSession, topic: str, options: dict,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic from its earliest offset as a landed feed.

    Needs the Kafka connector on the classpath. The broker's record columns
    are renamed to the landed feed schema so every operator takes either.
    """
    reader = (spark.readStream.format("kafka").options(**options)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      F.col("key").alias("msg_key"), "value", F.col("timestamp").alias("msg_time"))


def write_topic(df: DataFrame, topic: str, checkpoint: str, options: dict):
    """Append ``key``/``value`` rows to a Kafka topic, resuming from ``checkpoint``."""
    return (df.writeStream.format("kafka").options(**options).option("topic", topic)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
