"""Shuffled training shards by a two-pass external shuffle.

The first pass numbers and stores the records, and scatters them by seeded
hashes of their numbers into buckets that fit in a task's memory; the second
shuffles each bucket there (Spark's ``shuffle`` is a Fisher-Yates pass) and
numbers its records. A record's text is stored once and moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from frostline.llm.text import load
from frostline.session import materialize

ROW_BYTES = 16  # what a record weighs besides its text


def shard_of(key: Column, shards: int, seed: int = 7) -> Column:
    """The shard with the highest seeded draw for this key.

    Each shard draws on its own, so a new shard takes records only into itself
    and no other record moves.
    """
    draws = [F.struct(F.xxhash64(key, F.lit(i), F.lit(seed)), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def into_buckets(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                 seed: int = 7, bucket_bytes: int = 4 << 20) -> DataFrame:
    """Every record as ``record`` with its ``shard`` and a ``bucket`` of about ``bucket_bytes`` in it."""
    # Stored, because a number given anew by a repeated task could differ.
    numbered = materialize(records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).alias("bytes"),
        F.monotonically_increasing_id().alias("number")))
    buckets = numbered.groupBy("shard").agg(F.ceil(F.sum("bytes") / bucket_bytes).alias("buckets"))
    return numbered.join(F.broadcast(buckets), "shard").select(
        "record", "shard", F.pmod(F.xxhash64("number", F.lit(seed + 1)), "buckets").alias("bucket"))


def shuffle_into_shards(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                        seed: int = 7, bucket_bytes: int = 4 << 20) -> DataFrame:
    """Every record as ``record`` (all its columns) with its ``shard`` and ``slot``.

    Slots run from 0 without gaps in each shard. The shard depends on the key
    and the number of shards alone; the order inside a bucket is drawn anew by
    each run. A shard has as many buckets as its texts need, and its records are
    spread over them one by one, so a frequent or null key makes no bucket
    large. Repeated rows are kept, and column names cannot clash because records
    stay nested.
    """
    scattered = into_buckets(records, shards, key, text, seed, bucket_bytes)
    counts = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    shuffled = scattered.groupBy("shard", "bucket").agg(F.collect_list("record").alias("records"))
    return (shuffled.join(starts, ["shard", "bucket"])
            .select("shard", "start", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
            .select("record", "shard", (F.col("start") + F.col("at")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records as Parquet, one folder per shard, each file in slot order."""
    (sharded.select("record.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
     .sortWithinPartitions("_shard", "_slot").write.partitionBy("_shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shuffled shards, with digests of what each slot holds."""
    shards = 40
    text = F.coalesce("record.text", F.lit(""))
    return shuffle_into_shards(load(spark, data_dir, "documents"), shards).select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"))
