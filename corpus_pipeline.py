"""Prepare a document collection for training: filter, de-duplicate, mix and pack.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from frostline.llm import compression_quality, mixing, packing, quality_rules, simhash
from frostline.llm.text import load
from frostline.session import scratch_path


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    records = docs.select(F.struct(*docs.columns).alias("record"), "text")
    return quality_rules.judge(records, key="record").filter("kept").select("doc_id.*")


def keep_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be of good quality.

    The classifier learns from the whole collection: what the rules left has hardly any bad text to learn from.
    """
    model = compression_quality.fit(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return docs.filter(compression_quality.score(F.col("text"), model) >= 0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows are told apart by id and text, so documents without an id take part,
    and one of several equal rows stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.select(F.struct(*docs.columns).alias("record"), key.alias("key"))
    groups = simhash.near_duplicates(keyed, key="key", text="record.text")
    first = groups.filter("doc_id = component_id").select(F.to_json("doc_id").alias("name")).distinct()
    keyed = keyed.select("record", F.to_json("key").alias("name"))
    return keyed.join(first, "name", "left_semi").dropDuplicates(["name"]).select("record.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the weighted mix of sources asks for."""
    mixed = mixing.mix_by_source(docs)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result as Parquet for the next."""
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
