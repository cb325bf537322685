"""Every operator on empty tables and on nulls, blanks, long texts, repeated rows and clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frostline.llm import (
    compression_quality, license_scan, maxent_lm, mixing, packing, paragraph_sketch, quality_rules, sharding,
    simhash, url_trust)

SCHEMA = ("doc_id long, text string, source string, quality int, html string, shard int, slot string, copies string, "
          "size string, piece string, ids string, row string, word string, at int, offset string")


def rows():
    prose = "the cat sat on the mat and looked at the rain in the yard.\nIt was late. "
    texts = [None, "", " \n\t ", prose, prose * 400, prose, "one", "Été naïve 漢字 " * 30, "a\x1cb  c\n d", None]
    out = [(i, t, [None, "s1", "s2"][i % 3], i % 2, t, i, "x", "x", "x", "x", "x", "x", "x", i, "x") for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, prose, None, None, None, None, *[None] * 9)]


def labels(docs):
    return docs.select("doc_id", "quality")


OPERATORS = {
    "rules": lambda d: quality_rules.judge(d),
    "shards": lambda d: sharding.shuffle_into_shards(d, 3),
    "classifier": lambda d: d.select(compression_quality.score(F.col("text"), compression_quality.fit(
        d, labels(d).dropDuplicates())).alias("score")),
    "packing": lambda d: packing.pack_documents(d, packing.default_tokenizer(), 64).filter("piece = 0"),
    "simhash": lambda d: simhash.near_duplicates(d),
    "language model": lambda d: maxent_lm.score_collection(d, F.lit(False)),
    "mixing": lambda d: mixing.mix_by_source(d),
    "sketch": lambda d: d.select(paragraph_sketch.fingerprint_versions(F.col("text"), F.col("source")).alias("f")),
    "urls": lambda d: url_trust.judge_urls(d, key="doc_id", url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_row_per_input_row(spark, name):
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert len(OPERATORS[name](docs).collect()) == len(rows())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_license_scan_reports_a_repeated_document_once(spark):
    notice = "Before it. RELEASED under the MIT license! After it."
    docs = spark.createDataFrame([(1, notice), (1, notice), (2, None), (3, ""), (4, "word " * 500)], "doc_id long, text string")
    assert [(r["doc_id"], r["license"]) for r in license_scan.scan(docs).collect()] == [(1, "MIT")]
    assert license_scan.scan(docs.limit(0)).collect() == []
