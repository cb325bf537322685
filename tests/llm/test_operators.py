"""Text operators against plain Python versions, exact round trips and held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frostline.llm import (
    compression_quality, license_scan, maxent_lm, mixing, packing, paragraph_sketch, quality_rules, sharding,
    simhash, url_trust)
from frostline.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n, seed=1, length=120, words=60):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(1, length))) for _ in range(n)]


def test_quality_measures_match_a_plain_count(spark):
    texts = [t.replace(" a", "\na#") for t in made_up_texts(60, words=9)]
    got = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = got[i]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (
            len(words), len(repeated), len(lines) - len(set(lines)), text.count("#"))


def test_filters_on_verdicts_do_not_change_them(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(20))), "doc_id long, text string")
    judged = quality_rules.judge(docs)
    assert judged.filter("kept").count() == sum(r["kept"] for r in judged.collect())


def test_near_duplicate_groups_match_all_pairs(spark):
    draw, prints = random.Random(3), [5]
    for _ in range(300):
        prints.append(draw.choice(prints) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) ^ (draw.random() < 0.5) * draw.getrandbits(20))
    frame = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    got = {r["node"]: r["root"] for r in components(simhash.link(frame)).collect()}
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    assert all(got.get(p, p) == find(p) for p in root)


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(400))), "doc_id long, text string")
    sharded = sharding.shuffle_into_shards(docs, 5, bucket_bytes=500)
    rows = sharded.select("record.*", "shard", "slot").collect()
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    moved = docs.select(sharding.shard_of(F.col("doc_id"), 5).alias("a"), sharding.shard_of(F.col("doc_id"), 6).alias("b"))
    assert moved.filter("a <> b and b <> 5").count() == 0 < moved.filter("b = 5").count()
    sharding.write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").select("doc_id", "text").exceptAll(docs).count() == 0


def test_records_with_one_key_are_spread_over_buckets(spark):
    docs = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id")).alias("doc_id"), F.lit("x" * 100).alias("text"))
    buckets = sharding.into_buckets(docs, 4, bucket_bytes=5000).groupBy("shard", "bucket").count().collect()
    assert sum(r["count"] for r in buckets) == 3000 and max(r["count"] for r in buckets) < 100
    slots = sharding.shuffle_into_shards(docs, 4, bucket_bytes=5000).groupBy("shard").agg(
        F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r["n"] == r["slots"] == r["last"] + 1 for r in slots)


def test_targets_stop_at_the_cap_and_flow_repeats_only_where_needed():
    assert mixing.targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 315) == {"a": 20, "b": 295 * 2 / 3, "c": 295 / 3}
    # "b" can only be met from the shared pattern, so "a" has to use its own texts.
    assert mixing.route([(["a"], 10), (["a", "b"], 10)], {"a": 10, "b": 10}) == [10, 10]
    assert mixing.route([(["a"], 10), (["b"], 10)], {"a": 15, "b": 4}) == [15, 4]


def test_mix_comes_near_the_targets(spark):
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(made_up_texts(600))], "doc_id long, text string, source string")
    mixed = mixing.mix_by_source(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] for r in mixed.collect())


def test_one_long_document_leaves_no_gap_in_the_mix(spark):
    docs = spark.range(2001).select(F.col("id").alias("doc_id"), F.array(F.lit("a")).alias("sources"),
                                    F.when(F.col("id") == 0, 300_000).otherwise(300).alias("size"))
    for seed in range(6):
        mixed = mixing.mix(docs, "sources", "size", {"a": 450_000}, seed=seed)
        taken = mixed.agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
        assert 0.999 * 450_000 <= taken <= 450_000


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    texts = ["", *made_up_texts(40), "  two  spaces \n and more ", "It's 3.5%, isn't it?\n\nYes! " * 20]
    path = packing.default_tokenizer()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(packing.token_pieces(docs, path, 50), 50, 2).collect()
    model = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        mine = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in mine), "<u4").tolist()
        assert ids == [*model.encode(text, add_special_tokens=False).ids, 2]
    for sequence in {r["sequence_id"] for r in pieces}:
        inside, at = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == sequence), 0
        for offset, length in inside:
            assert offset == at
            at += length
        assert at <= 50


def test_packed_documents_keep_their_tokens(spark):
    from tokenizers import Tokenizer
    import corpus_pipeline

    texts = made_up_texts(30, seed=3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = Tokenizer.from_file(packing.default_tokenizer())
    for row in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
        whole = [*model.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
        assert ids == whole[row["start"]:row["start"] + row["length"]]


def test_sum_of_squares_fills_sequences():
    lengths = np.random.default_rng(2).integers(1, 400, 4000)
    assert len(set(packing.sum_of_squares(lengths, 1000)[0])) <= 1.01 * lengths.sum() / 1000 + 1


def test_sketches_find_all_differing_paragraphs():
    draw = random.Random(4)
    lines = [t for t in made_up_texts(80, seed=5, length=12)]
    a = ["\n".join(draw.choices(lines, k=draw.randint(0, 60))) for _ in range(50)]
    b = ["\n".join(draw.choices(lines, k=draw.randint(0, 60))) if i % 3 else a[i] for i in range(50)]
    left, right = paragraph_sketch.paragraph_digests(a), paragraph_sketch.paragraph_digests(b)
    of = lambda d, i: set(d.digests[d.owners == i].tolist())
    assert paragraph_sketch.differences(left, right).tolist() == [len(of(left, i) ^ of(right, i)) for i in range(50)]


def test_classifier_tells_held_out_rows_apart(spark):
    good, bad = made_up_texts(300, seed=6), [t.upper().replace(" ", "!! ") for t in made_up_texts(300, seed=7)]
    docs = spark.createDataFrame([(i, t, int(i < 300)) for i, t in enumerate(good + bad)], "doc_id long, text string, quality int")
    held = compression_quality.held_out(F.col("doc_id"))
    model = compression_quality.fit(docs, docs.filter(~held))
    scored = docs.filter(held).select("quality", compression_quality.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] > 0.5) == r["quality"] for r in scored]) > 0.95


def test_quality_classifier_rejects_text_that_repeats_itself(spark):
    good = made_up_texts(300, seed=4, words=3000)
    bad = [" ".join([word] * 150) for word in " ".join(good).split()[:300]]
    docs = spark.createDataFrame([(i, t, int(i < 300)) for i, t in enumerate(good + bad)], "doc_id long, text string, quality int")
    held = compression_quality.held_out(F.col("doc_id"))
    model = compression_quality.fit(docs, docs.filter(~held))
    scored = docs.filter(held).select("quality", compression_quality.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] > 0.5) == r["quality"] for r in scored]) > 0.95


def test_language_model_base_is_exact_and_context_helps(spark):
    draw = random.Random(8)
    texts = [" ".join(f"{draw.choice('ab')}{k % 2}" for k in range(draw.randint(5, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = maxent_lm.score_collection(docs, F.col("doc_id") % 5 == 0).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*t.split(), "end"])
    total = sum(counts.values()) + len(counts) + 1
    for r in rows:
        expected = sum(np.log10((counts[w] + 1) / total) for w in [*texts[r["key"]].split(), "end"])
        assert abs(r["base_score"] - expected) < 1e-9 * abs(expected) + 1e-9
    held = [r for r in rows if r["key"] % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_words_outside_the_vocabulary_are_context(spark):
    follows = lambda k, other=0: f"{k}q {'ab'[(k + other) % 2]}"
    docs = spark.createDataFrame([(i, follows(i % 40)) for i in range(4000)], "key long, text string")
    counts = maxent_lm.word_counts(docs.select("text"))
    model = maxent_lm.fit(docs, counts, vocabulary_size=10)
    assert b"7q" not in model.vocabulary.words
    asked = spark.createDataFrame([(k + 100 * other, follows(k, other)) for k in range(40) for other in (0, 1)], "key long, text string")
    scores = {r["key"]: r["score"] for r in maxent_lm.score(asked, model, counts).collect()}
    assert all(scores[k] > scores[k + 100] + 0.1 for k in range(40))


def test_chances_are_summed_for_each_feature_row():
    pick = np.random.default_rng(2)
    for rows in (np.minimum(pick.zipf(1.3, 900), 8191), np.zeros(40, np.int64), np.arange(8), np.repeat([5, 3], 8)):
        chances = pick.random((len(rows), 4), np.float32)
        expected = np.zeros((8192, 4))
        np.add.at(expected, rows, chances)
        found, sums = maxent_lm.sums_by_row(rows, chances)
        assert sorted(found) == sorted(set(rows))
        np.testing.assert_allclose(sums, expected[found], rtol=1e-5)


def test_license_found_at_any_position(spark):
    texts = [" ".join(["filler"] * n) + f" {notice} " + " ".join(["after"] * 9) for n in range(9) for _, notice in license_scan.TEMPLATES]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = [license for _ in range(9) for license, _ in license_scan.TEMPLATES]
    assert {(i, n) for i, n in enumerate(names)} <= {(r["doc_id"], r["license"]) for r in found}


def test_short_notice_is_found_whatever_stands_around_it(spark):
    draw = random.Random(12)
    around = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    texts = [" ".join([*around(n % 12), "All rights reserved.", *around(n % 7)]) for n in range(500)]
    texts += ["all rights are reserved", "rights reserved, all", "all rights"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan(docs).filter("license = 'All-Rights-Reserved'").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(500))


def test_longest_rule_wins_and_distrust_follows_links_backwards(spark):
    pages = [("http://A.Example.com/en/1?x", ""), ("http://www.example.com/en/1", ""), ("http://x.net/es/1", ""),
             ("http://farm.org/1", '<a href="http://x.net/es/1">x</a>'), ("http://fine.org/1", '<a href="/own">y</a>'), ("no url", None)]
    rows = url_trust.judge_urls(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string"),
                                threshold=0.4).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "block"), (None, "allow"), (None, "allow")]
    assert rows[0]["host"] == "a.example.com"


def test_near_duplicate_stage_keeps_one_of_each_group_with_or_without_ids(spark):
    import corpus_pipeline
    rows = [(1, "a b c d e", "s"), (1, "a b c d e", "s"), (3, "a b c d e", None), (None, "x y z w v u", None),
            (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "x y z w v u"), (1, "a b c d e"), (4, None)]


def test_vocabulary_holds_the_most_frequent_words_that_fit(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), n) for i, n in enumerate([9000, 700, 50, 50, 3, 1, 1, 1])], "word binary, n long")
    found = lambda size: maxent_lm.most_frequent(counts, size)["n"].tolist()
    assert [found(n) for n in (0, 1, 3, 4, 6, 8)] == [[], [9000], [9000, 700], [9000, 700, 50, 50], [9000, 700, 50, 50, 3],
                                                      [9000, 700, 50, 50, 3, 1, 1, 1]]
    assert len(maxent_lm.most_frequent(counts.limit(0), 5)) == 0


def test_fast_merges_give_the_ids_of_the_tokenizer(data_root):
    encoder = packing.TextEncoder(packing.default_tokenizer())
    texts = pq.read_table(f"{data_root}/sf0.01/documents.parquet", columns=["text"])["text"].to_pylist()
    draw = random.Random(2)
    odd = ("a B 1 ' s é 漢 字 ß ½ ٣ \u0300 \U0001f600 . - <|endoftext|> 's 'LL "
           "\x00 \x7f \xad \u200b \ufeff").split(" ") + list(" \t\n\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e\u2003\u2028\u202f\u3000")
    texts += ["".join(draw.choices(odd, k=draw.randrange(30))) for _ in range(5000)]
    texts += ["x" * 100_000, " " * 100_000, "\n" * 100_000 + "a", "ab1." * 50_000]
    wanted, found = encoder.encode_as_is(texts), encoder.encode(texts)
    assert encoder.merges and [t[:80] for t, a, b in zip(texts, wanted, found) if a != b] == []


def test_different_words_are_no_repeats_in_a_very_long_text(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(6_000_000)), lambda i: i.cast("string"))
    docs = spark.range(1).select(F.lit(1).alias("doc_id"), F.array_join(numbers, " ").alias("text"))
    assert [tuple(r) for r in quality_rules.measure(docs).select("n_words", "n_repeat_words").collect()] == [(6_000_000, 0)]


def test_pipeline_drops_bad_texts_that_pass_the_rules(spark, data_root):
    import corpus_pipeline

    data = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    ruled = corpus_pipeline.keep_by_rules(spark, docs, data)
    labels = spark.read.parquet(f"{data}/labels.parquet")
    # Bad texts as long as good ones, put behind the rules as if they had passed.
    bad = docs.join(labels.filter("quality = 0"), "doc_id", "left_semi")
    good = ruled.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    share = lambda rows: corpus_pipeline.keep_by_quality(spark, rows, data).count() / rows.count()
    assert share(bad) < 0.2 and share(good) > 0.97
