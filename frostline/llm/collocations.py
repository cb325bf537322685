"""Mine the phrases whose words keep each other's company: two to four words per language.

A phrase cannot be more frequent than its words. Words are counted first, and those
that are frequent enough are numbered. Phrases are then counted as rows of these numbers:
each task counts its own texts' phrases, packs them by hash into buckets, and Spark brings
each bucket's counts together. A word takes four bytes there, however long it is, so that
what is moved stays in proportion to the texts, also where most phrases are rare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from frostline.llm.text import load
from frostline.llm.word_keys import MIX, Splitter, Words
from frostline.session import materialize

LONGEST = 4
SCALE = 2_000_000
BUCKET = 1_000_000  # words of text for each bucket of phrases
HELD = 1_500_000  # words whose phrases a task counts at a time
SPLITTER = Splitter(spaces=b" \t", ends=b".,;:!?\n\x0b\x0c\r")


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray]]:
    """Languages of some texts, their words, and keys that tell apart equal words of different languages."""
    for batch in batches:
        for begin, end, words in SPLITTER.split(batch["text"]):
            langs = batch["lang"].slice(begin, end - begin)
            coded = langs.dictionary_encode()
            salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()], np.uint64)
            yield langs, words, (words.key + salts[coded.indices.to_numpy()][words.owner]) * MIX


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang``, ``word``, its ``key`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, keys in _split(batches):
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            text, start = words.text.tobytes(), words.start[at]
            yield pa.record_batch({
                "lang": langs.take(pa.array(words.owner[at])),
                "word": pa.array([text[a:b] for a, b in zip(start.tolist(), (start + words.length[at]).tolist())], pa.binary()),
                "key": found.view(np.int64), "n": n.astype(np.int64)})

    counts = docs.mapInArrow(count, "lang string, word binary, key long, n long")
    return counts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).withColumn("word", F.col("word").cast("string"))


def _merge(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct columns of ``phrases`` in the order of their hashes, with their summed counts and hashes."""
    hashes = phrases[0].astype(np.uint64)
    for row in phrases[1:]:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX + row
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    order = np.argsort(hashes)
    for again in (False, True):
        placed, ranked = phrases[:, order], hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = (placed[:, 1:] != placed[:, :-1]).any(axis=0)
        if again or not (new[1:] & (ranked[1:] == ranked[:-1])).any():
            break
        order = np.lexsort([*phrases, hashes])  # different phrases share a hash
    first = np.flatnonzero(new)
    sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return placed[:, first], sums, ranked[first]


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then the next ones: most high bytes are zero and compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").reshape(-1).view(np.uint8).reshape(-1, 4).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """How often each phrase of up to four words occurs, if ``least`` times or more.

    ``docs`` has the columns ``lang`` and ``text``, without nulls. Columns: ``lang``,
    ``size``, ``phrase`` (an array) and ``count``; the row of size 0 counts all words
    of the language. The words that occur ``least`` times are sent to every task.
    """
    words = materialize(word_counts(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("count"))
    frequent = words.filter(F.col("n") >= least)
    table = frequent.toArrow().combine_chunks().sort_by([("n", "descending"), ("key", "ascending")])
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    spark = docs.sparkSession
    numbered = spark.sparkContext.broadcast((keys[order], order.astype(np.uint32)))
    named = spark.sparkContext.broadcast(table.select(["lang", "word"]))
    bits = max(0, int((totals.agg(F.sum("count")).first()[0] or 0) // BUCKET).bit_length())

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Counted phrases of the ``held`` words: numbers, and whether a word follows on the one before."""
        numbers, follows = map(np.concatenate, zip(*held))
        whole = np.ones(len(numbers), bool)
        for size in range(2, LONGEST + 1):
            whole = whole[:-1] & follows[size - 1:]
            at = np.flatnonzero(whole)
            phrases, counts, hashes = _merge(np.stack([numbers[at + i] for i in range(size)]), np.ones(len(at), np.int64))
            buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
            cuts = [*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(buckets)]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.record_batch({
                "bucket": pa.array(buckets[cuts[:-1]], pa.int32()), "size": pa.array([size] * len(spans), pa.int32()),
                "phrases": pa.array([_planes(phrases[:, a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([_planes(counts[a:b]) for a, b in spans], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, order = numbered.value
        held, size = [], 0
        for _, words, found in _split(batches) if len(keys) else ():
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            known = keys[at] == found
            follows = np.diff(words.piece, prepend=-1) == 0
            follows[1:] &= known[:-1]
            held.append((order[at], follows & known))
            size += len(found)
            if size >= HELD:
                yield from pack(held)
                held, size = [], 0
        if size:
            yield from pack(held)

    def add(group: pa.Table) -> pa.Table:
        langs, names = (named.value[c].combine_chunks() for c in ("lang", "word"))
        found = []
        for size in range(2, LONGEST + 1):
            rows = [(p, c) for s, p, c in zip(*(group[c].to_pylist() for c in ("size", "phrases", "counts"))) if s == size]
            if rows:
                phrases, counts, _ = _merge(np.concatenate([_numbers(p).reshape(size, -1) for p, _ in rows], axis=1),
                                            np.concatenate([_numbers(c) for _, c in rows]).astype(np.int64))
                phrases, counts = phrases[:, counts >= least], counts[counts >= least]
                ends = pa.array(np.arange(len(counts) + 1) * size, pa.int32())
                found.append(pa.table({
                    "lang": langs.take(pa.array(phrases[0])), "size": pa.array([size] * len(counts), pa.int32()),
                    "phrase": pa.ListArray.from_arrays(ends, names.take(pa.array(phrases.T.reshape(-1)))), "count": counts}))
        return pa.concat_tables(found)

    packed = docs.mapInArrow(count, "bucket int, size int, phrases binary, counts binary").repartition(1 << bits, "bucket")
    longer = packed.groupBy("bucket").applyInArrow(add, "lang string, size int, phrase array<string>, count long")
    single = frequent.select("lang", F.lit(1).alias("size"), F.array("word").alias("phrase"), F.col("n").alias("count"))
    every = totals.select("lang", F.lit(0).alias("size"), F.array().cast("array<string>").alias("phrase"), "count")
    return longer.unionByName(single).unionByName(every)


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _weakest_cut(counts: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its lowest score: ``score``, ``k``, ``l`` and ``r``."""
    part = lambda side: counts.filter(F.col("size").between(1, LONGEST - 1)).select(
        "lang", F.col("phrase").alias(side), F.col("count").alias(side[0]))
    cuts = (counts.filter("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", F.slice("phrase", F.lit(1), F.col("k")))
            .withColumn("right", F.slice("phrase", F.col("k") + 1, F.col("size"))))
    known = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    score = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * _exact(F.col("count")), _exact(F.col("l")) + _exact(F.col("r")))
    return known.groupBy("lang", "phrase", F.col("count").alias("a")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")


def _largest_container(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of them as ``longer``."""
    spans = [(start, size, longer) for longer in range(3, LONGEST + 1) for size in range(2, longer)
             for start in range(1, longer - size + 2)]
    inner = F.array_compact(F.array(*[F.when(F.col("size") == longer, F.slice("phrase", start, size)) for start, size, longer in spans]))
    return counts.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "count").groupBy(
        "lang", "phrase").agg(F.max("count").alias("longer"))


def mine(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, contained_percent: int = 80,
         top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words keep together.

    A phrase that occurs ``least`` times or more is cut in two wherever possible; with
    ``a`` its own count and ``l`` and ``r`` those of its parts, the score is the lowest
    ``floor(SCALE * a / (l + r))``. A phrase is left out where one longer phrase accounts
    for ``contained_percent`` of its occurrences. Columns: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Null and blank texts hold no phrases, a null language is ``und``, repeated rows count
    as often as they occur, and equal scores are ordered by count, then by the phrase.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counts = materialize(phrase_counts(texts, least))
    totals = counts.filter("size = 0").select("lang", F.col("count").alias("n"))
    own = F.col("longer").isNull() | (100 * _exact(F.col("longer")) < contained_percent * _exact(F.col("a")))
    kept = (_weakest_cut(counts).join(_largest_container(counts), ["lang", "phrase"], "left").filter(own)
            .withColumn("phrase", F.array_join("phrase", " ")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language over all documents."""
    return mine(load(spark, data_dir, "documents"))
