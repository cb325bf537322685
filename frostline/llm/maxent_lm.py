"""Language-model scores from a hashed maximum-entropy model.

A word's probability is factored into that of its class and that of the word in
its class. The most frequent words are classes of their own; the others are
grouped by their endings, which tell languages and word forms apart and give
unseen words a class too. A softmax over the classes takes hashed features of
the text before the word: the last word (a bigram), its class and the word
before it (a skip). Its weights start at zero and are trained by distributed
gradient updates, each over one fold of the documents; word counts come from all
training documents. Only the most frequent words, a fixed number, are sent to
every task; the counts of all others are joined in Spark. Features hash the
words themselves, so that rare words are context like all others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostline.llm.text import SPACES, load
from frostline.llm.word_keys import Splitter
from frostline.session import materialize

CLASSES, SINGLES, ROWS, BLOCKS = 64, 24, 8192, 16
END = b" "  # no word holds a space
CHUNK = 1 << 18  # bytes of text in one numpy batch
PART = 8_000  # tokens whose class probabilities are computed at a time, so that they stay in the processor's cache
SPLITTER = Splitter(spaces=SPACES.encode(), ends=b"")


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, split at ASCII white space, as UTF-8."""
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs: ``word``, ``n``. ``docs`` has one column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                found.update(tokens(text))
            found[END] += len(batch)
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words with their counts and classes, and how endings map to classes."""

    words: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    endings: list[bytes]  # the reversed words at which the next class begins

    @classmethod
    def of(cls, words: list[bytes], counts: np.ndarray) -> Vocabulary:
        """``words`` come in descending order of ``counts``."""
        classes = np.arange(len(words))
        rest = sorted(range(min(SINGLES, len(words)), len(words)), key=lambda i: words[i][::-1])
        mass = np.cumsum(counts[rest]) if rest else np.array([])
        groups = CLASSES - SINGLES
        cuts = np.searchsorted(mass, [mass[-1] * k / groups for k in range(1, groups)]) if rest else []
        endings = [words[rest[i]][::-1] for i in cuts]
        made = cls(words, counts, classes, endings)
        classes[rest] = [made.class_by_ending(words[i]) for i in rest]
        return made

    def class_by_ending(self, word: bytes) -> int:
        return SINGLES + bisect_right(self.endings, word[::-1])

    def index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the words in ascending order, with their numbers and CRC-32; the last row stands for no word."""
        split = [(words.key, words.owner + begin) for begin, _, words in SPLITTER.split(pa.array(self.words, pa.binary()))]
        keys, ids = map(np.concatenate, zip(*split, (np.array([2**64 - 1], np.uint64), np.array([-1]))))
        order = np.argsort(keys, kind="stable")
        hashes = np.array([*map(zlib.crc32, self.words), 0], np.int64)
        return keys[order], ids[order], hashes[ids[order]]

    def end(self) -> int:
        """Number of the token that ends each text."""
        return self.words.index(END) if END in self.words else len(self.words) + self.class_by_ending(END)


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    weights: np.ndarray  # ROWS x CLASSES
    class_tokens: np.ndarray  # training tokens of each class
    class_words: np.ndarray  # distinct words of each class
    train_tokens: int
    train_words: int


def features(hashes: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Feature rows of each token: bias, class of the last word, and hashed last word and skip.

    The class tells something about last words too rare to have been learnt.
    ``hashes`` are the words' CRC-32, ``starts`` marks first tokens.
    """
    none = 1 << 32  # above every CRC-32
    last = np.concatenate([[none], hashes[:-1]])
    last[starts] = none
    skip = np.concatenate([[none], last[:-1]])
    skip[starts] = none + 1
    mixed = [(x.astype(np.uint64) + np.uint64(1)) * np.uint64(m) for x, m in
             ((last, 0x9E3779B97F4A7C15), (skip, 0xC2B2AE3D27D4EB4F))]
    before = np.concatenate([[CLASSES], classes[:-1]])
    before[starts] = CLASSES
    own = CLASSES + 2  # rows of the bias, the classes and the start
    return np.stack([np.zeros(len(hashes), np.int64), 1 + before,
                     *[own + ((x >> np.uint64(33)) % np.uint64(ROWS - own)).astype(np.int64) for x in mixed]])


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes. Weights are bounded by the few training steps, so the powers cannot overflow."""
    powers = np.take(weights, rows[1], axis=0)
    for row in rows[2:]:
        powers += np.take(weights, row, axis=0)
    powers += weights[0]
    np.exp(powers, out=powers)
    powers /= (powers @ np.ones(CLASSES, powers.dtype))[:, None]
    return powers


def _chunks(texts: pd.Series, vocabulary: Vocabulary, index: tuple) -> Iterator[tuple]:
    """(first text, number of texts, ids, classes, feature rows, text numbers, rare words) for about CHUNK bytes at a time.

    A text longer than that is still one chunk, so that its history is whole. A word outside
    the vocabulary has the vocabulary's size plus its class as id, and is listed with its text.
    """
    classes = np.concatenate([vocabulary.classes, np.arange(CLASSES)])
    size, end, (keys, numbers, crcs) = len(vocabulary.words), vocabulary.end(), index
    for begin, stop, words in SPLITTER.split(pa.array(texts, pa.large_string(), from_pandas=True), CHUNK):
        at = np.searchsorted(keys, words.key)
        found, hashed = np.where(keys[at] == words.key, numbers[at], -1), crcs[at]
        missing, text = np.flatnonzero(found < 0), words.text.tobytes()
        first = words.start[missing]
        rare = [text[a:b] for a, b in zip(first.tolist(), (first + words.length[missing]).tolist())]
        found[missing] = [size + vocabulary.class_by_ending(w) for w in rare]
        hashed[missing] = list(map(zlib.crc32, rare))
        listed = [*zip(words.owner[missing].tolist(), rare), *((i, END) for i in range(stop - begin) if end >= size)]

        lengths = np.bincount(words.owner, minlength=stop - begin) + 1
        ids, hashes = np.full(lengths.sum(), end), np.full(lengths.sum(), zlib.crc32(END))
        place = np.arange(len(found)) + words.owner  # each text before has one end
        ids[place], hashes[place] = found, hashed
        yield (begin, stop - begin, ids, classes[ids], features(hashes, classes[ids], np.cumsum(lengths) - lengths),
               np.repeat(np.arange(stop - begin), lengths), listed)


def _parts(rows: np.ndarray) -> Iterator[slice]:
    return (slice(i, i + PART) for i in range(0, rows.shape[1], PART))


def sums_by_row(rows: np.ndarray, chances: np.ndarray, together: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature rows and the sums of ``chances`` over the tokens of each.

    The first tokens of all rows are added up in one step, then the second ones, and
    so on; what frequent rows have beyond ``together`` tokens is summed row by row.
    """
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # short numbers sort fastest
    placed = rows[order]
    first = np.flatnonzero(np.diff(placed, prepend=-1))
    length = np.diff(first, append=len(placed))
    longest = np.argsort(-length, kind="stable")
    first, length = first[longest], length[longest]
    sums = np.take(chances, order[first], axis=0)
    for turn in range(1, together):
        more = first[:np.searchsorted(-length, -turn)]  # rows with more than ``turn`` tokens
        sums[:len(more)] += np.take(chances, order[more + turn], axis=0)
    ones = np.ones(len(rows), chances.dtype)
    for i in range(np.searchsorted(-length, -together)):
        rest = order[first[i] + together:first[i] + length[i]]
        sums[i] += ones[:len(rest)] @ np.take(chances, rest, axis=0)
    return placed[first], sums


def gradient(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed and expected class counts of each feature row over ``docs``, summed in Spark.

    While only the bias has weights, all tokens have the same chances, and what is
    expected follows from how often each row was observed.
    """
    trained = bool(weights[1:].any())
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, weights = shared.value
        index, total = vocabulary.index(), np.zeros((2, ROWS, CLASSES), np.float32)
        for batch in batches:
            for _, _, _, classes, every, _, _ in _chunks(batch["text"], vocabulary, index):
                for row in every:
                    np.add.at(total[0].reshape(-1), row * CLASSES + classes, np.float32(1))
                for part in _parts(every) if trained else ():
                    rows, chances = every[:, part], class_probabilities(weights, every[:, part])
                    total[1, 0] += chances.sum(axis=0)
                    for row in rows[1:]:
                        found, sums = sums_by_row(row, chances)
                        total[1, found] += sums
        if total.any():
            blocks = total.reshape(2, BLOCKS, -1).transpose(1, 0, 2)
            yield pd.DataFrame({"block": range(BLOCKS), "sums": [b.tobytes() for b in blocks]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["sums"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(data, np.float32).astype(np.float64)
        yield pd.DataFrame({"block": list(sums), "sums": [x.tobytes() for x in sums.values()]})

    kind = "block int, sums binary"
    rows = docs.mapInPandas(partial, kind).repartition(BLOCKS, "block").mapInPandas(add, kind).collect()
    total = np.zeros((BLOCKS, 2, ROWS * CLASSES // BLOCKS))
    for row in rows:
        total[row["block"]] = np.frombuffer(row["sums"]).reshape(2, -1)
    shared.unpersist()
    observed, expected = total.transpose(1, 0, 2).reshape(2, ROWS, CLASSES)
    if not trained:
        alike = np.exp(weights[0].astype(np.float64))
        expected = observed.sum(axis=1, keepdims=True) * (alike / alike.sum())
    return observed, expected


def most_frequent(counts: DataFrame, size: int) -> pd.DataFrame:
    """At most ``size`` of the most frequent words, in descending order of their counts.

    Words are cut off at a count, found from how many words have which order of
    magnitude. That table is short whatever the corpus, and no task or driver
    gets more than ``size`` words. Words about as frequent as the cut are all
    taken or all left out.
    """
    step = F.floor(F.log("n") * 100).alias("step")  # steps of one percent
    room, least = size, None
    for row in counts.groupBy(step).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        room -= row["words"]
        if room < 0:
            break
        least = row["n"]
    top = counts.filter(F.col("n") >= least) if least else counts.limit(0)
    return top.toPandas().sort_values(["n", "word"], ascending=[False, True])


def fit(docs: DataFrame, counts: DataFrame, folds: int = 4, vocabulary_size: int = 200_000, seed: int = 5) -> Model:
    """Train on ``docs`` (columns ``key`` and ``text``) with the ``counts`` of all their words.

    Each of ``folds`` updates reads another part of the documents, so that
    together they read every one. An update is scaled by what each feature was
    expected to count, which lets rare and frequent features learn alike.
    """
    top = most_frequent(counts, vocabulary_size)
    vocabulary = Vocabulary.of([bytes(w) for w in top["word"]], top["n"].to_numpy(dtype=np.int64))
    single = {word: int(c) for word, c in zip(vocabulary.words[:SINGLES], vocabulary.classes)}
    endings = replace(vocabulary, words=[], counts=np.array([]), classes=np.array([]))

    @F.pandas_udf("int")
    def class_of(words: pd.Series) -> pd.Series:
        return pd.Series([single[w] if w in single else endings.class_by_ending(w) for w in map(bytes, words)], dtype="int32")

    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy(class_of("word").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_tokens[row["c"]], class_words[row["c"]] = row["n"], row["words"]
    weights = np.zeros((ROWS, CLASSES), np.float32)
    weights[0] = np.log((class_tokens + 1) / (class_tokens.sum() + CLASSES))
    fold = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(folds))
    for turn in range(folds):
        observed, expected = gradient(docs.filter(fold == turn).select("text"), vocabulary, weights)
        step = (observed - expected) / (np.maximum(observed, expected) + 5)
        weights = (weights + np.clip(step, -1, 1) * (1.0 if turn < folds - 1 else 0.5)).astype(np.float32)
    return Model(vocabulary, weights, class_tokens, class_words, int(class_tokens.sum()), int(class_words.sum()))


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Scores of ``docs`` (columns ``key`` and ``text``), one row per row.

    Returns ``key``, ``n_tokens``, ``n_known``, ``base_score`` (each word by its
    smoothed frequency alone) and ``score``, both log10 probabilities.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["key"].dataType.simpleString()

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        vocabulary, size = model.vocabulary, len(model.vocabulary.words)
        index = vocabulary.index()
        seen = np.concatenate([np.log10(vocabulary.counts + 1), np.zeros(CLASSES)])
        in_class = np.log10(model.class_tokens + model.class_words + 1)
        base = np.log10(model.train_tokens + model.train_words + 1)
        for batch in batches:
            for begin, texts, ids, classes, every, owner, listed in _chunks(batch["text"], vocabulary, index):
                chance = np.empty(len(ids))
                for part in _parts(every):
                    found = class_probabilities(model.weights, every[:, part])
                    chance[part] = np.log10(np.maximum(found[np.arange(len(found)), classes[part]], 1e-30))
                total = lambda x: np.bincount(owner, x, texts)
                known, count = total(ids < size), total(np.ones(len(ids)))
                counted = total(seen[ids])
                rare: list[Counter] = [Counter() for _ in range(texts)]
                for text, word in listed:
                    rare[text][word] += 1
                part = batch.iloc[begin:begin + texts]
                yield pd.DataFrame({
                    "row": part["row"].to_numpy(), "key": part["key"].to_numpy(), "n_tokens": count.astype(np.int64),
                    "n_known": known.astype(np.int64), "base_score": counted - count * base,
                    "score": counted + total(chance - in_class[classes]),
                    "rare": [[{"word": w, "times": n} for w, n in r.items()] for r in rare]})

    rows = docs.select("key", "text", F.monotonically_increasing_id().alias("row")).mapInPandas(
        of_batches, f"row long, key {kind}, n_tokens long, n_known long, base_score double, score double, "
                    "rare array<struct<word: binary, times: long>>")
    rows = materialize(rows)
    words = rows.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.times")
    more = words.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("counted"))
    extra = lambda c: F.coalesce(F.col(c), F.lit(0))
    return rows.drop("rare").join(more, "row", "left").select(
        "key", "n_tokens", (F.col("n_known") + extra("known")).alias("n_known"),
        (F.col("base_score") + extra("counted")).alias("base_score"), (F.col("score") + extra("counted")).alias("score"))


def score_collection(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Null and empty texts have one token, their end. Repeated rows are scored
    each; without training rows every token has probability one as a word and
    the classes are equally likely.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), held_out.alias("held_out"))
    training = rows.filter(~F.col("held_out")).select("key", "text")
    counts = materialize(word_counts(training.select("text")))
    model = fit(training, counts)
    return score(rows.select("key", "text"), model, counts).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven."""
    held = lambda key: F.crc32(key.cast("string").cast("binary")) % 7 == 2
    scores = score_collection(load(spark, data_dir, "documents"), held(F.col("doc_id")))
    return scores.select(F.col("key").alias("doc_id"), held(F.col("key")).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
