"""Rule-based document filter: a threshold table compiled into Spark expressions.

Every measure is a built-in expression over the text, so the whole filter is a
chain of projections on the scan: no shuffle, no user function, and work in
proportion to the text. Null and blank texts have no words and fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostline.functions.frames import computed_once
from frostline.llm.text import load, words

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in is that it for was on with as be by this are at from "
    "le la les de des du et un une en que qui est dans pour sur par au "
    "el los las del y una se con no su para es al lo "
    "der die das und von zu den mit sich auf ist im dem nicht ein eine"
).split()

# (measure, least, most); None leaves a side open. A document is kept when
# every measure lies within its bounds.
THRESHOLDS = (
    ("mean_word_length", 2.0, 12.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
)


def _repeat_words(frame: DataFrame, keep: list[str]) -> DataFrame:
    """Add n_repeat_words: words inside three-word windows that occur twice or more.

    A window's 64-bit hash gives its upper bits and its position the lower ones
    (as many as the text's length needs), so one sort of plain numbers brings
    equal windows together: n log n in the length, whatever the text repeats.
    Windows with equal bits are then compared by their words.
    """
    window = lambda i: F.call_function(
        "shiftleft", F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
        F.col("_bits")).bitwiseOR(i)
    starts = F.when(F.col("n_words") >= 3, F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_words") - 3), window))
    frame = frame.withColumn("_bits", F.length(F.bin("n_words")))
    frame = frame.select(*keep, "_words", "_bits", F.sort_array(starts).alias("_sorted"))
    digest = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    same = lambda x, i: ((digest(x) == digest(F.get("_sorted", i - 1)))
                         | (digest(x) == digest(F.get("_sorted", i + 1))))
    frame = frame.select(*keep, "_words", "_bits", F.filter("_sorted", same).alias("_same"))
    place = lambda x: x - F.call_function("shiftleft", digest(x), F.col("_bits"))
    frame = frame.select(*keep, "_words", F.transform("_same", place).alias("_places"))
    spelled = lambda at: F.struct(F.struct(*[F.get("_words", at + k) for k in range(3)]).alias("words"), at.alias("at"))
    frame = frame.select(*keep, F.sort_array(F.transform("_places", spelled)).alias("_spelled"))
    equal = lambda x, i: ((x["words"] == F.get("_spelled", i - 1)["words"]) | (x["words"] == F.get("_spelled", i + 1)["words"]))
    frame = frame.select(*keep, F.sort_array(F.transform(F.filter("_spelled", equal), lambda x: x["at"])).alias("_repeats"))
    # A repeated window adds its words up to the start of the next repeated one.
    fresh = F.transform("_repeats", lambda at, i: F.least(F.lit(3).cast("long"), F.get("_repeats", i + 1) - at))
    total = F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x)
    return frame.select(*keep, F.coalesce(total, F.lit(0)).alias("n_repeat_words"))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key and the measures the rules may bound."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    frame = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("_text"),
                        words(F.col(text)).alias("_words"), lines.alias("_lines"))
    size = lambda c: F.greatest(F.size(c), F.lit(0)).cast("long")
    frame = frame.select(
        "doc_id", "_words",
        size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("_text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        size("_lines").alias("n_lines"),
        (size("_lines") - size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))
    counts = [c for c in frame.columns if c != "_words"]
    frame = _repeat_words(frame, counts)
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    frame = frame.withColumns({
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
    })
    return computed_once(frame)


def compile_rules(thresholds=THRESHOLDS) -> Column:
    """The threshold table as one boolean expression over the measures."""
    bounds = [F.col(name) >= least for name, least, _ in thresholds if least is not None]
    bounds += [F.col(name) <= most for name, _, most in thresholds if most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", thresholds=THRESHOLDS,
          min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures plus ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measure(docs, key, text)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds)))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the rules, with the measures behind each verdict."""
    return judge(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "mean_word_length", "symbol_ratio", "stop_word_ratio",
        "duplicate_line_ratio")
