"""Quality classifier that asks which dictionary compresses a text better.

One zstandard dictionary is built from good labelled text and one from bad. A
text is compressed with each, piece by piece so that the dictionaries matter
throughout. The difference of the two sizes per byte of text is calibrated by a
logistic curve fitted on other labelled rows, which makes it the probability
that the text is good. Text that repeats itself shrinks to little with either
dictionary and shows no difference, so the curve also takes into account how
much further than a usual good text it shrinks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostline.llm.text import load

PIECE = 2000  # characters compressed at a time
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    usual: float  # compressed size per byte of a usual good text
    weights: tuple[float, float, float]  # of the difference, of unusual shrinking, and a constant

    def probability(self, sizes: np.ndarray) -> np.ndarray:
        logit = _inputs(sizes, self.usual) @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"\n".join(pieces)[-size:].ljust(8)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _sizes(texts: Iterable[str | None], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes of each text, and its compressed size by the good and by the bad dictionary."""
    sizes = []
    for text in texts:
        text = text or ""
        pieces = [text[i:i + PIECE].encode() for i in range(0, len(text), PIECE)]
        sizes.append((sum(map(len, pieces)), sum(len(good.compress(p)) for p in pieces),
                      sum(len(bad.compress(p)) for p in pieces)))
    return np.array(sizes, float).reshape(-1, 3)


def _inputs(sizes: np.ndarray, usual: float) -> np.ndarray:
    """The curve's inputs: what the good dictionary saves per byte, unusual shrinking, and one."""
    whole, by_good, by_bad = sizes.T
    length = np.maximum(whole, 1)
    shrinking = np.where(whole > 0, np.minimum(np.log(np.maximum(by_good, 1) / length / usual), 0), 0)
    return np.column_stack([(by_bad - by_good) / length, shrinking, np.ones(len(sizes))])


def _logistic(inputs: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton steps with a weak prior."""
    weights, prior = np.zeros(inputs.shape[1]), 1e-4
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + prior * np.eye(len(weights)),
                               inputs.T @ (y - p) - prior * weights)
        weights = weights + np.clip(step, -50, 50)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality", sample_rows: int = 12_000, pieces: int = 3_000,
        dictionary_bytes: int = 112_640) -> CompressionModel:
    """Learn from at most ``sample_rows`` labelled rows, drawn by a hash of the key.

    Half of them give up to ``pieces`` text pieces per class for the
    dictionaries, the other half fits the curve. Rows without a label or with
    no text are not used. With one class only, every text gets that class.
    """
    drawn = F.xxhash64(F.col("_key"), F.lit(3))
    sample = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
              .filter("_label is not null and _key is not null").orderBy(drawn, "_key").limit(sample_rows)
              .withColumn("_fit", drawn % 2 == 0))
    # The sample is bounded by sample_rows, so the documents need no shuffle.
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(sample), "_key").filter("length(_text) > 0"))
    starts = F.sequence(F.lit(1), F.length("_text"), F.lit(PIECE))
    cut = rows.filter(~F.col("_fit")).select("_key", "_label", F.posexplode(
        F.transform(starts, lambda at: F.substring("_text", at, F.lit(PIECE)))).alias("at", "piece"))
    by_class = {
        good: [r[0].encode() for r in cut.filter(F.col("_label") == good)
               .orderBy(F.xxhash64("_key", "at"), "piece").select("piece").limit(pieces).collect()]
        for good in (0, 1)}
    good, bad = (_dictionary(by_class[k], dictionary_bytes) for k in (1, 0))

    @F.pandas_udf("array<double>")
    def sizes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        on_good, on_bad = _compressor(good), _compressor(bad)
        for texts in batches:
            yield pd.Series(_sizes(texts, on_good, on_bad).tolist())

    points = rows.filter("_fit").select("_label", sizes_of("_text").alias("sizes")).toPandas()
    if points["_label"].nunique() < 2:
        share = points["_label"].mean() if len(points) else 0.5
        return CompressionModel(good, bad, 1.0, (0.0, 0.0, float(np.clip((share - 0.5) * 20, -10, 10))))
    sizes, label = np.array(points["sizes"].tolist()), points["_label"].to_numpy(dtype=float)
    usual = float(np.median((sizes[:, 1] / sizes[:, 0])[label == 1]))
    return CompressionModel(good, bad, usual, tuple(_logistic(_inputs(sizes, usual), label).tolist()))


def score(text: Column, model: CompressionModel) -> Column:
    """Probability, 0 to 1, that a text is good. Null and empty texts get the curve's constant."""

    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        on_good, on_bad = _compressor(model.good), _compressor(model.bad)
        for texts in batches:
            yield pd.Series(model.probability(_sizes(texts, on_good, on_bad)))

    return of_batch(text)


def held_out(key: Column, folds: int = 5) -> Column:
    """True for the rows kept from training: the key's CRC-32 divides by ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on four of five labelled rows."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
