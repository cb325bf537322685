"""Find stretches of text that repeat with a fixed period, and collapse them.

A run is a longest stretch of consecutive words in which every word equals the one
``period`` words earlier, for the smallest such period, with at least ``MIN_WORDS``
words and ``MIN_TIMES`` periods. Broken crawls and looping generators leave such
runs ("read more read more read more ...").

The search goes through the words once. Equal words at distance ``lag`` lie on one
diagonal; each word's earlier occurrences open or lengthen the diagonals of their
lags, and one that ends long enough is a run. Long runs cross a grid: a diagonal of
some lag must hold three lags of words, so it also holds a position divisible by the
largest power of two within the lag. Only there are diagonals opened, which keeps the
work near n log n where common words would give n squared pairs.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WORD = re.compile("[^\\x20\\x09-\\x0D]+")
MIN_WORDS, MIN_TIMES = 6, 4


def alike(codes: list[int], a: int, b: int) -> int:
    """How many of the words from ``a`` on equal those from ``b`` on, ``b`` being the later place."""
    known, ahead, room = 0, 1, len(codes) - b
    while ahead <= room and codes[a + known:a + ahead] == codes[b + known:b + ahead]:
        known, ahead = ahead, 2 * ahead
    ahead = min(ahead, room + 1)
    while ahead - known > 1:  # they differ somewhere before ahead
        middle = (known + ahead) // 2
        if codes[a + known:a + middle] == codes[b + known:b + middle]:
            known = middle
        else:
            ahead = middle
    return known


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    code: dict = {}
    codes = [code.setdefault(word, len(code)) for word in words]
    backwards = codes[::-1]
    n = len(codes)
    seen: list[list[int]] = [[] for _ in code]
    periods: dict[tuple[int, int], int] = {}  # start and end of a run: its period
    ended: dict[int, int] = {}  # lag: where its last diagonal ended
    around: list[tuple[int, int, int]] = []  # runs that reach beyond the current word: start, end, period
    for i, word in enumerate(codes):
        longest = min(2 * (i & -i) - 1, n // MIN_TIMES)
        for at in reversed(seen[word]):
            lag = i - at
            if lag > longest:
                break
            if ended.get(lag, 0) > i:
                continue
            first, end = i, i + 1
            for start, stop, period in around:
                if lag % period == 0 and start + lag <= i < stop:  # all of the run matches at this lag
                    first, end = min(first, start + lag), max(end, stop)
            first -= alike(backwards, n - first, n - first + lag)
            end += alike(codes, end - lag, end)
            ended[lag] = end
            span = (first - lag, end)
            # Multiples of a run's period have the same span; the period itself comes first.
            if end - span[0] >= max(MIN_WORDS, MIN_TIMES * lag) and span not in periods:
                periods[span] = lag
                around = [*(run for run in around if run[1] > i), (*span, lag)]
        seen[word].append(i)
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def kept_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that any run holds after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def collapse(text: Column) -> Column:
    """A struct of the text's ``runs`` and of its ``collapsed`` words without the repeats, joined by single spaces."""

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words in (WORD.findall(t or "") for t in texts):
            runs = find_runs(words)
            rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], " ".join(kept_words(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search(text)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, its ``runs`` and the ``collapsed`` text.

    Whole texts are searched. Null, empty and blank texts have no runs and an empty
    text; repeated rows are each reported. Other columns of ``docs`` are not read.
    """
    return docs.select(F.col(key).alias("doc_id"), collapse(F.col(text)).alias("found")).select("doc_id", "found.*")
