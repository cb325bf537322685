"""Runs of periodic words against a check of every period at every place."""

from __future__ import annotations

import time

from hypothesis import given, settings, strategies as st

from frostline.llm import periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


blocks = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)).map(lambda x: x[0] * x[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(blocks, max_size=8).map(lambda parts: sum(parts, [])), st.integers(1, 5))
def test_runs_equal_those_of_every_period(words, times):
    assert periodic_runs.find_runs(words) == every_run(words)
    assert periodic_runs.find_runs(words * times) == every_run(words * times)


@given(st.lists(blocks, max_size=8).map(lambda parts: sum(parts, [])))
def test_collapsing_drops_what_a_run_repeats(words):
    runs = every_run(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    assert periodic_runs.kept_words(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_long_texts_of_few_words_take_no_quadratic_time():
    for words in (["a"] * 300_000, (["a"] * 500 + ["b"]) * 100, ["a", "a", "b"] * 100_000):
        began = time.time()
        start, length, _ = max(periodic_runs.find_runs(words), key=lambda run: run[1])
        assert (start, length) == (0, len(words)) and time.time() - began < 30


def test_table_with_odd_rows_and_clashing_names(spark):
    loop = "Say it. " + "read more " * 5 + "end"
    rows = [(1, None, 1), (1, " \n", 1), (2, loop, 1), (2, loop, 1), (None, "one\ttwo", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(docs).collect()]
    looped = (2, [(2, 10, 2)], "Say it. read more end")
    assert sorted(found, key=str) == sorted([(1, [], ""), (1, [], ""), looped, looped, (None, [], "one two")], key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
