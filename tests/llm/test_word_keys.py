"""Words split in numpy against a plain regular expression, and phrases whose hashes are equal."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from frostline.llm import collocations, word_keys


def test_words_equal_a_plain_split(monkeypatch):
    monkeypatch.setattr(word_keys, "PART", 64)
    monkeypatch.setattr(word_keys, "SLICE", 1_000)
    pick = random.Random(3)
    texts = ["".join(pick.choice(["a", "B", "b", "é", "漢", "\U0001f600", " ", "\t", ".", "\n", "\r"]) for _ in range(pick.randrange(90)))
             for _ in range(300)] + [None, "", "x" * 2_000, " ", "end"]
    found, keys = [], {}
    for begin, _, words in word_keys.Splitter(b" \t", b".\n\r").split(pa.array(["cut off", *texts])[1:]):
        text = words.text.tobytes()
        for start, length, key, piece, owner in zip(words.start, words.length, words.key, words.piece, words.owner):
            word = text[start:start + length].decode()
            found.append((begin + owner, (begin, piece), word))
            assert keys.setdefault(word, key) == key
    expected = [(i, (i, j), w) for i, t in enumerate(texts) for j, p in enumerate(re.split("[.\n\r]", (t or "").replace("B", "b")))
                for w in re.findall("[^ \t]+", p)]
    assert [(i, w) for i, _, w in found] == [(i, w) for i, _, w in expected]
    joined = lambda rows: [a[1] == b[1] for a, b in zip(rows, rows[1:])]
    assert joined(found) == joined(expected)
    assert len(set(keys.values())) == len(keys)


def test_phrases_with_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(collocations, "MIX", np.uint64(0))
    phrases = np.random.default_rng(1).integers(0, 5, (3, 500)).astype(np.uint32)
    merged, counts, hashes = collocations._merge(phrases, np.ones(500, np.int64))
    assert set(hashes.tolist()) == {0}
    assert dict(zip(map(tuple, merged.T.tolist()), counts.tolist())) == Counter(map(tuple, phrases.T.tolist()))
