"""Fingerprints bit by bit, and their groups against all pairs, with and without crowded keys."""

from __future__ import annotations

import random

import pytest
import xxhash

from frostline.llm import simhash
from frostline.llm.components import components


def groups_of_all_pairs(prints, max_bits):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_groups_equal_all_pairs(spark, max_bits):
    draw, prints = random.Random(max_bits), [5, -7]
    for _ in range(250):
        near = draw.choice(prints) & (2**64 - 1)
        for _ in range(draw.choice([1, 2, 3, 4, 9])):
            near ^= 1 << draw.randrange(64)
        prints.append(near - 2**64 if near >> 63 else near)
    want = groups_of_all_pairs(sorted(set(prints)), max_bits)
    frame = spark.createDataFrame([(p,) for p in want], "print long")
    for crowd in (64, 2):
        edges = simhash.link(frame, max_bits, crowd)
        assert all(((e.a ^ e.b) & (2**64 - 1)).bit_count() <= max_bits for e in edges.collect())
        got = {r["node"]: r["root"] for r in components(edges).collect()}
        assert {p: got.get(p, p) for p in want} == want


def test_fingerprint_bits_are_the_majority_of_the_shingles():
    draw = random.Random(9)
    for text in ["", " \t\n", None, "One", "one TWO", "É é Ü"] + [" ".join(draw.choices("abcDEF", k=n)) for n in (3, 4, 9, 200)]:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text, 3) & (2**64 - 1) == want
