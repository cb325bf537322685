"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table: the digest of each paragraph
is added to three cells. Subtracting two tables cancels what both versions
hold; cells left with one digest give it away, and removing it from its other
cells frees more, until all differing digests are known. A table too small for
the difference does not empty, and the comparison is made again with a larger one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

# A paragraph is a line; a longer one is cut at sentence ends, and at a fixed
# length where it has none, so that a local edit stays local.
PARAGRAPH = re.compile(r"[^\n.!?]{1,200}[\n.!?]*|[\n.!?]+")
CELLS = 12
ROWS = 256
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class Digests(NamedTuple):
    """Paragraph digests of many texts: all in a row, the text of each, and how many each text has."""
    digests: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


class Differing(NamedTuple):
    """Digests that one text of a pair lacks: the pair, the digest, and whether the first text has it."""
    owners: np.ndarray
    digests: np.ndarray
    in_first: np.ndarray


def paragraph_digests(texts: Sequence[str | None]) -> Digests:
    """One 64-bit digest per paragraph, with the number of the text it is from.

    A paragraph that repeats in its text gets a new digest for each turn.
    """
    digests, counts = [], []
    for text in texts:
        parts = PARAGRAPH.findall(text or "")
        turns: dict = {}
        if len(set(parts)) == len(parts):
            digests += map(xxhash.xxh64_intdigest, parts)
        else:
            for part in parts:
                turns[part] = turn = turns.get(part, -1) + 1
                digests.append(xxhash.xxh64_intdigest(part, turn))
        counts.append(len(parts))
    return Digests(np.array(digests, np.uint64), np.repeat(np.arange(len(counts)), counts), np.array(counts, np.int64))


def _mixed(digests: np.ndarray, turn: int) -> np.ndarray:
    x = digests * MIX[turn]
    return (x ^ (x >> np.uint64(32))) * MIX[(turn + 1) % 4]


def _add(table: np.ndarray, digests: np.ndarray, owners: np.ndarray, starts: np.ndarray, thirds: np.ndarray, by: int) -> None:
    """Add digests to (1) or remove them from (-1) the tables of their owners.

    ``table`` has rows for counts, digests and checks; owner i has three times
    ``thirds[i]`` cells from ``starts[i]``.
    """
    third, checks = thirds[owners], _mixed(digests, 3)
    for part in range(3):
        at = starts[owners] + part * third + ((_mixed(digests, part) >> np.uint64(20)) % third.astype(np.uint64)).astype(np.int64)
        np.add.at(table[0], at, np.uint64(by % 2**64))
        np.bitwise_xor.at(table[1], at, digests)
        np.bitwise_xor.at(table[2], at, checks)


def _peel(a: Digests, b: Digests, active: np.ndarray, thirds: np.ndarray) -> tuple[Differing, np.ndarray]:
    """Subtract the tables of ``active`` pairs of texts and take the differing digests out.

    Returns these digests, by their place in ``active``, and whether each pair's table emptied.
    """
    starts = 3 * np.concatenate([[0], np.cumsum(thirds)[:-1]])
    cell_owner = np.repeat(np.arange(len(active)), 3 * thirds)
    left = np.zeros((3, 3 * int(thirds.sum())), np.uint64)
    place = np.full(len(a.counts), -1)
    place[active] = np.arange(len(active))
    for side, by in ((a, 1), (b, -1)):
        mine = place[side.owners] >= 0
        _add(left, side.digests[mine], place[side.owners[mine]], starts, thirds, by)
    found = [Differing(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    while True:
        one = np.flatnonzero((left[0] == 1) | (left[0] == np.uint64(2**64 - 1)))
        one = one[_mixed(left[1, one], 3) == left[2, one]]
        # A digest may stand alone in several of its cells: take it once.
        _, first = np.unique(left[1, one] ^ _mixed(cell_owner[one].astype(np.uint64), 1), return_index=True)
        one = one[first]
        if not len(one):
            break
        digests, owners, plus = left[1, one].copy(), cell_owner[one], left[0, one] == 1
        found.append(Differing(owners, digests, plus))
        _add(left, digests[plus], owners[plus], starts, thirds, -1)
        _add(left, digests[~plus], owners[~plus], starts, thirds, 1)
    stuck = np.bincount(cell_owner[left.any(axis=0)], minlength=len(active)) > 0
    return Differing(*map(np.concatenate, zip(*found))), ~stuck


def differing(a: Digests, b: Digests) -> Differing:
    """The digests that only one text of each pair has.

    A pair's first table has cells for a difference of about half its digests;
    pairs whose table does not empty are compared again with twice the cells.
    """
    total = a.counts + b.counts
    active, share, found = np.arange(len(total)), 0.75, []
    while len(active) or not found:
        thirds = np.maximum(CELLS // 3, np.ceil(total[active] * share / 3).astype(np.int64))
        left, done = _peel(a, b, active, thirds)
        kept = done[left.owners]
        found.append(Differing(active[left.owners[kept]], left.digests[kept], left.in_first[kept]))
        active, share = active[~done], share * 2
    return Differing(*map(np.concatenate, zip(*found)))


def differences(a: Digests, b: Digests) -> np.ndarray:
    """How many digests each pair of texts does not share."""
    return np.bincount(differing(a, b).owners, minlength=len(a.counts))


def likeness(a: Digests, b: Digests, apart: np.ndarray) -> np.ndarray:
    """Shared digests over all digests of both texts, given how many they do not share; 1 for two empty texts."""
    total = a.counts + b.counts
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)


def _by_text(found: Differing, chosen: np.ndarray, texts: int) -> list[list[int]]:
    """The chosen digests of each text, in order, as signed numbers."""
    owners, digests = found.owners[chosen], found.digests[chosen].view(np.int64)
    digests = digests[np.lexsort((digests, owners))]
    return [x.tolist() for x in np.split(digests, np.cumsum(np.bincount(owners, minlength=texts))[:-1])]


def serialized(a: Digests) -> list[str]:
    """The smallest table of each text as hex: per cell 16 digits of digests, then 4 of count."""
    n = len(a.counts)
    table = np.zeros((3, n * CELLS), np.uint64)
    _add(table, a.digests, a.owners, np.arange(n) * CELLS, np.full(n, CELLS // 3), 1)
    keys, counts = table[1].astype(">u8").reshape(n, CELLS), table[0].astype(">u2").reshape(n, CELLS)
    return [k.tobytes().hex() + c.tobytes().hex() for k, c in zip(keys, counts)]


def fingerprint_versions(text: Column, *versions: Column) -> Column:
    """A struct for each row: ``fingerprints`` of the text and its versions, and for each
    version its ``likeness`` to the text, 0 to 1, and the digests of the paragraphs that
    it has ``removed`` from the text and ``added`` to it.

    Nulls count as empty texts. Equal texts have equal fingerprints. A paragraph that
    repeats has a digest for each turn, so one turn less is one digest removed.
    """

    @F.pandas_udf("fingerprints array<string>, likeness array<double>, removed array<array<long>>, added array<array<long>>")
    def of_batch(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        # A few texts at a time: tables and digests of a whole batch take too much memory.
        for columns in (tuple(c.iloc[at:at + ROWS] for c in batch) for batch in batches for at in range(0, len(batch[0]), ROWS)):
            first, *others = [paragraph_digests(texts) for texts in columns]
            n, alike, removed, added = len(first.counts), [], [], []
            for other in others:
                found = differing(first, other)
                alike.append(likeness(first, other, np.bincount(found.owners, minlength=n)).tolist())
                removed.append(_by_text(found, found.in_first, n))
                added.append(_by_text(found, ~found.in_first, n))
            by_row = lambda columns: [list(x) for x in zip(*columns)] if columns else [[] for _ in range(n)]
            yield pd.DataFrame({"fingerprints": by_row([serialized(d) for d in (first, *others)]), "likeness": by_row(alike),
                                "removed": by_row(removed), "added": by_row(added)})

    return of_batch(text, *versions)
