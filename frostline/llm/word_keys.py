"""Words of many texts at once, as 64-bit keys in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

STEP, MIX = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)
SLICE = 4 << 20  # bytes of text whose words are held at a time
PART = 1 << 18  # bytes hashed at a time, so that they stay in the processor's cache


@dataclass(frozen=True)
class Words:
    """The words of some texts in order."""

    text: np.ndarray  # the texts' bytes, A-Z in lower case
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray  # equal for equal words; different words differ but for a chance of 2 to the power -64
    piece: np.ndarray  # changes where a text or a piece of it ends
    owner: np.ndarray  # number of the text


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Splitter:
    """Lower-cases A-Z and splits texts into pieces at ``ends`` and those into words at ``spaces``."""

    def __init__(self, spaces: bytes, ends: bytes) -> None:
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.values = self.values[self.lower]
        self.values[list(spaces + ends)] = 0
        self.ends = np.isin(np.arange(256), list(ends))

    def _part(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, key, piece and owner of the words in ``raw``, where texts begin at ``offsets``."""
        values = np.take(self.values, raw)
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[offsets < len(raw)]
        first[begins] = inside[begins]
        start = np.flatnonzero(first)
        if not len(start):
            return start, start, start.astype(np.uint64), start, start
        room = 1 << max(len(raw) - 1, PART - 1).bit_length()
        values *= _powers(STEP, room)[:len(raw)]
        key = np.add.reduceat(values, start) * np.take(_powers(pow(STEP, -1, 1 << 64), room), start)
        owner = np.searchsorted(offsets, start, "right") - 1
        piece = np.searchsorted(np.flatnonzero(np.take(self.ends, raw)), start) + owner
        return start, np.add.reduceat(inside, start, dtype=np.int64), key ^ (key >> np.uint64(32)), piece, owner

    def split(self, texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, int, Words]]:
        """(first text, end, their words) for at most ``size`` bytes of ``texts`` at a time; a longer text is not cut."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for begin, end in _runs(offsets, size or SLICE):
            parts, pieces = [], 0
            for a, b in _runs(offsets[begin:end + 1], PART):
                a, b = a + begin, b + begin
                start, length, key, piece, owner = self._part(data[offsets[a]:offsets[b]], offsets[a:b] - offsets[a])
                parts.append((start + (offsets[a] - offsets[begin]), length, key, piece + pieces, owner + (a - begin)))
                pieces += 1 + (int(piece[-1]) if len(piece) else 0)
            text = np.take(self.lower, data[offsets[begin]:offsets[end]])
            yield begin, end, Words(text, *map(np.concatenate, zip(*parts)))


def _runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of ``size`` bytes or less together, or one longer text."""
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield begin, end
        begin = end
