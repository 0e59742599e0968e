"""Words of many texts at once, as numpy arrays over one Arrow column.

A word is a run of characters other than the six ASCII white-space characters. Word and
window identities are 64-bit hashes computed for a whole batch in a few array passes, so
per-word work never runs in a Python loop. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one round of array work takes; a longer text forms a round alone. The arrays take over
#: twenty times as much memory, and small ones stay in the processor's cache.
SLICE_BYTES = 1 << 19

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], _U)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all their bits depend on each other."""
    h = h ^ (h >> _U(32))
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


#: Multipliers of the positions in a window of words, from a rule.
_STEP = mix(np.arange(1, 257, dtype=_U)) | _U(1)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of text, whole rows always."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for lo, hi in zip(edges[:-1], edges[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


class Words:
    """The words of a column of texts; ``lower`` folds A-Z before words are compared."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        column = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        start, stop = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
        raw = np.frombuffer(column.buffers()[2], np.uint8)[start:stop] if stop > start else np.zeros(0, np.uint8)
        self.text_at = offsets - start if len(column) else np.zeros(1, np.int64)
        self.bytes = np.zeros(len(raw) + 8, np.uint8)
        self.bytes[: len(raw)] = _LOWER[raw] if lower else raw
        self.inside = ~_SPACE[raw]
        opens, closes = self.inside.copy(), self.inside.copy()
        opens[1:] &= ~self.inside[:-1]
        closes[:-1] &= ~self.inside[1:]
        edge = self.text_at[:-1][self.text_at[:-1] < len(raw)]
        opens[edge] = self.inside[edge]
        edge = edge[edge > 0]
        closes[edge - 1] = self.inside[edge - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        #: Words ``word_at[i]`` to ``word_at[i + 1]`` belong to text i.
        self.word_at = np.searchsorted(self.starts, self.text_at)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.word_at) - 1), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit identity for each word."""
        eight = np.ndarray(len(self.bytes) - 7, "<u8", buffer=self.bytes, strides=(1,))
        left = self.ends - self.starts
        h = mix(left.astype(_U) ^ (eight[self.starts] & _KEEP[np.minimum(left, 8)]) * _U(0x9E3779B97F4A7C15))
        more, done = np.flatnonzero(left > 8), 8
        while len(more) and done < 64:
            rest = left[more] - done
            h[more] = mix(h[more] ^ (eight[self.starts[more] + done] & _KEEP[np.minimum(rest, 8)]))
            more, done = more[rest > 8], done + 8
        for i in more:  # very long words are rare
            tail = self.bytes[self.starts[i] + done : self.ends[i]]
            padded = np.zeros(-(-len(tail) // 8) * 8, np.uint8)
            padded[: len(tail)] = tail
            parts = padded.view("<u8")
            turn = mix(np.arange(1, len(parts) + 1, dtype=_U)) | _U(1)
            h[i : i + 1] = mix(h[i : i + 1] ^ (mix(parts.astype(_U) ^ turn) * turn).sum(dtype=_U))
        return h

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words inside one text, and their first words."""
        return self.picked(range(size))

    def picked(self, places: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``windows``, but only words at ``places`` of a window count; the last place ends it."""
        places = list(places)
        span = places[-1] + 1
        n = len(self.starts) - span + 1
        if n <= 0:
            return np.zeros(0, _U), np.zeros(0, np.int64)
        total = np.zeros(n, _U)
        for k in places:
            total += self.hashes[k : k + n] * _STEP[k]
        last = np.repeat(self.word_at[1:], self.counts)[:n] - span
        first = np.flatnonzero(np.arange(n) <= last)
        return mix(total[first]), first
