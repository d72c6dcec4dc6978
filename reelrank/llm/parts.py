"""Encoding texts from parts that a vocabulary never joins, each encoded once and remembered.

Most words of a corpus are common.  An encoder says where texts may be parted
without changing their ids; the ids of a text are then those of its parts in a
row.  A worker looks known parts up by their hash, for all texts of a block at a
time, and only new ones go through the tokenizer library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelrank.llm.texts import blocks, span_hashes

#: A worker remembers the first part it meets of each of 2**SLOT_BITS hash slots, and starts anew beyond half of KNOWN_IDS ids.
SLOT_BITS = 21
KNOWN_IDS = 8_000_000


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file ``path``, or the file of that name in the folder TOKENIZER_DIR."""
    if not os.path.isabs(path):
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    with open(path, "rb") as file:
        return file.read()


def span_text(points: np.ndarray, start: int, stop: int) -> str:
    return points[start:stop].tobytes().decode("utf-32-le", "surrogatepass")


class PartEncoder:
    """Gives the ids of whole texts as unsigned 32-bit integers."""

    def __init__(self) -> None:
        self._forget()

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, by the library alone."""
        raise NotImplementedError

    def parted(self, points: np.ndarray) -> np.ndarray:
        """Where a part may begin: one truth value for each code point but the first."""
        raise NotImplementedError

    def unsplit(self, points: np.ndarray, offsets: np.ndarray) -> set[int]:
        """The texts that must not be parted."""
        raise NotImplementedError

    def encoded_parts(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of different parts in any order, and where those of each part begin and how many they are."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.hashes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.starts = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.sizes = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.ids, self.used = np.zeros(KNOWN_IDS, dtype="<u4"), 0

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for null."""
        for points, offsets in blocks(texts):
            yield from self._encoded(points, offsets)

    def _encoded(self, points: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        begins = np.zeros(len(points) + 1, dtype=bool)
        begins[1:-1] = self.parted(points)
        begins[offsets] = begins[offsets[1:] - 1] = True
        starts = np.flatnonzero(begins)
        starts, ends = starts[:-1], starts[1:]
        own = np.ones(len(starts), dtype=bool)
        own[np.searchsorted(starts, offsets[1:] - 1)] = False  # the newline after each text is not part of it
        starts, ends = starts[own], ends[own]

        if self.used > KNOWN_IDS // 2:
            self._forget()
        hashes = span_hashes(points, starts, ends)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, sizes = self.starts[slots], self.sizes[slots]
        missed = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missed):
            new, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            first = missed[first]
            new_at, new_sizes = self._learn(points, starts[first], ends[first])
            at[missed], sizes[missed] = new_at[which], new_sizes[which]
            free = self.hashes[slots[first]] == 0
            slots = slots[first][free]
            self.hashes[slots], self.starts[slots], self.sizes[slots] = new[free], new_at[free], new_sizes[free]
        stops = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.arange(stops[-1] if len(stops) else 0) + np.repeat(at - stops + sizes, sizes)]
        bounds = np.concatenate(([0], stops))[np.searchsorted(starts, offsets)]

        odd = self.unsplit(points, offsets)
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            yield self.plain([span_text(points, offsets[i], offsets[i + 1] - 1)])[0] if i in odd else ids[a:b]

    def _learn(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new, places, sizes = self.encoded_parts(points, starts, ends)
        places = places + self.used
        if self.used + len(new) > len(self.ids):  # one very long text
            self.ids = np.concatenate((self.ids, np.zeros(len(new), dtype="<u4")))
        self.ids[self.used:self.used + len(new)] = new
        self.used += len(new)
        return places, sizes
