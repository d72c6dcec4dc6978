"""Encoding many texts with a byte-level BPE vocabulary of the tokenizers library.

The vocabulary's split pattern always parts a text before white space that
follows other characters, and between a letter or digit and ASCII punctuation.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from reelrank.llm.parts import PartEncoder, span_text

_JOINED_PARTS = 200
_ALNUM, _SPACE, _PUNCTUATION = 1, 2, 4


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """What every code point is: letter or digit, white space, ASCII punctuation."""
    return np.array([_ALNUM * c.isalnum() | _SPACE * c.isspace() | _PUNCTUATION * ("!" <= c <= "~" and not c.isalnum())
                     for c in map(chr, range(0x110000))], dtype=np.uint8)


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> "TextEncoder":
    """One encoder per vocabulary and worker, so that known parts outlive a batch."""
    return TextEncoder(vocabulary)


class TextEncoder(PartEncoder):
    """Gives the same ids as the library does; its special tokens are recognised in the texts."""

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        # Python takes the control characters for white space, the split pattern does not.
        self.whole = [*"\x1c\x1d\x1e\x1f", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        pieces = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(pieces.values()) + 1, dtype=bool)
        for piece, number in pieces.items():
            self.spaced[number] = piece[0] in "ĠĊ"  # how the vocabulary writes a blank and a newline

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def parted(self, points: np.ndarray) -> np.ndarray:
        kind = _classes()[points]
        before, after = kind[:-1], kind[1:]
        return ((before & _ALNUM) != 0) & ((after & _PUNCTUATION) != 0) | ((before & _SPACE) < (after & _SPACE))

    def unsplit(self, points: np.ndarray, offsets: np.ndarray) -> set[int]:
        found: set[int] = set()
        for sought in self.whole:
            at = np.flatnonzero(points == ord(sought[0]))
            for i, char in enumerate(sought[1:], 1):
                at = at[at + i < len(points)]
                at = at[points[at + i] == ord(char)]
            found.update((np.searchsorted(offsets, at, side="right") - 1).tolist())
        return found

    def encoded_parts(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts after a single blank or newline are encoded together: each begins with the only spaced piece."""
        after_one = np.isin(points[starts], [10, 32]) & (ends - starts > 1) & (_classes()[points[starts + 1]] & _SPACE == 0)
        together, alone = np.flatnonzero(after_one), np.flatnonzero(~after_one)
        texts = []
        for i in range(0, len(together), _JOINED_PARTS):
            own = together[i:i + _JOINED_PARTS]
            lengths = ends[own] - starts[own]
            stops = np.cumsum(lengths)
            texts.append(span_text(points[np.arange(stops[-1]) + np.repeat(starts[own] - stops + lengths, lengths)], 0, stops[-1]))
        joined = np.concatenate([np.zeros(0, dtype="<u4"), *self.plain(texts)])
        begins = np.flatnonzero(self.spaced[joined])
        if len(begins) != len(together):
            raise ValueError("the vocabulary splits words in an unexpected way")
        rest = self.plain([span_text(points, a, b) for a, b in zip(starts[alone].tolist(), ends[alone].tolist())])
        places, sizes = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        places[together], sizes[together] = begins, np.diff(np.append(begins, len(joined)))
        sizes[alone] = [len(r) for r in rest]
        places[alone] = len(joined) + np.cumsum(sizes[alone]) - sizes[alone]
        return np.concatenate((joined, *rest)), places, sizes
