"""Vectorised word splitting for batches of texts, producing byte offsets and 64-bit hashes."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    to_code_points,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    to_python_strings,
    concat_ranges,
    to_utf8_bytes,
)

SPACE = ord(" ")

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class CharacterTable:
    """A lookup table from code points to integers, with values computed lazily and cached."""

    _UNKNOWN = 2**32 - 1

    def __init__(self, value_fn: Callable[[str], int]):
        self._describe = value_fn
        self._known = None

    def __getitem__(self, points: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.full(sys.maxunicode + 1, self._UNKNOWN, np.uint32)
        values = self._known.take(points)
        uncached = np.unique(points[values == self._UNKNOWN])
        if len(uncached) == 0:
            return values
        self._known[uncached] = [
            self._describe(chr(point)) for point in uncached.tolist()
        ]
        return self._known.take(points)

    def __reduce__(self):
        return type(self), (self._describe,)


def _case_fold(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


_CASE_FOLD_TABLE = CharacterTable(_case_fold)


class Words:
    """The words in a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` delimits the words of each text.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        self.data, self.text_offsets = data, text_offsets
        in_word = (data != SPACE) & (data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self._in_word = in_word

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Split texts into words without normalisation. A null text has no words."""
        return cls(*flatten_bytes(texts))

    @classmethod
    def ascii_lowered(cls, texts: pa.Array) -> "Words":
        """Split texts into words, lowercasing ASCII letters only."""
        data, offsets = flatten_bytes(texts)
        return cls(data | ((data - ord("A") < 26).view(np.uint8) << 5), offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercased runs of letters, marks and digits, dropping punctuation."""
        strings = to_python_strings(texts)
        points = _CASE_FOLD_TABLE[to_code_points("".join(strings))]
        multibyte = np.flatnonzero(points >= 0x80)
        extra_bytes = lengths_to_offsets(
            1 + (points[multibyte] >= 0x800) + (points[multibyte] >= 0x10000)
        )
        offsets = lengths_to_offsets([len(text) for text in strings])
        return cls(
            to_utf8_bytes(points),
            offsets + extra_bytes[np.searchsorted(multibyte, offsets)],
        )

    def _eights(self) -> np.ndarray:
        """Return the 8-byte window at each position of ``data`` as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def stems(self, lengths: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and prefix hashes per byte length (max 8), skipping shorter words."""
        prefixes = self._eights()[self.starts]
        word_lengths = self.ends - self.starts
        for length in lengths:
            word_indices = np.flatnonzero(word_lengths >= length)
            yield word_indices, mix64(
                prefixes[word_indices] & _BYTE_PREFIX_MASKS[length]
            )

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word, computed in 8-byte blocks."""
        windows = self._eights()

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            return mix64(block + remaining.view(np.uint64) * 0xD6E8FEB86659FD93)

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            num_tail_blocks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, num_tail_blocks)
            block_offsets = 8 * concat_ranges(1, num_tail_blocks)
            tail_hashes = hash_block(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
            )
        return hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets in it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[in_word] = self.data[self._in_word]
        return data, offsets
