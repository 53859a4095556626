"""Byte-pair encoding by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a text can be
split between them without changing its encoding. The resulting fragments are short and repeat
often, so each distinct fragment is encoded once, independently, and the results are concatenated.
"""

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    to_python_strings,
)
from riskloom.llm.pretokenizer import is_word_style, split_pieces

# Fragments up to this length use the vectorized matrix merge, whose cost is quadratic in length.
_MAX_MATRIX_SYMBOLS = 48

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    characters = (chr(byte) for byte in range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


class BpeTokenizer:
    """Byte-level BPE tokenizer built from a JSON definition in the ``tokenizers`` format.

    A *symbol* is a byte value. If the vocabulary has an end-of-word suffix, the last byte of each
    pre-tokenized piece is offset by 256.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"the model must be BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        if any(
            token[option] for token in added_tokens for option in _UNSUPPORTED_MATCHING
        ):
            raise ValueError("added tokens must be matched exactly as they are written")
        self._word_style = is_word_style(definition)
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(re.escape, self.special_ids), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max([*vocabulary.values(), *self.special_ids.values()]) + 1
        self._word_end = 256 if suffix else 0
        alphabet = _byte_alphabet()
        symbols = [char + ending for ending in ("", suffix) for char in alphabet]
        self._symbol_ids = np.array([vocabulary[symbol] for symbol in symbols])
        self._read_merges(model["merges"], vocabulary)
        self._read_tokens(
            {**vocabulary, **self.special_ids}, suffix, definition["decoder"]
        )

    def _read_merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        pair_keys = [
            vocabulary[left] * self.size + vocabulary[right] for left, right in pairs
        ]
        self._ranks = pd.Index(pair_keys, dtype=np.int64)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    def _read_tokens(
        self, token_to_id: dict[str, int], suffix: str, decoder: dict | None
    ) -> None:
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level or absent")
        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
        token_bytes = [None] * self.size
        adjacent_pairs = set()
        for token, token_id in token_to_id.items():
            token_bytes[token_id] = token.encode()
            if token not in self.special_ids:
                stem = token.removesuffix(suffix) or token
                symbols = [char_to_byte[char] for char in stem]
                symbols[-1] += self._word_end * (stem != token)
                adjacent_pairs.update(zip(symbols, symbols[1:], strict=False))
                if decoder:
                    token_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        self.joinable = np.zeros((512, 512), bool)
        self.joinable[tuple(np.array(list(adjacent_pairs), int).reshape(-1, 2).T)] = (
            True
        )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if decoder else b" "

    def fragments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split at forced boundaries; return fragments of 16-bit symbols and per-text offsets."""
        data, piece_offsets, text_offsets = split_pieces(texts, self._word_style)
        symbols = data.astype(np.uint16)
        symbols[piece_offsets[1:] - 1] += self._word_end
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            symbols[:-1] * np.int64(512) + symbols[1:]
        )
        is_boundary[piece_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return to_binary_array(symbols, offsets), np.searchsorted(offsets, text_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Special tokens are matched but not added."""
        # Each split has plain text at even indices and special tokens at odd indices.
        splits = [self._special.split(text) for text in to_python_strings(texts)]
        fragments, part_offsets = self.fragments(
            [part for parts in splits for part in parts[::2]]
        )
        dict_array = fragments.dictionary_encode()
        encoded = self._encode_fragments(dict_array.dictionary).take(dict_array.indices)
        part_offsets = encoded.offsets.to_numpy()[part_offsets]

        first_parts = lengths_to_offsets([len(parts[::2]) for parts in splits])
        special = [self.special_ids[token] for parts in splits for token in parts[1::2]]
        ids = np.insert(
            encoded.values.to_numpy(), np.delete(part_offsets, first_parts), special
        )
        return ids, part_offsets[first_parts] + first_parts - np.arange(
            len(first_parts)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens and skipping unknown ids."""
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.size))
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(to_list_array(tokens, offsets), self._separator)
        return pa.array(to_python_strings(joined), pa.string())

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(fragments)
        ids = self._symbol_ids[data.view(np.uint16)]
        offsets = offsets // 2
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each fragment's tokens are written from its start offset; unused slots remain -1.
        tokens = np.full(len(ids), -1, np.int32)
        self._merge_short(ids, starts, lengths, tokens)
        for index in np.flatnonzero(lengths > _MAX_MATRIX_SYMBOLS):
            merged = self._merge_long(ids[starts[index] : offsets[index + 1]].tolist())
            tokens[starts[index] : starts[index] + len(merged)] = merged
        is_token = tokens >= 0
        return to_list_array(tokens[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_short(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Encode short fragments into ``tokens``, batched by length from longest to shortest.

        Each pass applies every fragment's lowest-ranked merge, moving it into the next batch.
        """
        matrix, positions = np.empty((0, _MAX_MATRIX_SYMBOLS), np.int64), np.empty(
            0, np.int64
        )
        for length in range(_MAX_MATRIX_SYMBOLS, 1, -1):
            new_starts = starts[lengths == length]
            columns = np.arange(length)
            matrix = np.vstack([matrix, ids[new_starts[:, None] + columns]])
            positions = np.append(positions, new_starts)
            pair_keys = matrix[:, :-1] * self.size + matrix[:, 1:]
            ranks = self._ranks.get_indexer(pair_keys.ravel()).reshape(pair_keys.shape)
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            best = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(best)), best]
            done = rank < 0
            tokens[positions[done, None] + columns] = matrix[done]
            matrix, positions, best, rank = (
                arr[~done] for arr in (matrix, positions, best, rank)
            )
            matrix = np.where(
                columns[:-1] < best[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(best)), best] = self._merged_ids[rank]
        singleton_starts = starts[lengths == 1]
        tokens[positions], tokens[singleton_starts] = (
            matrix[:, 0],
            ids[singleton_starts],
        )

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Encode one fragment using a doubly linked list and a min-heap of candidate merges."""
        ids = [*ids, None]
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))
        merge_heap = []

        def push_candidate(left: int) -> None:
            if ids[left] is not None and ids[next_index[left]] is not None:
                pair = ids[left], ids[next_index[left]]
                pair_key = pair[0] * self.size + pair[1]
                if pair_key in self._ranks:
                    heapq.heappush(
                        merge_heap, (self._ranks.get_loc(pair_key), left, pair)
                    )

        for left in range(len(ids) - 1):
            push_candidate(left)
        while merge_heap:
            rank, left, pair = heapq.heappop(merge_heap)
            right = next_index[left]
            if pair == (ids[left], ids[right]):
                ids[left], ids[right] = int(self._merged_ids[rank]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [token for token in ids if token is not None]
