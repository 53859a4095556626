"""Text normalisation and pre-tokenization into pieces that BPE merges cannot cross.

Both supported split patterns only classify characters as letter, number, whitespace or other, so
they can be vectorised over arrays of code points. Unicode properties come from the ``tokenizers``
package, because the vocabularies were built with its tables.
"""

import unicodedata

import numpy as np
from tokenizers import Regex, normalizers

from riskloom.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    run_start_mask,
    to_utf8_bytes,
)
from riskloom.llm.words import SPACE, CharacterTable

# English contraction suffixes that both patterns keep attached to their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Tokenizer config for the word style: lowercase the text, split digits and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_BLANK, _LETTER, _NUMBER, _OTHER = range(4)


def _character_class(character: str) -> int:
    for char_class, pattern in (
        (_BLANK, r"\s"),
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
    ):
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character):
            return char_class
    return _OTHER


def _lowercase_code_point(character: str) -> int:
    return ord(normalizers.Lowercase().normalize_str(character))


_KINDS = CharacterTable(_character_class)
_LOWERED = CharacterTable(_lowercase_code_point)


def is_word_style(config: dict) -> bool:
    """Return True for a word-style tokenizer config and False for a lossless byte-level one."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]:
        if byte_level["use_regex"] and not splits and not normalizer:
            return False
        matches_word_config = (
            splits == [_WORD_SPLIT]
            and normalizer.get("normalizers") == _WORD_NORMALIZERS
        )
        if matches_word_config and not byte_level["use_regex"]:
            return True
    raise ValueError(
        "only the byte-level and the lower-cased word split patterns are supported"
    )


def _normalize_unicode(text: str) -> str:
    if not unicodedata.is_normalized("NFC", text):
        text = normalizers.NFC().normalize_str(text)
    # The dotted capital I (U+0130) is the only character that lowercases to two code points.
    return text.replace("\u0130", "i\u0307")


def _merge_contractions(
    start_mask: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & start_mask[:-1])
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for distance, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + distance] == ord(letter)]
        start_mask[matches + 1] = False
        start_mask[matches + 1 + len(suffix)] = True


def _piece_starts(
    code_points: np.ndarray,
    char_classes: np.ndarray,
    offsets: np.ndarray,
    word_style: bool,
) -> np.ndarray:
    start_mask = np.append(run_start_mask(char_classes), True)
    if word_style:
        start_mask[:-1] |= char_classes == _NUMBER
    else:
        # The last whitespace character before a piece becomes its prefix if it is a space, and a
        # separate piece otherwise.
        follows_whitespace = start_mask.copy()
        follows_whitespace[1:] &= char_classes == _BLANK
        follows_whitespace[offsets] = False
        whitespace_ends = np.flatnonzero(follows_whitespace)
        start_mask[whitespace_ends - 1] = True
        start_mask[whitespace_ends] = code_points[whitespace_ends - 1] != SPACE
    start_mask[offsets] = True
    _merge_contractions(start_mask, code_points, offsets)
    return start_mask[:-1]


def split_pieces(
    texts: list[str], word_style: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pre-tokenize ``texts`` and return the UTF-8 bytes, piece byte offsets and text byte offsets."""
    if word_style:
        texts = [_normalize_unicode(text) for text in texts]
    offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = to_code_points("".join(texts))
    if word_style:
        code_points = _LOWERED[code_points]
    char_classes = _KINDS[code_points].astype(np.uint8)
    start_mask = _piece_starts(code_points, char_classes, offsets, word_style)
    if word_style:
        is_whitespace = char_classes == _BLANK
        offsets = offsets - np.searchsorted(np.flatnonzero(is_whitespace), offsets)
        code_points = code_points[~is_whitespace]
        start_mask = start_mask[~is_whitespace]
    data = to_utf8_bytes(code_points)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return (
        data,
        byte_offsets[np.flatnonzero(np.append(start_mask, True))],
        byte_offsets[offsets],
    )
