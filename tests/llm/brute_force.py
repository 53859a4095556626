"""Brute-force reference implementations of the operators. Texts must be in document order."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_windows(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    """Return each text's words, excluding those in a window that occurs in an earlier text."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
        seen.update(windows)
    return deduplicated


def find_repeated_byte_runs(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by repeated substrings of ``length`` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + length] for data in encoded_texts for pos in range(len(data))
    )
    runs = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        runs.append([run.span() for run in re.finditer(b"x+", mask)])
    return runs


def without_runs(text: str | None, runs: list[tuple[int, int]]) -> bytes:
    remaining = bytearray((text or "").encode())
    for start, end in reversed(runs):
        del remaining[start:end]
    return bytes(remaining)


def get_shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def find_cluster_representatives(
    texts: list[str | None], threshold_percent: int = 75
) -> list[int]:
    """Cluster texts by Jaccard similarity and return the lowest index in each text's component."""
    shingle_sets, labels = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if labels[a] != labels[b] and (intersection_size := len(left & right)):
            if 100 * intersection_size >= threshold_percent * (
                len(left) + len(right) - intersection_size
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def find_overlaps(
    text: str | None,
    items: list[str | None],
    window_size: int = 13,
    max_substitutions: int = 2,
) -> dict[int, set[int]]:
    """Map each benchmark item's index to the token positions in ``text`` that overlap it.

    Items with fewer than seven tokens are ignored.
    """
    tokens, *tokenized_items = (
        re.findall(r"[^\W_]+", (content or "").lower()) for content in (text, *items)
    )
    overlaps = defaultdict(set)
    for item_index, item_tokens in enumerate(tokenized_items):
        length, max_mismatches = (
            (window_size, max_substitutions)
            if len(item_tokens) >= window_size
            else (len(item_tokens), 0)
        )
        for offset in range(len(item_tokens) - length + 1 if length >= 7 else 0):
            for start in range(len(tokens) - length + 1):
                pairs = zip(
                    tokens[start : start + length], item_tokens[offset:], strict=False
                )
                if sum(a != b for a, b in pairs) <= max_mismatches:
                    overlaps[item_index].update(range(start, start + length))
    return overlaps


def compute_kneser_ney_perplexities(
    training_texts: list[str], texts: list[str | None], order: int
) -> list[float]:
    """Compute per-byte perplexities using the textbook modified Kneser-Ney recursion."""

    def get_ngrams(text: str | None) -> list[bytes]:
        padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {
        order: Counter(ngram for text in training_texts for ngram in get_ngrams(text))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        discounts[length] = [0, 0.5, 1.0, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimated = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimated) > 0:
                discounts[length] = [0, *estimated]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        lower_order_prob = compute_probability(ngram[1:])
        context_counts = counts_by_context.get(ngram[:-1])
        if not context_counts:
            return lower_order_prob
        discount = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        discounted_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(context_counts)

    neg_log_probs = (
        [-math.log(compute_probability(ngram)) for ngram in get_ngrams(text)]
        for text in texts
    )
    return [math.exp(sum(values) / len(values)) for values in neg_log_probs]
