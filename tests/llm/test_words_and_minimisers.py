import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import extract_slices, flatten_bytes, sliding_windows
from riskloom.llm.minimisers import Minimisers
from riskloom.llm.words import Words
from tests.llm.brute_force import words_of
from tests.llm.builders import documents, text

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
CHARACTERS = "aAZ[é漢😀. \t\n\x0b\r\x1c\x00\xa0"
texts = st.lists(st.none() | st.text(CHARACTERS, max_size=40), min_size=1)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        word.decode()
        for word in extract_slices(words.data, words.starts, words.ends).to_pylist()
    ]
    return [
        flat_words[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@fast_settings
@given(texts)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(samples):
    words = Words.verbatim(pa.array(["skipped", *samples], pa.string())[1:])
    assert to_word_lists(words) == [words_of(sample) for sample in samples]
    flat_words = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert (
        len(set(flat_words))
        == len(set(hashes))
        == len(set(zip(flat_words, hashes, strict=True)))
    )


@fast_settings
@given(texts)
def test_folded_words_ignore_case_and_punctuation(samples):
    expected = [re.findall(r"[^\W_]+", (sample or "").lower()) for sample in samples]
    assert to_word_lists(Words.folded(pa.array(samples, pa.string()))) == expected


def test_runs_cover_each_window_once_and_identical_windows_share_a_minimiser():
    passage = text(1, 300)
    data, offsets = flatten_bytes(
        pa.array([passage, "", "ab" * 900, "x", text(2, 9000) + passage])
    )
    runs = Minimisers(50, 8).runs(data, offsets)
    hash_by_window, window_starts = {}, []
    for start, end, minimiser_hash in zip(
        runs.start, runs.end, runs.minimiser_hash, strict=True
    ):
        assert end - start < 100
        for pos in range(start, end - 49):
            assert (
                hash_by_window.setdefault(
                    data[pos : pos + 50].tobytes(), minimiser_hash
                )
                == minimiser_hash
            )
            window_starts.append(pos)
    assert window_starts == sliding_windows(offsets, 50)[1].tolist()


def test_avoiding_common_phrases_reduces_minimiser_skew(spark):
    samples = [
        f"{text(n, 12)} {text(0, 9)} {text(n + 9000, 12)}" for n in range(1, 400)
    ]
    words = Words.verbatim(pa.array(samples))

    def get_max_key_count(minimisers: Minimisers) -> int:
        minimiser_hashes = minimisers.runs(words.hashes(), words.offsets).minimiser_hash
        return np.unique(minimiser_hashes, return_counts=True)[1].max()

    baseline = Minimisers(13, 3)
    skew_aware = baseline.avoiding_common(
        documents(spark, samples * 100), lambda chunk: Words.verbatim(chunk).hashes()
    )
    assert (
        get_max_key_count(baseline) > 200
        and get_max_key_count(skew_aware) < get_max_key_count(baseline) / 20
    )
