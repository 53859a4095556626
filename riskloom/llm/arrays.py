"""Array utilities shared by the operators. They run inside tasks, on a bounded chunk of rows.

Variable-length texts or lists are stored as one flat array plus ``offsets``: item ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk; small enough for the intermediate arrays to stay in the CPU cache.
CHUNK_BYTES = 512 << 10

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(rows, values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator:
    """Yield slices of ``rows`` whose ``values`` total at most ``max_size`` bytes or list elements.

    A row that exceeds the limit is yielded on its own.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(rows):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield rows.slice(start, end - start)
        start = end


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        yield from iter_chunks(batch, batch["text"], max_bytes)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_utf8_bytes(code_points: np.ndarray) -> np.ndarray:
    return np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each item in a flat array."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def to_struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy possibly overlapping slices of ``data`` into an Arrow binary array."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw[start:end] for start, end in spans], pa.binary())


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element of a flat array belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sliding_windows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and flat start of every ``length``-element window within an item."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return parent_indices(counts), concat_ranges(offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once, grouped by hash."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans into sorted, disjoint ones. Adjacent spans are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each item's (start, end) spans to flat array positions and merge overlaps."""
    shift = offsets[parent_indices(pc.list_value_length(spans).fill_null(0).to_numpy())]
    starts, ends = (field.to_numpy() + shift for field in spans.flatten().flatten())
    return merge_spans(starts, ends)


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint spans from the texts in ``data``. Each must lie within one text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(data[keep_mask], offsets - removed_before)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers, each defining a permutation of hash values."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_BASE + seed % 2**64) | 1
    )


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-symbol n-gram in about log2(length) passes."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    unigram_hashes = symbols * np.uint64(_HASH_BASE)
    hashes, width = unigram_hashes, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * pow(_HASH_BASE, width, 2**64) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + unigram_hashes[width:]
            width += 1
    return hashes
