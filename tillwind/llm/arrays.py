"""NumPy and Arrow helpers for code that runs on executors."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Batches = Iterator[pa.RecordBatch]

# Limit the text per batch to bound task memory. Documents larger than this are not split.
MAX_BATCH_TEXT_BYTES = 2 * 2**20


def split_batches(
    batches: Batches, *text_columns: str, text_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Batches:
    """Split record batches into slices containing roughly `text_bytes` of text or less."""
    for batch in batches:
        row_sizes = 16 + sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in text_columns
        )
        offsets = run_bounds(
            (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // text_bytes
        )
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield batch.slice(start, end - start)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two flat arrays: each element's range index and its value."""
    sizes = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and offsets; the inverse of `to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_translation_table(replace: Callable[[str], str]) -> bytes:
    """Build a translation table that applies `replace` to each ASCII character and leaves other bytes unchanged."""
    return "".join(replace(chr(code)) for code in range(128)).encode() + bytes(
        range(128, 256)
    )


def split_words(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Translate bytes and split on whitespace. Return each word's row index and code, plus the word dictionary."""
    data, offsets = to_bytes(texts)
    words = pc.ascii_split_whitespace(
        from_bytes(data.tobytes().translate(translation), offsets).view(
            pa.large_string()
        )
    )
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return (
        pc.list_parent_indices(words).to_numpy()[is_word],
        codes[is_word],
        encoded.dictionary,
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def splitmix64(counters: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit counters to independent pseudorandom bits using SplitMix64."""
    bits = counters * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))
