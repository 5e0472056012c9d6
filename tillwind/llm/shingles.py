"""Sets of word shingles, and the order of all shingles by their frequency in the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwind.llm.arrays import (
    Batches,
    make_translation_table,
    from_bytes,
    hash_strings,
    split_batches,
    sizes_to_offsets,
    run_bounds,
    splitmix64,
    split_words,
    to_bytes,
)

_LOWER_CASE = make_translation_table(str.lower)
_COUNTERS_PER_SLICE = 4096
_SLICE_SCHEMA = "slice int, counts binary"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are linked if their sets of `words`-word shingles have a Jaccard similarity of `percent` or more.

    The bounds are in integer arithmetic and take numbers, arrays and, for `allows`, columns.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def allows(self, differences, size_sum):
        """Whether two sets are linked, given how many shingles are in only one and the sum of their sizes."""
        return (100 + self.percent) * differences <= (100 - self.percent) * size_sum

    def min_overlap(self, size_sum):
        """The shingles that two linked sets share at least."""
        return -(-self.percent * size_sum // (100 + self.percent))

    def min_partner_size(self, size):
        """The size of the smallest set that can be linked with one of this size."""
        return -(-self.percent * size // 100)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles, with A to Z in lower case.

    A text with too few words is one shingle; one without words, or null, has none.
    """
    rows, codes, vocabulary = split_words(texts, _LOWER_CASE)
    counts = np.bincount(rows, minlength=len(texts))
    # Zeros between the texts fill up the one shingle of a short text.
    padded = np.zeros(len(rows) + (len(texts) + 1) * (words - 1), np.uint64)
    padded[np.arange(len(rows)) + rows * (words - 1)] = hash_strings(vocabulary)[codes]
    hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for offset in range(words):
        hashes *= np.uint64(0xD1342543DE82EF95)
        hashes += padded[offset : offset + len(hashes)]
    hashes = splitmix64(hashes)
    for start, count in zip(
        sizes_to_offsets(counts + words - 1).tolist(), counts.tolist(), strict=False
    ):
        found = np.sort(hashes[start : start + min(count, max(1, count - words + 1))])
        yield np.concatenate([found[:1], found[1:][found[1:] != found[:-1]]])


def counter_index(shingles: np.ndarray, counters: int) -> np.ndarray:
    """Which of a power of two of counters each shingle uses."""
    return shingles.view(np.int64) & (counters - 1)


def count_shingles(docs: DataFrame, words: int, counter_bits: int) -> np.ndarray:
    """How many documents hold the shingles of each counter. It covers the whole corpus but has a fixed size."""
    counters = max(2**counter_bits, _COUNTERS_PER_SLICE)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_batches, words, counters), _SLICE_SCHEMA
    )
    summed = (
        partial_counts.repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_sum_slices, _SLICE_SCHEMA)
    )
    counts = np.zeros(
        (counters // _COUNTERS_PER_SLICE, _COUNTERS_PER_SLICE), np.float32
    )
    for batch in summed.toArrow().to_batches():
        np.add.at(counts, batch["slice"].to_numpy(), _counts_from_batch(batch))
    return counts.ravel()


def _count_batches(words: int, counters: int, batches: Batches) -> Batches:
    counts = np.zeros(counters, np.float32)
    for batch in split_batches(batches, "text"):
        np.add.at(
            counts,
            counter_index(
                np.concatenate([*shingle_sets(batch["text"], words)]), counters
            ),
            np.float32(1),
        )
    slices = counts.reshape(-1, _COUNTERS_PER_SLICE)
    used = np.flatnonzero(slices.any(axis=1))
    yield _counts_to_batch(used, slices[used])


def _sum_slices(batches: Batches) -> Batches:
    """Sum sorted slices; the last one of a batch may go on in the next."""
    numbers = np.zeros(0, np.int32)
    sums = np.zeros((0, _COUNTERS_PER_SLICE))
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            numbers = np.concatenate([numbers, part["slice"].to_numpy()])
            firsts = run_bounds(numbers)[:-1]
            numbers = numbers[firsts]
            sums = np.add.reduceat(
                np.concatenate([sums, _counts_from_batch(part)]), firsts
            )
            yield _counts_to_batch(numbers[:-1], sums[:-1])
            numbers, sums = numbers[-1:], sums[-1:]
    yield _counts_to_batch(numbers, sums)


def _counts_to_batch(numbers: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    packed = from_bytes(
        counts.astype(np.float32).tobytes(),
        np.arange(len(numbers) + 1) * 4 * _COUNTERS_PER_SLICE,
    )
    return pa.record_batch(
        {"slice": numbers.astype(np.int32), "counts": packed.cast(pa.binary())}
    )


def _counts_from_batch(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_bytes(batch["counts"])[0].view(np.float32).reshape(-1, _COUNTERS_PER_SLICE)
    )
