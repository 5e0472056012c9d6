"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its documents by a 64-bit digest. In each round, it exchanges slices of its run with the
partitions whose id differs from its own in one digit, and merges the slices it receives. Each digest range is thus
reduced along its own binomial tree: after the last round every partition holds one complete range, and none ever
holds the whole corpus. A merge keeps one entry per text, with the smallest id, so even a very large duplicate group
shuffles only one entry from each partition.

The digest is used only for sorting and partitioning. Entries are combined only if SHA-256 and length also match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import Batches, from_bytes, run_bounds, to_bytes
from tillwind.llm.corpus import document_key, extract_doc_id, keep_representatives
from tillwind.llm.expressions import null_to_empty, collapse_whitespace
from tillwind.operators.skew import salted_join
from tillwind.session import get_shuffle_partitions
from tillwind.workspace import materialize_to_parquet

_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "i8"),
        ("length", "i8"),
        ("sha256", "S32"),
        ("document", "S17"),
        ("copies", "i8"),
    ]
)
_FINGERPRINT_FIELDS = ["digest", "length", "sha256"]

# Runs are shuffled in blocks, and a merge buffers about one block per run at a time.
_BLOCK_SCHEMA = "holder int, first_digest bigint, entries binary"
ENTRIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class _MergeTree:
    """A multi-round shuffle and merge across `radix ** rounds` partitions."""

    radix: int
    rounds: int
    block_size: int

    @property
    def holders(self) -> int:
        return self.radix**self.rounds

    def send(self, run: Iterable[np.ndarray], round_number: int) -> Batches:
        """Split this partition's run into blocks by target partition. Each round fixes one digit of the final id."""
        stride = self.radix ** (self.rounds - 1 - round_number)
        low_digits = TaskContext.get().partitionId() % stride
        for entries in run:
            final_partition = ((entries["digest"] >> 32) + 2**31) * self.holders >> 32
            next_partition = final_partition // stride * stride + low_digits
            offsets = run_bounds(
                next_partition, np.arange(len(entries)) // self.block_size
            )
            yield pa.record_batch(
                {
                    "holder": next_partition[offsets[:-1]].astype(np.int32),
                    "first_digest": entries["digest"][offsets[:-1]],
                    "entries": from_bytes(
                        entries.tobytes(), offsets * _ENTRY_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    def start(self, fingerprints: Batches) -> Batches:
        return self.send(
            (_combine_entries([_to_entries(batch)]) for batch in fingerprints), 0
        )

    def relay(self, round_number: int, blocks: Batches) -> Batches:
        return self.send(_merge_sorted_runs(blocks), round_number)


def find_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Assign each row to a duplicate group, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared after collapsing whitespace, and null is treated as empty. The smallest id in each group is
    kept, with null ids ordered last. Repeated rows all count towards the group size and get the same `kept` value.
    Other columns are ignored, and empty input produces no rows. `fan_in` is the maximum number of partitions that
    exchange runs with one another in a round.
    """
    return _assign_duplicate_groups(docs, fan_in).select(
        extract_doc_id("document").alias("doc_id"),
        extract_doc_id("representative").alias("keep_id"),
        "group_size",
        F.expr("document = representative AS kept"),
        F.expr("lower(hex(sha256)) AS text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Keep exactly one row, with all its columns, per distinct text as defined by `find_exact_duplicates`."""
    return keep_representatives(docs, _assign_duplicate_groups(docs, fan_in))


def merge_fingerprints(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Return the `sha256`, smallest document key (`representative`) and count (`copies`) of each duplicated text."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    rounds = max(1, math.ceil(math.log(num_partitions, fan_in) - 1e-9))
    tree = _MergeTree(
        math.ceil(num_partitions ** (1 / rounds) - 1e-9), rounds, ENTRIES_PER_BLOCK
    )

    def shuffle(blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(tree.holders, "holder").sortWithinPartitions(
            "first_digest"
        )

    blocks = fingerprints.sortWithinPartitions("digest").mapInArrow(
        tree.start, _BLOCK_SCHEMA
    )
    for round_number in range(1, rounds):
        blocks = shuffle(blocks).mapInArrow(
            partial(tree.relay, round_number), _BLOCK_SCHEMA
        )
    return shuffle(blocks).mapInArrow(
        _emit_duplicate_groups, "sha256 binary, representative binary, copies bigint"
    )


def _assign_duplicate_groups(docs: DataFrame, fan_in: int) -> DataFrame:
    normalised = docs.select(
        document_key(), collapse_whitespace(null_to_empty()).alias("text")
    )
    fingerprints = materialize_to_parquet(
        normalised.selectExpr(
            "document",
            "xxhash64(text) AS digest",
            "octet_length(text) AS length",
            "unhex(sha2(text, 256)) AS sha256",
        ),
        "fingerprints",
    )
    return salted_join(
        fingerprints, merge_fingerprints(fingerprints, fan_in), ["sha256"], "left"
    ).selectExpr(
        "document",
        "sha256",
        "coalesce(representative, document) AS representative",
        "coalesce(copies, 1) AS group_size",
    )


def _to_entries(fingerprints: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(fingerprints.num_rows, _ENTRY_DTYPE)
    for name in ("digest", "length"):
        entries[name] = fingerprints[name].to_numpy()
    for name in ("sha256", "document"):
        entries[name] = to_bytes(fingerprints[name])[0].view(_ENTRY_DTYPE[name])
    return entries


def _merge_sorted_runs(blocks: Batches) -> Iterator[np.ndarray]:
    """Merge any number of sorted runs into one. Blocks must arrive ordered by `first_digest`."""
    buffer, num_carried, num_new = [], 0, 0
    for batch in blocks:
        for first_digest, block in zip(
            batch["first_digest"].to_pylist(), batch["entries"], strict=True
        ):
            if num_new > max(num_carried, 8 * ENTRIES_PER_BLOCK):
                merged = _combine_entries(buffer)
                flush_end = np.searchsorted(merged["digest"], first_digest)
                yield merged[:flush_end]
                buffer = [merged[flush_end:]]
                num_carried = len(merged) - flush_end
                num_new = 0
            buffer.append(np.frombuffer(block.as_py(), _ENTRY_DTYPE))
            num_new += len(buffer[-1])
    if buffer:
        yield _combine_entries(buffer)


def _combine_entries(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into one entry per fingerprint, keeping the smallest document key and summing `copies`."""
    entries = np.concatenate(runs)
    # The stable sort is a merge sort that takes advantage of the presorted runs.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    digest_counts = np.diff(run_bounds(entries["digest"]))
    shares_digest = np.repeat(digest_counts > 1, digest_counts)
    entries[shares_digest] = np.sort(
        entries[shares_digest], order=[*_FINGERPRINT_FIELDS, "document"]
    )
    group_starts = run_bounds(*[entries[name] for name in _FINGERPRINT_FIELDS])[:-1]
    combined = entries[group_starts]
    combined["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return combined


def _emit_duplicate_groups(blocks: Batches) -> Batches:
    def to_binary_array(values: np.ndarray) -> pa.Array:
        return from_bytes(
            values.tobytes(), np.arange(len(values) + 1) * values.itemsize
        ).cast(pa.binary())

    for entries in _merge_sorted_runs(blocks):
        duplicates = entries[entries["copies"] > 1]
        yield pa.record_batch(
            {
                "sha256": to_binary_array(duplicates["sha256"]),
                "representative": to_binary_array(duplicates["document"]),
                "copies": duplicates["copies"].copy(),
            }
        )
