"""Inverted index that generates candidate pairs of set families for the Jaccard join, using prefix filtering.

Shingles are ordered by ascending frequency. Similar sets share shingles in their prefixes, so only prefixes are
indexed. Each posting list is split into blocks by set size, and each block is sorted by the shingle's position in its
set. A probe visits only blocks of feasible sizes (length filter), and skips the rest of a block once the required
overlap can no longer be reached (positional filter).

Sets whose prefixes end among the same shingles would co-occur in many posting lists. They are grouped into a *family*,
which is indexed once per block, at its earliest position. This keeps posting lists short for large clusters of near
duplicates. Families and the frequency order affect only performance, never which matches are found.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_offsets,
    expand_ranges,
    run_bounds,
    to_lists,
)
from tillwind.llm.corpus import document_key
from tillwind.llm.shingles import (
    JaccardSimilarity,
    count_shingles,
    counter_index,
    shingle_sets,
)
from tillwind.operators.skew import find_hot_keys
from tillwind.workspace import materialize_to_parquet

# Prefixes are long enough for similar sets to share this many shingles, so chance matches can be filtered out.
MIN_PREFIX_MATCHES = 3

_MAX_PAIRS_PER_BATCH = 2**20
_PROFILE_SCHEMA = """document binary, digest binary, size int, family bigint, strangeness int, crowded boolean,
                     prefix array<bigint>"""
_POSTING_COLUMNS = ["token", "tile", "size", "position", "family"]


def profile_sets(
    docs: DataFrame, similarity: JaccardSimilarity, counter_bits: int
) -> DataFrame:
    """Compute the `digest`, `size`, `family` and `prefix` of each row's shingle set.

    `strangeness` counts the shingles rarer than those typical of the family; `crowded` flags potentially large families.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(
        count_shingles(docs, similarity.words, counter_bits)
    )
    profiles = docs.select(document_key(), "text").mapInArrow(
        partial(_profile_batches, similarity, frequency), _PROFILE_SCHEMA
    )
    return materialize_to_parquet(profiles, "set-profiles")


def find_candidate_family_pairs(
    profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return candidate pairs with `family_a` < `family_b`, a superset of the family pairs that have similar sets."""
    postings = profiles.select(
        "family", "size", "crowded", F.posexplode("prefix").alias("position", "token")
    )
    family_postings = (
        postings.filter("crowded")
        .groupBy("token", "size", "family")
        .agg(F.min("position").alias("position"))
    )
    postings = (
        postings.filter("NOT crowded")
        .drop("crowded")
        .unionByName(materialize_to_parquet(family_postings, "family-postings"))
    )
    posting_lists = (
        _split_long_posting_lists(postings)
        .select(*_POSTING_COLUMNS)
        .repartition("token", "tile")
    )
    partial_counts = posting_lists.sortWithinPartitions("token", "tile").mapInArrow(
        partial(_probe_posting_lists, similarity),
        "family_a bigint, family_b bigint, meetings bigint",
    )
    pairs = partial_counts.groupBy("family_a", "family_b").agg(
        F.sum("meetings").alias("meetings")
    )
    return pairs.filter(F.col("meetings") >= MIN_PREFIX_MATCHES).drop("meetings")


def _profile_batches(
    similarity: JaccardSimilarity, frequency: Broadcast, batches: Batches
) -> Batches:
    counters = frequency.value
    large_family_threshold = 2 * counters.mean() + 16

    def profile_set(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        if not size:
            return digest, 0, 0, 0, False, shingles
        counts = counters[counter_index(shingles, len(counters))]
        # Positive floats have the same order as their bit patterns, so one integer sort orders by count, then hash.
        order = np.sort(counts.view(np.int32).astype(np.int64) << 32 | np.arange(size))
        order = (
            order[: size - similarity.min_partner_size(size) + MIN_PREFIX_MATCHES]
            & 0xFFFFFFFF
        )
        boundary_count = counts[
            order[: size - similarity.min_overlap(2 * size) + MIN_PREFIX_MATCHES][-1]
        ]
        is_rare = counts < boundary_count / 2
        typical_shingles = shingles[~is_rare & (counts <= 2 * boundary_count)]
        family = xxhash.xxh3_64_intdigest(typical_shingles[:2].tobytes()) >> 1
        return (
            digest,
            size,
            family,
            np.count_nonzero(is_rare),
            bool(boundary_count > large_family_threshold),
            shingles[order],
        )

    for batch in split_batches(batches, "text"):
        *columns, prefixes = zip(
            *map(profile_set, shingle_sets(batch["text"], similarity.words)),
            strict=True
        )
        column_types = [pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.bool_()]
        prefix_column = to_lists(
            np.concatenate(prefixes).view(np.int64),
            sizes_to_offsets([len(prefix) for prefix in prefixes]),
        )
        yield pa.record_batch(
            [batch["document"], *map(pa.array, columns, column_types), prefix_column],
            names=[
                "document",
                "digest",
                "size",
                "family",
                "strangeness",
                "crowded",
                "prefix",
            ],
        )


def _split_long_posting_lists(postings: DataFrame) -> DataFrame:
    """Mitigate skew by splitting each hot token's posting list into buckets, with one `tile` per pair of buckets."""
    hot_keys = find_hot_keys(postings, ["token"])
    if not hot_keys:
        return postings.withColumn("tile", F.lit(0))
    replicated = hot_keys.with_ways(postings).selectExpr(
        "*",
        "CAST(pmod(family, _ways) AS int) AS part",
        "explode(sequence(0, _ways - 1)) AS other",
    )
    tile = F.expr("least(part, other) * _ways + greatest(part, other)")
    return replicated.filter("part != other OR _ways = 1").withColumn("tile", tile)


def _probe_posting_lists(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    carryover = np.zeros((len(_POSTING_COLUMNS), 0), np.int64)
    for batch in batches:
        postings = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        last_list_start = run_bounds(*postings[:2])[-2]
        yield from _probe(similarity, postings[:, :last_list_start])
        carryover = postings[:, last_list_start:]
    yield from _probe(similarity, carryover)


def _probe(similarity: JaccardSimilarity, postings: np.ndarray) -> Batches:
    """Match each posting against sets of equal or smaller size in its posting list. The lists must be complete."""
    lengths = np.diff(run_bounds(*postings[:2]))
    is_shared = np.repeat(lengths > 1, lengths)
    size, position, family = postings[2:, is_shared]
    block_key = np.repeat(np.arange(len(lengths)), lengths)[is_shared] << 32 | size
    order = np.lexsort([position, family, block_key])
    order = order[run_bounds(block_key[order], family[order])[:-1]]
    order = order[np.lexsort([position[order], block_key[order]])]
    block_key = block_key[order]
    size = size[order]
    position = position[order]
    family = family[order]

    bounds = run_bounds(block_key)
    own_block = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first_block = np.searchsorted(
        block_key[bounds[:-1]], block_key - size + similarity.min_partner_size(size)
    )
    position_key = own_block << 32 | position
    for probe, block in _expand_ranges_in_batches(first_block, own_block + 1):
        min_overlap = similarity.min_overlap(size[probe] + size[bounds[block]])
        in_prefix = position[probe] < size[probe] - min_overlap + MIN_PREFIX_MATCHES
        probe = probe[in_prefix]
        block = block[in_prefix]
        min_overlap = min_overlap[in_prefix]
        scan_end = np.searchsorted(
            position_key,
            block << 32 | size[bounds[block]] - min_overlap + MIN_PREFIX_MATCHES,
        )
        for scan_idx, posting_idx in _expand_ranges_in_batches(
            bounds[block], np.minimum(scan_end, probe)
        ):
            pairs = np.sort([family[probe[scan_idx]], family[posting_idx]], axis=0)
            # Very small sets may share fewer than MIN_PREFIX_MATCHES shingles, so a single match qualifies them.
            match_counts = np.where(
                min_overlap[scan_idx] < MIN_PREFIX_MATCHES, MIN_PREFIX_MATCHES, 1
            )
            matches = pa.table(
                {"family_a": pairs[0], "family_b": pairs[1], "meetings": match_counts}
            ).filter(pairs[0] != pairs[1])
            pair_counts = matches.group_by(
                ["family_a", "family_b"], use_threads=False
            ).aggregate([("meetings", "sum")])
            yield from pair_counts.rename_columns({"meetings_sum": "meetings"}).select(
                matches.column_names
            ).to_batches()


def _expand_ranges_in_batches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bounds = run_bounds(
        sizes_to_offsets(np.maximum(ends - starts, 0))[:-1] // _MAX_PAIRS_PER_BATCH
    )
    for batch_start, batch_end in zip(bounds[:-1], bounds[1:], strict=True):
        range_idx, values = expand_ranges(
            starts[batch_start:batch_end], ends[batch_start:batch_end]
        )
        yield batch_start + range_idx, values
