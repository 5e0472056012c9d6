"""Balance shards by bytes, tokens and row count simultaneously, using vector bin packing.

Rows with identical text are grouped into the same shard. In descending order of size, each group is assigned to the
shard whose residual capacity has the largest dot product with its demand (Panigrahy, Talwar, Uyeda and Wieder, 2011).

The heuristic is sequential, so groups are hashed into bounded-size partitions (the `lane` column), each of which packs
an equal fraction of every shard. Groups too large to balance within a partition are assigned first, on the driver;
their number is bounded by a multiple of the shard count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import splitmix64
from tillwind.llm.corpus import document_key, extract_doc_id, pack_rows, unpack_rows
from tillwind.llm.expressions import null_to_empty, word_count
from tillwind.operators.running import running_sum_in_blocks
from tillwind.operators.skew import salted_join
from tillwind.operators.stack import literal_rows
from tillwind.workspace import materialize_to_parquet

# Size of a row excluding its text.
ROW_OVERHEAD_BYTES = 16

# Weight of each dimension in the dot product. Bytes take priority when not all dimensions can be balanced.
RESOURCE_WEIGHTS = {"bytes": 1.0, "tokens": 0.25, "rows": 0.1}

GROUPS_PER_LANE = 4096

# Only groups above this fraction of a shard can be assigned first, which caps them at 3 / fraction per shard.
_MIN_LARGE_GROUP_FRACTION = 1 / 256
# Maximum fraction of a shard taken by each split of an oversized group, unless the split is a single row.
_SPLIT_FRACTION = 1 / 16


def assign_shards(
    docs: DataFrame, shards: int, tokens: Column | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `bytes`, `tokens`, `text_crc32`, `shard` and `slot` (consecutive index in the shard).

    `tokens` defaults to the word count. Null text is treated as empty, and each duplicate row gets its own slot.
    A group is split only if it exceeds a whole shard. Slots are ordered by ID and ties between shards are broken by
    hash, so the result is independent of input partitioning. Other columns are ignored; empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = null_to_empty()
    rows = materialize_to_parquet(
        docs.select(
            document_key(),
            F.xxhash64(text).alias("group"),
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("bytes"),
            (
                word_count(text)
                if tokens is None
                else F.coalesce(tokens.cast("long"), F.lit(0))
            ).alias("tokens"),
            F.lit(1).alias("rows"),
            F.crc32(text).alias("text_crc32"),
        ),
        "shard-rows",
    )
    totals = rows.select(
        *[F.sum(name).alias(name) for name in RESOURCE_WEIGHTS]
    ).first()
    demands = [
        (F.sum(name) / (totals[name] or 1) * shards).alias(name)
        for name in RESOURCE_WEIGHTS
    ]
    rows = _split_oversized(rows, demands)
    groups = materialize_to_parquet(rows.groupBy("group").agg(*demands), "shard-groups")
    assigned = materialize_to_parquet(
        salted_join(rows, _assign_groups_to_shards(groups, shards), ["group"]),
        "shard-places",
    )
    numbered = running_sum_in_blocks(
        assigned, "filled", "rows", partition_by=["shard"], order_by=["document"]
    )
    return numbered.select(
        extract_doc_id("document").alias("doc_id"),
        "bytes",
        "tokens",
        "text_crc32",
        "shard",
        F.expr("filled - 1 AS slot"),
        "document",
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, tokens: Column | None = None
) -> None:
    """Write the rows as Parquet to the new directory `path`, partitioned by `shard` and sorted by `slot`."""
    assignments = assign_shards(docs, shards, tokens).select(
        "document", "shard", "slot"
    )
    rows = salted_join(
        assignments, pack_rows(docs).dropDuplicates(["document"]), ["document"]
    )
    sharded = unpack_rows(rows, shard=F.col("shard"), slot=F.col("slot"))
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def pack_vectors(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the bin index for each row of `demands`, updating the `residual` capacity (one row per bin) in place.

    Only bins with enough byte capacity are candidates. If none fits, the item goes to the bin with the most free bytes.
    """
    weighted = demands * list(RESOURCE_WEIGHTS.values())
    bins = np.empty(len(demands), np.int32)
    for item in np.argsort(-(weighted * demands).sum(axis=1), kind="stable"):
        has_capacity = residual[:, 0] >= min(demands[item, 0], residual[:, 0].max())
        bins[item] = best_bin = np.where(
            has_capacity, residual @ weighted[item], -np.inf
        ).argmax()
        residual[best_bin] -= demands[item]
    return bins


def _split_oversized(rows: DataFrame, demands: list[Column]) -> DataFrame:
    """Split groups larger than a shard round-robin into subgroups. There are fewer than three such groups per shard."""
    shard_fraction = F.greatest(*RESOURCE_WEIGHTS)
    oversized = rows.groupBy("group").agg(*demands).filter(shard_fraction > 1)
    split_counts = [
        row.asDict()
        for row in oversized.select(
            "group", F.ceil(shard_fraction / _SPLIT_FRACTION).alias("pieces")
        ).collect()
    ]
    if not split_counts:
        return rows
    split_counts_df = F.broadcast(
        literal_rows(rows.sparkSession, split_counts, "group bigint, pieces bigint")
    )
    rows_to_split = rows.join(split_counts_df, "group")
    numbered = running_sum_in_blocks(
        rows_to_split, "number", "rows", partition_by=["group"], order_by=["document"]
    )
    regrouped = numbered.withColumn(
        "group", F.expr("xxhash64(group, number % pieces)")
    ).select(*rows.columns)
    return rows.join(split_counts_df, "group", "anti").unionByName(regrouped)


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Return the `shard` for each `group`. Demands are expressed as fractions of one shard's capacity."""
    num_partitions = max(
        1, math.ceil(groups.count() / max(GROUPS_PER_LANE, 16 * shards))
    )
    is_large = F.greatest(*RESOURCE_WEIGHTS) > max(
        _MIN_LARGE_GROUP_FRACTION, 1 / (2 * num_partitions)
    )
    large_groups = groups.filter(is_large).toArrow().sort_by("group")
    residual = np.ones((shards, len(RESOURCE_WEIGHTS)))
    large_assignments = pa.table(
        {
            "group": large_groups["group"],
            "shard": pack_vectors(_demand_matrix(large_groups), residual),
        }
    )

    def assign_partition(partition: pa.Table) -> pa.Table:
        return _pack_partition(residual / num_partitions, partition)

    schema = "group bigint, shard int"
    partitioned = (
        groups.filter(~is_large)
        .withColumn("lane", F.pmod("group", num_partitions))
        .groupBy("lane")
    )
    return partitioned.applyInArrow(assign_partition, schema).unionByName(
        literal_rows(groups.sparkSession, large_assignments.to_pylist(), schema)
    )


def _pack_partition(residual: np.ndarray, groups: pa.Table) -> pa.Table:
    groups = groups.sort_by("group")
    # Vary the tie-breaking order by partition; otherwise one shard would get every partition's largest group.
    shard_order = np.argsort(
        splitmix64(
            np.arange(len(residual), dtype=np.uint64)
            + groups["lane"][0].as_py() * len(residual)
        )
    )
    shards = shard_order[pack_vectors(_demand_matrix(groups), residual[shard_order])]
    return pa.table({"group": groups["group"], "shard": shards.astype(np.int32)})


def _demand_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in RESOURCE_WEIGHTS])
