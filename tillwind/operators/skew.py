"""Hot key detection and joins for skewed data.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle. It does
not when one side is an aggregate on the join key, which is the usual case in these jobs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.stack import literal_rows, union_by_name
from tillwind.session import get_shuffle_partitions

MIN_HOT_ROWS_CONF_KEY = "spark.tillwind.minHotKeyRows"
MIN_HOT_ROWS = 2000

MAX_BROADCAST_BYTES = 32 * 2**20

_SAMPLES_PER_HOT_KEY = 20
_SALTS_PER_TASK = 4
_MAX_LISTED_KEYS = 200


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average shuffle partition. There is at most one such key per partition."""

    key_hash: str
    ways: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.ways)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes_sql = ", ".join(f"{key}L" for key in self.ways)
        return F.expr(f"{self.key_hash} IN ({hashes_sql})" if self else "false")

    def with_ways(self, frame: DataFrame) -> DataFrame:
        """Add `_ways`, the number of salt buckets for the row's key."""
        records = [
            {"_hash": key, "_ways": num_buckets}
            for key, num_buckets in self.ways.items()
        ]
        bucket_counts = literal_rows(
            frame.sparkSession, records, "_hash bigint, _ways int"
        )
        hashed = frame.withColumn("_hash", F.expr(self.key_hash))
        return (
            hashed.join(F.broadcast(bucket_counts), "_hash", "left")
            .drop("_hash")
            .fillna({"_ways": 1})
        )

    def scatter(self, frame: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return (
            self.with_ways(frame)
            .withColumn(salt_col, F.pmod(row_salt(frame), F.col("_ways")))
            .drop("_ways")
        )

    def replicate(self, frame: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return (
            self.with_ways(frame)
            .withColumn(salt_col, F.expr("explode(sequence(0L, _ways - 1L))"))
            .drop("_ways")
        )


def row_salt(frame: DataFrame) -> Column:
    """Return an evenly distributed salt that is deterministic across task retries.

    The input partition id is included to spread identical rows too. Map columns can't be hashed and are skipped.
    """
    return F.xxhash64(
        *[name for name, dtype in frame.dtypes if "map<" not in dtype],
        F.spark_partition_id(),
    )


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is worth splitting."""
    return int(spark.conf.get(MIN_HOT_ROWS_CONF_KEY, str(MIN_HOT_ROWS)))


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which values of `keys` are hot.

    The estimate affects only partitioning, never query results.
    """
    return find_hot_keys_of_each(frame, keys)[0]


def find_hot_keys_of_each(frame: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Find the hot keys for several sets of key columns in one pass."""
    num_partitions = get_shuffle_partitions(frame.sparkSession)
    min_rows = get_min_hot_rows(frame.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    dtypes = dict(frame.dtypes)
    hash_exprs = [
        "xxhash64({})".format(
            ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
        )
        for keys in key_sets
    ]
    top_counts = (
        frame.selectExpr(f"array({', '.join(hash_exprs)}) AS keys")
        .sample(fraction, seed=0)
        .selectExpr("posexplode(keys) AS (kind, key)")
        .groupingSets([["kind", "key"], []], "kind", "key")
        .count()
        .orderBy(F.desc("count"))
        .limit(len(hash_exprs) * num_partitions + 1)
    )
    counts = {(set_index, key): count for set_index, key, count in top_counts.collect()}
    rows_per_partition = counts.pop((None, None), 0) / len(hash_exprs) / num_partitions
    bucket_counts = [{} for _ in hash_exprs]
    for (set_index, key), count in counts.items():
        if count > rows_per_partition and count >= min_rows * fraction:
            bucket_counts[set_index][key] = math.ceil(
                _SALTS_PER_TASK * count / rows_per_partition
            )
    return [HotKeys(*args) for args in zip(hash_exprs, bucket_counts, strict=True)]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with few rows per key.

    Hot keys are salted across tasks and only their lookup rows are replicated; without hot keys
    this is a plain join. To avoid evaluating `rows` an extra time, pass `hot` computed on a subset of the
    join columns in a cheaper DataFrame with the same keys. `tasks` overrides the shuffle partition count.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join can't be salted: it would return the copied lookup rows"
        )
    hot = find_hot_keys(rows, on) if hot is None else hot
    if hot:
        rows = hot.scatter(rows, "_salt")
        lookup = hot.replicate(lookup, "_salt")
        on = [*on, "_salt"]
    if tasks:
        rows = rows.repartition(tasks, *on)
        lookup = lookup.repartition(tasks, *on)
    joined = rows.join(lookup, list(on), how)
    return joined.drop("_salt") if hot else joined


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to a checkpointed `lookup`, using a broadcast join if it is small enough, else a salted join.

    Without this size check, Spark learns the size of an aggregate only after shuffling all of `rows`.
    """
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, tasks=tasks)


def rows_with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching the distinct `keys`, avoiding a shuffle when `keys` is small.

    A short list of bigint keys becomes an `IN` filter, which enables data skipping on sorted files.
    """
    if [dtype for _, dtype in keys.dtypes] == ["bigint"]:
        key_values = [key for (key,) in keys.limit(_MAX_LISTED_KEYS + 1).collect()]
        if len(key_values) <= _MAX_LISTED_KEYS:
            return rows.filter(F.col(keys.columns[0]).isin(key_values))
    return lookup_join(rows, keys, keys.columns, "semi").select(*rows.columns)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left join that handles skew on either side. Keys hot on both are salted in two dimensions."""
    if how not in ("inner", "left"):
        raise ValueError(f"a many-to-many join is inner or left, not {how}")
    hot_left = find_hot_keys(left, on) if hot_left is None else hot_left
    hot_right = find_hot_keys(right, on) if hot_right is None else hot_right
    if not hot_right:
        return salted_join(left, right, on, how, hot_left)
    replicated_left = hot_right.replicate(left, "_right_salt")
    salted_right = hot_right.scatter(right, "_right_salt")
    joined = salted_join(
        replicated_left, salted_right, [*on, "_right_salt"], hot=hot_left
    ).drop("_right_salt")
    if how == "inner":
        return joined
    return union_by_name(
        [joined, salted_join(left, right.select(*on).distinct(), on, "anti", hot_left)]
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize expensive per-row work."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, key)
        if scan.rdd.getNumPartitions() < num_cores
        else scan
    )
