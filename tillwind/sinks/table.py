"""Parquet tables with atomic commits.

Each write goes to a new folder under `data/`. A numbered JSON manifest under `commits/` then
lists the table's active folders; appends compact small folders to keep the list short. If a job
fails before writing the manifest, the table stays at its last commit. Redelivered batches are
skipped. Files are never deleted, so concurrent readers are safe; `superseded_folders` lists
what a retention job can remove. Only one writer per table is supported at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwind.session import get_shuffle_partitions
from tillwind.sources.files import Folder
from tillwind.workspace import cached

BUCKETS_SETTING = "spark.tillwind.tableBuckets"
BUCKETS = 16

# Maximum number of folders in a partition before its small folders are compacted.
MAX_CHANGES = 16

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""

BatchId = str | int | None
"""Idempotency key for a write: a batch name or a monotonically increasing streaming micro-batch ID."""

MergeFunction = Callable[[DataFrame], DataFrame]


class Sink(Protocol):
    """The destination of a load job: a `Table` or a `DatabaseTable`."""

    def replace(self, df: DataFrame) -> None: ...

    def append(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


class Partitioning(NamedTuple):
    """Partition spec with one folder per value of `column`, which is computed from `expression`.

    Values should be simple and low-cardinality, such as days, months or bucket numbers. `small` means
    that a partition always fits in one task, because the calendar and the catalogue bound its row count.
    Files are sorted by the `sort_by` column to enable data skipping when filtering on it.
    """

    column: str
    expression: str
    small: bool = False
    sort_by: str | None = None


def bucket_partitioning(
    spark: SparkSession, key: str, buckets: int | None = None, span: int = 1
) -> Partitioning:
    """Build a partition spec that hash-buckets `key`, keeping each range of `span` consecutive values together.

    `buckets` defaults to `spark.tillwind.tableBuckets`. An existing table keeps its original bucket count.
    """
    buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))
    hash_input = key if span == 1 else f"{key} DIV {span}"
    return Partitioning(
        "bucket", f"pmod(xxhash64({hash_input}), {buckets})", sort_by=key
    )


@dataclass
class _Commit:
    number: int = 0
    schema: dict | None = None
    partitioning: Partitioning | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    micro_batch: int = -1


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"


def _batch_file(name: str) -> str:
    return f"batches/{sha256(name.encode()).hexdigest()}"


def _latest_commit(folder: Folder) -> int:
    """Find the latest commit number by exponential search, or return 0 if there are no commits.

    Commits are numbered consecutively from 1, so there is no need to list the thousands a stream can produce.
    """
    upper_bound = 1
    while folder.has(_commit_file(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not folder.has(_commit_file(n)),
        )
        - 1
    )


class Table:
    """A Parquet table stored at `path`, opened at its latest commit."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._state = _Commit(partitioning=partitioning)
        if latest_version := _latest_commit(self._folder):
            self._state = _Commit(
                **json.loads(self._folder.read_text(_commit_file(latest_version)))
            )
            self._state.partitioning = self._state.partitioning and Partitioning(
                *self._state.partitioning
            )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._state.number > 0

    @property
    def version(self) -> int:
        """The number of the latest commit."""
        return self._state.number

    @property
    def partitions(self) -> list[str]:
        """The names of the partitions that contain data files."""
        return sorted(self._state.folders)

    @property
    def partitioning(self) -> Partitioning | None:
        """The stored partition spec, or the requested one if the table doesn't exist yet."""
        return self._state.partitioning

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        if isinstance(batch, str):
            return batch in self._state.batches or self._folder.has(_batch_file(batch))
        return batch is not None and batch <= self._state.micro_batch

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the paths of the active data folders, optionally limited to `partitions`."""
        return [
            self._path_of(change_dir, partition)
            for partition, change_dirs in sorted(self._state.folders.items())
            if partitions is None or partition in partitions
            for change_dir in change_dirs
        ]

    def last_written(self) -> set[str]:
        """Return the partitions written by the latest commit."""
        prefix = f"change={self._state.number:08d}-"
        return {
            partition
            for partition, change_dirs in self._state.folders.items()
            if change_dirs[-1].startswith(prefix)
        }

    def superseded_folders(self) -> list[str]:
        """Return the data folders that the latest commit doesn't reference.

        Call this only when no writer is running, because the result includes uncommitted writes.
        """
        active_dirs = {
            change_dir
            for change_dirs in self._state.folders.values()
            for change_dir in change_dirs
        }
        return [
            f"{self.path}/data/{change_dir}"
            for change_dir in sorted(set(self._folder.names("data")) - active_dirs)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, with the partition column last."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._read(self.folders(partitions))

    def rows_like(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table projected to the columns of `df`, or return an empty DataFrame if it doesn't exist."""
        return self.read(partitions).select(*df.columns) if self.exists else df.limit(0)

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        if self.partitioning is None:
            return F.lit(_UNPARTITIONED)
        column = self.partitioning.column
        expression = self.partitioning.expression
        return F.expr(
            f"concat('{column}=', coalesce(CAST({expression} AS STRING), '{NULL_PARTITION}'))"
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        if self.partitioning is None:
            return {_UNPARTITIONED}
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.replace_folders(df, self.folders())

    def append(
        self,
        df: DataFrame,
        batch: BatchId = None,
        combine: MergeFunction = lambda df: df,
    ) -> None:
        """Append `df` unless `batch` has already been committed.

        If a partition then exceeds `MAX_CHANGES` folders, compact its small ones, applying `combine` to their rows.
        """
        if self.holds(batch):
            return
        self.replace_folders(df, (), batch)
        partitions_to_compact = [
            name
            for name, change_dirs in self._state.folders.items()
            if len(change_dirs) > MAX_CHANGES
        ]
        if small_folders := [
            folder
            for partition in partitions_to_compact
            for folder in self._small_folders(partition)
        ]:
            self.replace_folders(
                self.clustered(combine(self._read(small_folders))), small_folders
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: BatchId = None
    ) -> None:
        """Overwrite `partitions` with `df`, leaving the files of other partitions untouched."""
        if not self.holds(batch):
            self.replace_folders(self.clustered(df), self.folders(partitions), batch)

    def merge(
        self, changes: DataFrame, combine: MergeFunction, batch: BatchId = None
    ) -> None:
        """Upsert `changes` by rewriting the affected partitions, applying `combine` to their existing and new rows."""
        if self.holds(batch):
            return
        if not self._state.folders:
            self.replace_partitions(combine(changes), (), batch)
            return
        with cached(changes):
            affected_partitions = self.partitions_of(changes)
            self.replace_partitions(
                combine(self.rows_like(changes, affected_partitions).union(changes)),
                affected_partitions,
                batch,
            )

    def accumulate(
        self, changes: DataFrame, keys: Sequence[str], batch: BatchId = None
    ) -> None:
        """Merge `changes` by summing the existing and new values of every non-key column per key."""
        sums = [
            F.expr(f"sum({column}) AS {column}")
            for column in changes.columns
            if column not in keys
        ]
        self.merge(changes, lambda df: df.groupBy(*keys).agg(*sums), batch)

    def compact(self) -> None:
        """Compact the whole table into fewer files, preserving its rows and committed batch IDs."""
        self.replace(self.clustered(self.read()))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to write few files per table partition while still splitting large ones across tasks."""
        if self.partitioning is None:
            return df.hint("rebalance")
        df, (column, _, is_small, _) = self._with_partition(df), self.partitioning
        df = (
            df.repartition(get_shuffle_partitions(self.spark), column)
            if is_small
            else df.hint("rebalance", column)
        )
        return self.in_file_order(df)

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort `df` within partitions by the table's sort order, if it has one, without a shuffle."""
        if self.partitioning is None or not self.partitioning.sort_by:
            return df
        return self._with_partition(df).sortWithinPartitions(
            self.partitioning.column, self.partitioning.sort_by
        )

    def replace_folders(
        self, df: DataFrame, replaced_paths: Collection[str], batch: BatchId = None
    ) -> None:
        """Write `df` without repartitioning and commit it in place of the folders in `replaced_paths`."""
        state, df, replaced_paths, folders = (
            self._state,
            self._with_partition(df),
            set(replaced_paths),
            {},
        )
        for partition, change_dirs in state.folders.items():
            if retained_dirs := [
                change_dir
                for change_dir in change_dirs
                if self._path_of(change_dir, partition) not in replaced_paths
            ]:
                folders[partition] = retained_dirs
        if (
            folders
            and df.schema.simpleString()
            != StructType.fromJson(state.schema).simpleString()
        ):
            raise ValueError(
                f"the columns {df.schema.simpleString()} differ from those stored at {self.path}"
            )

        change_dir = f"change={state.number + 1:08d}-{uuid.uuid4().hex}"
        partition_columns = [state.partitioning.column] if state.partitioning else []
        df.write.partitionBy(*partition_columns).parquet(
            f"{self.path}/data/{change_dir}"
        )
        written_partitions = (
            [name for name in self._folder.names(f"data/{change_dir}") if "=" in name]
            if partition_columns
            else [_UNPARTITIONED]
        )
        for partition in written_partitions:
            folders.setdefault(partition, []).append(change_dir)

        # A commit records only its own batch name; earlier batches are tracked with one marker file each.
        for name in state.batches:
            if not self._folder.has(_batch_file(name)):
                self._folder.create_text(_batch_file(name), name)
        batches = [batch] if isinstance(batch, str) else []
        micro_batch = batch if isinstance(batch, int) else state.micro_batch
        commit = _Commit(
            state.number + 1,
            df.schema.jsonValue(),
            state.partitioning,
            folders,
            batches,
            micro_batch,
        )
        self._folder.create_text(
            _commit_file(commit.number), json.dumps(asdict(commit))
        )
        self._state = commit

    def _small_folders(self, partition: str) -> list[str]:
        """Select the folders to compact in a partition.

        To limit write amplification, take the two smallest, then each folder no larger than the running total.
        """
        selected_folders, total_bytes = [], 0
        for size, folder in sorted(
            (Folder(self.spark, path).size(), path)
            for path in self.folders({partition})
        ):
            if len(selected_folders) < 2 or size <= total_bytes:
                selected_folders.append(folder)
                total_bytes += size
        return selected_folders

    def _path_of(self, change_dir: str, partition: str) -> str:
        return f"{self.path}/data/{change_dir}/{partition}".rstrip("/")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._state.schema))
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).drop("change")

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partitioning is None or self.partitioning.column in df.columns:
            return df
        return df.withColumn(
            self.partitioning.column, F.expr(self.partitioning.expression)
        )
