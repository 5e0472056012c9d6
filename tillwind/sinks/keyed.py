"""Merge-on-read tables that apply small upserts and deletes by key without rewriting existing data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.skew import rows_with_keys
from tillwind.sinks.table import BatchId, Table, bucket_partitioning
from tillwind.workspace import checkpoint


class KeyedTable:
    """A table with primary key `keys`, bucketed by the first key column (the bucket key, `owner`).

    Writes append new versions of changed rows and tombstones for deleted rows. Reads return the latest version of
    each key, and compaction removes older versions. A write that affects most bucket keys rewrites their buckets
    instead. Input rows must have a non-null bucket key and unique primary keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self.keys, self.owner = list(keys), keys[0]
        self.table = Table(spark, path, bucket_partitioning(spark, self.owner, buckets))

    def read(self) -> DataFrame:
        """Return the current rows. Single-folder buckets have no duplicate keys and are read without a shuffle."""
        table = self.table
        uncompacted_buckets = {
            bucket for bucket in table.partitions if len(table.folders({bucket})) > 1
        }
        compacted_df = self._standing(
            table.read(set(table.partitions) - uncompacted_buckets)
        )
        return (
            compacted_df.union(self.current(table.read(uncompacted_buckets)))
            if uncompacted_buckets
            else compacted_df
        )

    def versions_of(self, bucket_keys: DataFrame) -> DataFrame | None:
        """Return all versions for the distinct `bucket_keys` without shuffling other rows, or None for a new table."""
        if not self.table.exists:
            return None
        return rows_with_keys(
            self.table.read(self.table.partitions_of(bucket_keys)), bucket_keys
        )

    def current(self, versions: DataFrame) -> DataFrame:
        """Return the latest row for each key in `versions`, excluding deleted keys."""
        return self._standing(self._latest(versions))

    def replace_owners(
        self, bucket_keys: DataFrame, df: DataFrame, batch: BatchId
    ) -> None:
        """Replace all rows for the distinct `bucket_keys` with `df`.

        If they make up at least half the bucket keys in the affected buckets, rewrite those buckets, since copying
        the unaffected rows is cheaper than computing a diff.
        """
        buckets = self.table.partitions_of(bucket_keys) if self.table.exists else set()
        if not self.table.folders(buckets):
            self.revise(None, df, batch)
            return
        existing_df = self.table.read(buckets)
        if (
            2 * bucket_keys.count()
            < existing_df.agg(F.approx_count_distinct(self.owner)).first()[0]
        ):
            self.revise(rows_with_keys(existing_df, bucket_keys), df, batch)
            return
        unaffected_keys = checkpoint(
            existing_df.select(self.owner).distinct().exceptAll(bucket_keys)
        )
        unaffected_df = self.current(rows_with_keys(existing_df, unaffected_keys))
        self.table.replace_partitions(
            self._as_version(df.unionByName(unaffected_df)), buckets, batch
        )

    def revise(self, versions: DataFrame | None, df: DataFrame, batch: BatchId) -> None:
        """Diff `df` against `versions` (from `versions_of`) and append the inserts, updates and tombstones."""
        changes = self._as_version(df)
        if versions is not None:
            is_new = F.col("version") > self.table.version
            comparison_df = (
                changes.unionByName(versions.select(*changes.columns))
                .groupBy(*self.keys)
                .agg(
                    F.max(F.when(is_new, F.col("row"))).alias("row"),
                    F.max_by("row", F.when(~is_new, F.col("version"))).alias("before"),
                )
            )
            changes = comparison_df.filter("row IS DISTINCT FROM before").select(
                *self.keys, "row", self._next_version()
            )
        self.table.append(self.table.clustered(changes), batch, combine=self._latest)

    def _next_version(self) -> Column:
        return F.lit(self.table.version + 1).alias("version")

    def _as_version(self, df: DataFrame) -> DataFrame:
        value_columns = [column for column in df.columns if column not in self.keys]
        return df.select(
            *self.keys, F.struct(*value_columns).alias("row"), self._next_version()
        )

    def _standing(self, latest_versions: DataFrame) -> DataFrame:
        return latest_versions.filter("row IS NOT NULL").select(*self.keys, "row.*")

    def _latest(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_key(versions, self.keys, ["version"])
