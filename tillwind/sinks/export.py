"""Exports that are globally sorted when their files are read in filename order."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.operators.skew import row_salt
from tillwind.session import get_shuffle_partitions
from tillwind.sinks.table import Table

# Spark pads part file numbers to five digits; beyond this limit, filenames no longer sort in partition order.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, order_by: Sequence[Column | str], table: Table) -> None:
    """Overwrite `table` with `df` sorted by `order_by`. Rows with equal sort keys can span files to avoid skew."""
    salted_df = df.withColumn("_tie", _tie_breaker(df))
    partition_args = (
        [MAX_FILES] if get_shuffle_partitions(df.sparkSession) > MAX_FILES else []
    )
    table.replace(
        salted_df.repartitionByRange(*partition_args, *order_by, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*order_by)
    )


def read_with_positions(table: Table) -> DataFrame:
    """Read a sorted export and add a 1-based `position` column without shuffling the rows."""
    table_df = table.read()
    indexed_df = (
        table.spark.read.schema(table_df.schema)
        .parquet(*table.folders())
        .selectExpr("*", "_metadata.file_name AS _file", "_metadata.row_index AS _row")
    )
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the unpartitioned window and the broadcast handle at most MAX_FILES rows.
    file_offsets = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", F.sum("count").over(preceding_files).alias("_before"))
    )
    return indexed_df.join(F.broadcast(file_offsets), "_file").selectExpr(
        "coalesce(_before, 0) + _row + 1 AS position", *table_df.columns
    )


def source_row_metadata(df: DataFrame) -> Column | None:
    """Return a struct of each row's `file_path` and `row_index`, or None if `df` isn't read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in df.select(metadata).schema[0].dataType.names:
        return None
    return F.struct(
        metadata.file_path.alias("file_path"), metadata.row_index.alias("row_index")
    )


def _tie_breaker(df: DataFrame) -> Column:
    """Hash each row's source file and row index, falling back to `row_salt` if they are unavailable.

    The source position distinguishes even adjacent duplicate rows and is deterministic across retries.
    """
    metadata = source_row_metadata(df)
    return row_salt(df) if metadata is None else F.xxhash64(metadata)
