"""Compact a table's small files into files of a target size."""

import math

from pyspark.sql import functions as F

from tillwind.operators.skew import row_salt
from tillwind.operators.stack import literal_rows
from tillwind.sinks.table import Table
from tillwind.sources.files import Folder

TARGET_FILE_BYTES = 128 * 2**20


def file_sizes(table: Table) -> dict[str, list[int]]:
    """Return the sizes in bytes of the active data files in each partition."""
    return {
        partition: [
            size
            for folder in table.folders({partition})
            for size in Folder(table.spark, folder).file_sizes()
        ]
        for partition in table.partitions
    }


def compact_files(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact the partitions that have too many files for their size, and return their names.

    A partition is compacted once it has at least twice its target file count, so one that fits in a single
    file always ends up as a single file.
    """
    compacted_partitions = set()
    # Compaction reduces the total size, so a rewritten partition may need even fewer files on the next pass.
    while target_counts := _target_file_counts(table, target_bytes):
        task_ranges, num_tasks = [], 0
        for partition, num_files in target_counts.items():
            task_ranges.append(
                {"_partition": partition, "_first": num_tasks, "_files": num_files}
            )
            num_tasks += num_files
        task_ranges_df = literal_rows(
            table.spark, task_ranges, "_partition string, _first int, _files int"
        )
        df = table.read(target_counts)
        repartitioned_df = (
            df.withColumns(
                {"_partition": table.partition_name(), "_salt": row_salt(df)}
            )
            .join(F.broadcast(task_ranges_df), "_partition")
            .repartitionById(
                num_tasks, F.expr("CAST(_first + pmod(_salt, _files) AS INT)")
            )
        )
        table.replace_folders(
            repartitioned_df.select(*df.columns), table.folders(target_counts)
        )
        compacted_partitions.update(target_counts)
    return sorted(compacted_partitions)


def _target_file_counts(table: Table, target_bytes: int) -> dict[str, int]:
    counts = {
        name: (len(sizes), math.ceil(sum(sizes) / target_bytes))
        for name, sizes in file_sizes(table).items()
    }
    return {
        name: target
        for name, (current, target) in counts.items()
        if current >= 2 * target > 0
    }
