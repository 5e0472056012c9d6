"""Sources for incremental jobs: stream files from a landing folder or replay a static table in batches."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwind.sources.files import Folder
from tillwind.sources.tables import RESPONSE_TABLES, SCHEMAS, table_path
from tillwind.workspace import new_scratch_folder, run_concurrently

BATCHES = 3

_FILES_PER_CORE = 4


def split_batches(
    df: DataFrame, key: str, num_batches: int = BATCHES
) -> dict[str, DataFrame]:
    """Split `df` into disjoint named batches by the hash of `key`. The batches are not in chronological order."""
    return {
        f"slice-{index + 1}-of-{num_batches}": df.filter(
            f"pmod(xxhash64({key}), {num_batches}) = {index}"
        )
        for index in range(num_batches)
    }


def file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `folder` using the declared schema of `table`.

    Each micro-batch is capped at a few files per core, so a backlog is processed in even batches.
    If the file limit is below the core count, responses are repartitioned to parse their JSON bodies in parallel.
    """
    num_cores = spark.sparkContext.defaultParallelism
    max_files = min(files_per_batch or math.inf, _FILES_PER_CORE * num_cores)
    stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )
    return (
        stream.repartition(num_cores, "response_id")
        if table in RESPONSE_TABLES and max_files < num_cores
        else stream
    )


def replay(
    spark: SparkSession, data_dir: str, table: str, batches: int = BATCHES
) -> DataFrame:
    """Replay a static table as a stream of at least `batches` micro-batches, for backfills.

    A table with enough files is streamed in place. Otherwise it is first copied to the
    shared scratch folder and split into as many files as needed.
    """
    folder = table_path(data_dir, table)
    if (num_files := Folder(spark, folder).count_data_files()) < batches:
        df = spark.read.schema(SCHEMAS[table]).parquet(folder)
        folder = new_scratch_folder(spark, f"replay-{table}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            folder
        )
        num_files = Folder(spark, folder).count_data_files()
    files_per_batch = math.ceil(num_files / batches)
    if files_per_batch > 1 and math.ceil(num_files / files_per_batch) < batches:
        files_per_batch -= 1
    return file_stream(spark, folder, table, files_per_batch)


def replay_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Call `replay` for each table concurrently and return the streams."""
    return run_concurrently(
        spark, *[partial(replay, spark, data_dir, table) for table in tables]
    )
