"""Entry points that run the death register jobs on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.deaths import assembly
from tillwind.sinks.table import Table
from tillwind.sources.tables import read_table
from tillwind.workspace import new_scratch_folder


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "death_responses")


def death_register_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated register from overlapping pages and report the missing ranges to refetch."""
    return assembly.assemble_register(
        _pages(spark, data_dir), new_scratch_folder(spark, "death-register")
    )
