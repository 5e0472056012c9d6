"""Streaming job definitions, with entry points to run them incrementally on new files or as a backfill."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwind.sinks.keyed import KeyedTable
from tillwind.sinks.table import Table
from tillwind.sources.batches import file_stream, replay_all
from tillwind.sources.tables import read_tables, table_path
from tillwind.streaming import bakery, customers, weather
from tillwind.streaming.runner import RunningQueries, await_termination
from tillwind.workspace import new_scratch_folder


@dataclass(frozen=True)
class StreamJob:
    """A job that maintains `table`. `start` takes the input `streams`, static tables (`at_rest`) and an output directory.

    `keyed` opens the table if it stores versioned rows. `working` lists internal columns to drop from the result.
    """

    start: Callable[..., RunningQueries]
    table: str
    streams: tuple[str, ...]
    at_rest: tuple[str, ...] = ()
    keyed: Callable[[SparkSession, str], KeyedTable] | None = None
    working: tuple[str, ...] = ()

    def result(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the job's current output table, excluding internal columns and the partition column."""
        if self.keyed:
            return self.keyed(spark, output).read()
        table = Table(spark, f"{output}/{self.table}")
        df = table.read().drop(*self.working)
        return df.drop(table.partitioning.column) if table.partitioning else df


STREAM_JOBS = {
    "weather_append": StreamJob(
        weather.start_append,
        "readings",
        ("current_responses", "forecast_responses", "history_responses"),
    ),
    "history_dedupe": StreamJob(
        weather.start_history_dedupe, "readings", ("history_responses",)
    ),
    "latest_conditions": StreamJob(
        weather.start_latest_conditions, "conditions", ("current_responses",)
    ),
    "city_weather_windows": StreamJob(
        weather.start_city_windows,
        "windows",
        ("current_responses",),
        working=("temperature_sum",),
    ),
    "forecast_misses": StreamJob(
        weather.start_forecast_misses,
        "misses",
        ("forecast_responses", "current_responses"),
    ),
    "top_articles": StreamJob(bakery.start_top_articles, "board", ("bakery_sales",)),
    "quality_counters": StreamJob(
        bakery.start_quality_counters, "counters", ("bakery_sales",)
    ),
    "conversion_orders": StreamJob(
        customers.start_conversion_orders,
        "conversion_orders",
        ("conversions", "order_facts"),
        ("product_dimension",),
    ),
    "customer_week_totals": StreamJob(
        customers.start_week_totals,
        "customer_weeks",
        ("order_facts",),
        ("date_dimension",),
        keyed=customers.week_totals_table,
    ),
    "customer_order_streaks": StreamJob(
        customers.start_order_streaks,
        "streaks",
        ("order_facts",),
        keyed=customers.streaks_table,
    ),
}


def start_job(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    output: str,
    every: str | None = None,
) -> RunningQueries:
    """Start a job that processes the source files added since its last run with the same `output`."""
    streams = [
        file_stream(spark, table_path(data_dir, table_name), table_name)
        for table_name in job.streams
    ]
    return job.start(
        *streams, *read_tables(spark, data_dir, *job.at_rest), output, every=every
    )


def backfill(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full source tables through a job in multiple micro-batches and return its output table."""
    output = new_scratch_folder(spark, f"stream-{job.table}")
    streams = replay_all(spark, data_dir, *job.streams)
    await_termination(
        job.start(*streams, *read_tables(spark, data_dir, *job.at_rest), output)
    )
    return job.result(spark, output)
