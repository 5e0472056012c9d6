"""Load landed weather responses into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.clock import time_of_day
from tillwind.operators.quality import require_no_rejects
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.schema import conform
from tillwind.plans.weather.readings import (
    CURRENT,
    FORECAST,
    HISTORY,
    RECENCY_COLUMNS,
    Feed,
    readings_with_postal_code,
    select_rejects,
    parse_responses,
)
from tillwind.sinks.table import Partitioning, Sink, Table
from tillwind.sources.landing import read_json_lines
from tillwind.sources.tables import WEATHER_RESPONSE_SCHEMA
from tillwind.workspace import cached, run_concurrently

WEATHER_TABLE_SCHEMA = """
    date date, time string, date_queried date, time_queried string,
    longitude decimal(10,7), latitude decimal(10,7), postal_code string, city string, province string,
    weather string, description string,
    temperature decimal(10,2), feels_like decimal(10,2), temperature_min decimal(10,2), temperature_max decimal(10,2),
    humidity int, visibility int, wind_speed double, wind_gust double, clouds int,
    rain_1h double, rain_3h double, snow_1h double, snow_3h double"""

# Columns of WEATHER_TABLE_SCHEMA omitted from each feed's table.
OMITTED_COLUMNS = {
    CURRENT.name: ["date_queried"],
    FORECAST.name: ["rain_3h", "snow_3h"],
    HISTORY.name: [],
}

# Maximum lengths of the string columns when stored in a database.
LOCATION_MAX_LENGTHS = {"postal_code": 6, "city": 30, "province": 30}
WEATHER_MAX_LENGTHS = {**LOCATION_MAX_LENGTHS, "weather": 50, "description": 255}

BY_POLL_DATE = Partitioning("poll_date", "CAST(queried_at AS DATE)")
BY_READING_DATE = Partitioning("reading_date", "CAST(reading_time AS DATE)")


def to_table_rows(readings: DataFrame, feed: Feed) -> DataFrame:
    """Conform readings to the schema of their feed's table.

    Current readings use the poll date as their `date`, even if they were taken before midnight.
    """
    with_time_columns = readings.withColumns(
        {
            "date": F.col("reading_time" if feed.listed else "queried_at").cast("date"),
            "time": time_of_day("reading_time"),
            "date_queried": F.col("queried_at").cast("date"),
            "time_queried": time_of_day("queried_at"),
        }
    )
    return conform(with_time_columns, WEATHER_TABLE_SCHEMA).drop(
        *OMITTED_COLUMNS[feed.name]
    )


def load_feed(
    responses: DataFrame,
    feed: Feed,
    table: Sink,
    quarantine: Sink,
    strict: bool = False,
) -> None:
    """Append a feed's readings to `table` and its rejects to `quarantine`.

    With `strict`, any reject fails the load before anything is written. Each body is parsed only once.
    """
    with cached(parse_responses(responses, feed)) as parsed:
        if strict:
            require_no_rejects(select_rejects(parsed).drop("body"))
        run_concurrently(
            responses.sparkSession,
            partial(table.append, to_table_rows(parsed.filter(feed.loadable), feed)),
            partial(quarantine.append, select_rejects(parsed)),
        )


def ingest_landed_files(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the `responses` table, partitioned by poll date, with the JSON Lines data in `landing_dir`.

    Malformed lines go to `quarantine` with their source file name. Returns the responses read back from the table.
    """
    table = Table(spark, f"{output_dir}/responses", BY_POLL_DATE)
    quarantine = Table(spark, f"{output_dir}/quarantine")
    with cached(read_json_lines(spark, landing_dir, WEATHER_RESPONSE_SCHEMA)) as lines:
        valid_lines = lines.filter("unreadable_line IS NULL").drop(
            "file_name", "unreadable_line"
        )
        malformed_lines = lines.filter("unreadable_line IS NOT NULL").select(
            "file_name", "unreadable_line"
        )
        run_concurrently(
            spark,
            partial(table.replace, valid_lines),
            partial(quarantine.replace, malformed_lines),
        )
    return table.read()


class ObservationTable:
    """A table with one row per postal code and hour, where newer polls supersede older ones."""

    KEY = ("postal_code", "reading_time")
    VALUES = ("weather", "temperature", "humidity", "wind_speed", "rain_1h", "snow_1h")

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, BY_READING_DATE)

    def merge(self, history: DataFrame, batch_id: str | None = None) -> None:
        """Upsert readings from history responses, rewriting only the affected date partitions.

        The latest reading is kept regardless of arrival order, so batches can arrive out of order or be replayed.
        """
        updates = readings_with_postal_code(history, HISTORY).select(
            *self.KEY, *RECENCY_COLUMNS, *self.VALUES
        )
        self.table.merge(
            updates,
            lambda df: deduplicate_by_key(df, self.KEY, RECENCY_COLUMNS),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the observations as of the last completed merge."""
        return self.table.read().select(
            *self.KEY, "response_id", "queried_at", *self.VALUES
        )
