"""Streaming jobs that maintain weather tables from raw API responses."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.functions.amounts import safe_divide
from tillwind.functions.clock import SECONDS_PER_HOUR, from_epoch
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.stack import union_by_name
from tillwind.plans.weather.loads import BY_READING_DATE
from tillwind.plans.weather.readings import (
    CURRENT,
    FORECAST,
    HISTORY,
    readings_with_postal_code,
    readings,
    parse_responses,
)
from tillwind.sinks.table import Partitioning, Table, bucket_partitioning
from tillwind.streaming.joins import start_stream_join
from tillwind.streaming.runner import BatchHandler, RunningQueries, start
from tillwind.workspace import cached, run_concurrently

READING_COLUMNS = [
    "response_id",
    "position",
    "queried_at",
    "postal_code",
    "reading_time",
    "weather",
    "temperature",
    "humidity",
    "wind_speed",
    "rain_1h",
    "snow_1h",
]

BY_WINDOW_DATE = Partitioning("window_date", "CAST(window_start AS DATE)")
BY_DAY_OF_HOUR = Partitioning(
    "day", f"hour DIV {24 * SECONDS_PER_HOUR}", sort_by="hour"
)


def start_append(
    current: DataFrame,
    forecasts: DataFrame,
    history: DataFrame,
    output: str,
    every: str | None = None,
) -> RunningQueries:
    """Append loadable readings from all feeds to `readings` exactly once, and rejected records to `quarantine`."""
    parsed_df = union_by_name(
        parse_responses(responses_df, feed).selectExpr(
            f"'{feed.name}' AS feed",
            *READING_COLUMNS,
            f"{feed.loadable} AS loadable",
            "reason",
            "body",
        )
        for feed, responses_df in [
            (CURRENT, current),
            (FORECAST, forecasts),
            (HISTORY, history),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            loadable_df = batch_df.filter("loadable").select("feed", *READING_COLUMNS)
            rejected_df = batch_df.filter("reason IS NOT NULL").select(
                "feed", "response_id", "position", "reason", "body"
            )
            run_concurrently(
                spark,
                partial(
                    Table(spark, f"{output}/readings").append, loadable_df, batch_id
                ),
                partial(
                    Table(spark, f"{output}/quarantine").append, rejected_df, batch_id
                ),
            )

    return start(parsed_df, process_batch, f"{output}/progress", every)


def start_history_dedupe(
    history: DataFrame, output: str, every: str | None = None
) -> RunningQueries:
    """Deduplicate historical readings and append them to `readings`. A revision counts as a new reading.

    The table doubles as deduplication state: each micro-batch is anti-joined against the matching date partitions.
    """
    columns = ["postal_code", "reading_time", "weather", "temperature", "humidity"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(batch_df.sparkSession, f"{output}/readings", BY_READING_DATE)
        with cached(batch_df.distinct()) as distinct_df:
            new_readings_df = distinct_df.join(
                table.rows_like(distinct_df, table.partitions_of(distinct_df)),
                columns,
                "anti",
            )
            table.append(table.clustered(new_readings_df), batch_id)

    return start(
        readings_with_postal_code(history, HISTORY).select(*columns),
        process_batch,
        f"{output}/progress",
        every,
    )


def start_latest_conditions(
    current: DataFrame, output: str, every: str | None = None
) -> RunningQueries:
    """Maintain the latest reading and total reading count per postal code in `conditions`."""
    latest_reading_expr = "max_by(struct(response_id, city, reading_time, weather, temperature), struct(dt, response_id)) AS newest"
    conditions_df = (
        readings_with_postal_code(current, CURRENT)
        .groupBy("postal_code")
        .agg(F.expr(latest_reading_expr), F.expr("count(*) AS readings"))
        .select("postal_code", "newest.*", "readings")
    )
    upsert = _make_upsert_handler(
        f"{output}/conditions",
        bucket_partitioning(current.sparkSession, "postal_code"),
        ["postal_code"],
    )
    return start(conditions_df, upsert, f"{output}/progress", every, mode="update")


def start_city_windows(
    current: DataFrame, output: str, stale_hours: int = 2, every: str | None = None
) -> RunningQueries:
    """Maintain temperature and wind aggregates per city in `windows`.

    Uses six-hour event-time windows that slide every two hours. The table is the job's only state: each
    micro-batch merges its counts, sums and min/max values into the affected date partitions. Readings
    that were more than `stale_hours` old when polled are written to `stale` instead.
    """
    stale_condition = f"lead_seconds < {-stale_hours * SECONDS_PER_HOUR}"
    group_keys = ["province", "city", "window_start"]

    def merge_aggregates(partial_aggregates_df: DataFrame) -> DataFrame:
        return partial_aggregates_df.groupBy(*group_keys).agg(
            F.expr("sum(readings) AS readings"),
            F.expr("min(min_temperature) AS min_temperature"),
            F.expr("max(max_temperature) AS max_temperature"),
            safe_divide("sum(temperature_sum)", "sum(readings)").alias(
                "mean_temperature"
            ),
            F.expr("max(max_wind_speed) AS max_wind_speed"),
            F.expr("CAST(sum(temperature_sum) AS DECIMAL(38, 2)) AS temperature_sum"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            windowed_df = batch_df.filter(f"NOT ({stale_condition})").select(
                "*", F.window("reading_time", "6 hours", "2 hours")
            )
            partial_aggregates_df = windowed_df.selectExpr(
                "province",
                "city",
                "window.start AS window_start",
                "1 AS readings",
                "wind_speed AS max_wind_speed",
                *[
                    f"temperature AS {name}"
                    for name in (
                        "min_temperature",
                        "max_temperature",
                        "temperature_sum",
                    )
                ],
            )
            run_concurrently(
                spark,
                partial(
                    Table(spark, f"{output}/windows", BY_WINDOW_DATE).merge,
                    merge_aggregates(partial_aggregates_df),
                    merge_aggregates,
                    batch_id,
                ),
                partial(
                    Table(spark, f"{output}/stale").append,
                    batch_df.filter(stale_condition),
                    batch_id,
                ),
            )

    return start(readings(current, CURRENT), process_batch, f"{output}/progress", every)


def start_forecast_misses(
    forecasts: DataFrame,
    current: DataFrame,
    output: str,
    degrees: Decimal = Decimal(3),
    every: str | None = None,
) -> RunningQueries:
    """Append forecasts to `misses` if they differ by at least `degrees` from an observation for the same postal code and hour."""
    predicted_df = (
        readings_with_postal_code(forecasts, FORECAST)
        .filter("lead_seconds >= 0")
        .selectExpr(
            "postal_code",
            "dt AS hour",
            "response_id AS forecast_response_id",
            "position",
            "temperature AS predicted",
        )
    )
    measured_df = readings_with_postal_code(current, CURRENT).selectExpr(
        "postal_code",
        f"dt - pmod(dt, {SECONDS_PER_HOUR}) AS hour",
        "response_id AS current_response_id",
        "temperature AS measured",
    )

    def build_alerts(joined_df: DataFrame) -> DataFrame:
        return joined_df.filter(f"abs(predicted - measured) >= {degrees}").select(
            "current_response_id",
            "forecast_response_id",
            "position",
            "postal_code",
            from_epoch("hour").alias("forecast_time"),
            F.expr("CAST(predicted - measured AS DECIMAL(10, 2)) AS error"),
        )

    return start_stream_join(
        predicted_df,
        measured_df,
        ["postal_code", "hour"],
        BY_DAY_OF_HOUR,
        build_alerts,
        output,
        "misses",
        every,
    )


def _make_upsert_handler(
    path: str, partitioning: Partitioning, keys: list[str]
) -> BatchHandler:
    """Return a batch handler that upserts aggregate rows, keeping the row with the highest `readings` count per key.

    Replayed micro-batches are merged again rather than skipped, because the state store only commits
    a batch once its rows are consumed. The merge is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Repartition to clear the aggregate's sort order; otherwise Spark 4.1 fails to cache the micro-batch.
        updates_df = updates_df.repartition(*keys)
        Table(updates_df.sparkSession, path, partitioning).merge(
            updates_df, lambda df: deduplicate_by_key(df, keys, ["readings"])
        )

    return upsert_batch
