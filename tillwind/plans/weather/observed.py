"""Time series and aggregates of observed weather."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import safe_divide
from tillwind.functions.clock import SECONDS_PER_HOUR, from_epoch
from tillwind.functions.sketches import quantile_estimates
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.running import full_window_mean
from tillwind.operators.series import fill_gaps_in_chunks, assign_run_ids
from tillwind.operators.stack import union_by_name
from tillwind.plans.weather.readings import (
    HISTORY,
    RECENCY_COLUMNS,
    Feed,
    readings_with_postal_code,
    latest_observations,
    readings,
)

PRECIPITATION = "coalesce(rain_1h, 0) + coalesce(snow_1h, 0)"

# Feeds ordered from lowest to highest priority.
FEED_PRIORITY = ("forecast", "current", "history")


def daily_city_weather(history: DataFrame) -> DataFrame:
    """Compute the temperature range, mean precipitation and most frequent weather condition per city and UTC day."""
    day_keys = ["province", "city", "date"]
    observations = latest_observations(
        history, "province", "city", "weather", "temperature", "rain_1h", "snow_1h"
    )
    # Grouping sets aggregate by weather condition and list each day's distinct postal codes in a single pass.
    partial_aggregates = (
        observations.withColumn("date", from_epoch("dt").cast("date"))
        .groupingSets(
            [[*day_keys, "weather"], [*day_keys, "postal_code"]],
            *day_keys,
            "weather",
            "postal_code",
        )
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("min(temperature) AS coldest"),
            F.expr("max(temperature) AS warmest"),
            F.expr("sum(temperature) AS degrees"),
            F.expr(f"sum({PRECIPITATION}) AS millimetres"),
        )
    )
    hour_count_sql, temperature_sum_sql, precipitation_sum_sql = (
        f"sum({column}) FILTER (WHERE weather IS NOT NULL)"
        for column in ("hours", "degrees", "millimetres")
    )
    return partial_aggregates.groupBy(*day_keys).agg(
        F.expr(f"{hour_count_sql} AS observations"),
        F.expr("count(postal_code) AS locations"),
        F.expr("min(coldest) AS min_temperature"),
        F.expr("max(warmest) AS max_temperature"),
        safe_divide(temperature_sum_sql, hour_count_sql).alias("mean_temperature"),
        safe_divide(precipitation_sum_sql, hour_count_sql).alias(
            "mean_hourly_precipitation"
        ),
        F.expr(
            "min_by(weather, struct(-hours, weather)) FILTER (WHERE weather IS NOT NULL) AS prevailing_weather"
        ),
    )


def hourly_grid(history: DataFrame, window_hours: int = 24) -> DataFrame:
    """Return each postal code's hourly temperature and rolling mean, from its first observation to its last.

    Missing hours are forward-filled, and `hours_stale` gives the age of the filled value.
    """
    hourly_observations = (
        latest_observations(history, "temperature")
        .filter(f"dt % {SECONDS_PER_HOUR} = 0")
        .selectExpr("postal_code", f"dt DIV {SECONDS_PER_HOUR} AS hour", "temperature")
    )
    gap_filled = fill_gaps_in_chunks(
        hourly_observations, ["postal_code"], "hour", lead_in=window_hours - 1
    )
    chunk_window = Window.partitionBy("postal_code", "chunk").orderBy("hour")
    mean_hundredths = full_window_mean(
        "CAST(temperature * 100 AS BIGINT)", chunk_window, window_hours
    )
    return (
        gap_filled.withColumn("hundredths", mean_hundredths)
        .filter("NOT is_lead_in")
        .select(
            "postal_code",
            from_epoch(f"hour * {SECONDS_PER_HOUR}").alias("reading_time"),
            "temperature",
            F.expr("CAST(gap AS INT) AS hours_stale"),
            F.expr(f"hundredths / 100 AS mean_{window_hours}h"),
        )
    )


def precipitation_spells(history: DataFrame) -> DataFrame:
    """Summarize runs of consecutive hours with precipitation per postal code. A dry or missing hour ends a run."""
    wet_hours = (
        latest_observations(history, "rain_1h", "snow_1h")
        .withColumn("amount", F.expr(PRECIPITATION))
        .filter("amount > 0")
    )
    return (
        assign_run_ids(
            wet_hours,
            ["postal_code"],
            ["dt"],
            "dt",
            continues=f"dt = previous + {SECONDS_PER_HOUR}",
        )
        .groupBy("postal_code", "run")
        .agg(
            from_epoch("min(dt)").alias("first_hour"),
            from_epoch("max(dt)").alias("last_hour"),
            F.expr("CAST(count(*) AS INT) AS hours"),
            F.expr("sum(amount) AS total_mm"),
            F.expr("max(amount) AS peak_mm"),
        )
        .drop("run")
    )


def temperature_spikes(history: DataFrame, threshold_degrees: int = 10) -> DataFrame:
    """Return observations at least `threshold_degrees` above both adjacent hours, or that far below both."""
    location_window = Window.partitionBy("postal_code").orderBy("dt")
    return (
        latest_observations(history, "temperature")
        .select(
            "postal_code",
            from_epoch("dt").alias("reading_time"),
            "temperature",
            F.max("temperature")
            .over(location_window.rangeBetween(-SECONDS_PER_HOUR, -SECONDS_PER_HOUR))
            .alias("hour_before"),
            F.max("temperature")
            .over(location_window.rangeBetween(SECONDS_PER_HOUR, SECONDS_PER_HOUR))
            .alias("hour_after"),
        )
        .dropna()
        .filter(
            f"""temperature >= greatest(hour_before, hour_after) + {threshold_degrees}
                OR temperature <= least(hour_before, hour_after) - {threshold_degrees}"""
        )
    )


def build_merged_timeline(responses_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the latest reading from the highest-priority feed available for each postal code and hour."""
    output_columns = ["response_id", "weather", "temperature", "humidity"]
    candidates = union_by_name(
        readings_with_postal_code(responses, feed).selectExpr(
            "postal_code",
            f"dt - pmod(dt, {SECONDS_PER_HOUR}) AS hour",
            f"{FEED_PRIORITY.index(feed.name)} AS trust",
            "queried_at",
            "position",
            *output_columns,
        )
        for feed, responses in responses_by_feed.items()
    )
    return deduplicate_by_key(
        candidates, ["postal_code", "hour"], ["trust", *RECENCY_COLUMNS]
    ).select(
        "postal_code",
        from_epoch("hour").alias("hour_start"),
        F.expr(f"array{FEED_PRIORITY}[trust] AS feed"),
        *output_columns,
    )


def estimate_temperature_bands(history: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of all reported temperatures per province and UTC day."""
    return (
        readings(history, HISTORY)
        .groupBy("province", F.expr("CAST(reading_time AS DATE) AS date"))
        .agg(
            F.expr("count(*) AS readings"),
            quantile_estimates("temperature", p05=0.05, p50=0.5, p95=0.95).alias("at"),
        )
        .select("province", "date", "readings", "at.*")
    )
