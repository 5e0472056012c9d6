"""Backfill queries that replay source tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillwind.streaming.jobs import STREAM_JOBS, backfill


def stream_weather_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from all three weather feeds, flattened on ingestion and written exactly once."""
    return backfill(STREAM_JOBS["weather_append"], spark, data_dir)


def stream_history_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical readings deduplicated across overlapping polls, retaining revisions."""
    return backfill(STREAM_JOBS["history_dedupe"], spark, data_dir)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading for each postal code."""
    return backfill(STREAM_JOBS["latest_conditions"], spark, data_dir)


def stream_city_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and wind aggregates per city over six-hour sliding windows, excluding stale readings."""
    return backfill(STREAM_JOBS["city_weather_windows"], spark, data_dir)


def stream_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each forecast that differs from an observed temperature by at least three degrees."""
    return backfill(STREAM_JOBS["forecast_misses"], spark, data_dir)


def stream_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's three best-selling articles, accounting for late-arriving sales and refunds."""
    return backfill(STREAM_JOBS["top_articles"], spark, data_dir)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales audit's invalid and duplicate row counts for each sale date."""
    return backfill(STREAM_JOBS["quality_counters"], spark, data_dir)


def stream_conversion_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions joined to their first order's lines and enriched with the product name."""
    return backfill(STREAM_JOBS["conversion_orders"], spark, data_dir)


def stream_customer_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's weekly spend and cumulative revenue."""
    return backfill(STREAM_JOBS["customer_week_totals"], spark, data_dir)


def stream_customer_order_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's streaks of orders no more than 14 days apart."""
    return backfill(STREAM_JOBS["customer_order_streaks"], spark, data_dir)
