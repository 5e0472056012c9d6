"""Entry points that run the weather jobs with default parameters on the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.weather import checks, forecasts, loads, observed, places, resume
from tillwind.plans.weather.readings import CURRENT, FEEDS, FORECAST, HISTORY, Feed
from tillwind.sinks.table import Table
from tillwind.sources.batches import split_batches
from tillwind.sources.tables import read_table, read_tables
from tillwind.workspace import new_scratch_folder, run_concurrently


def _read_all_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.responses) for feed in FEEDS}


def _read_forecasts_and_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, FORECAST.responses, HISTORY.responses)


def _load_into_new_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    output = new_scratch_folder(spark, f"{feed.name}-load")
    table = Table(spark, f"{output}/{feed.table}")
    loads.load_feed(
        read_table(spark, data_dir, feed.responses),
        feed,
        table,
        Table(spark, f"{output}/quarantine"),
    )
    return table.read()


def current_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each current weather response into a typed row in Celsius and append it to `current_weather`."""
    return _load_into_new_table(spark, data_dir, CURRENT)


def forecast_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the forecasts up to 25 hours ahead and append them to `forecasted_weather`."""
    return _load_into_new_table(spark, data_dir, FORECAST)


def historical_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hourly history and append it to `historical_weather`."""
    return _load_into_new_table(spark, data_dir, HISTORY)


def weather_loads_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds in two runs: the first stops after three polls per feed and the second resumes from there."""
    responses = _read_all_feeds(spark, data_dir)
    output = new_scratch_folder(spark, "weather-loads")
    resume.load_all_feeds(spark, responses, output, max_polls=3)
    return resume.load_all_feeds(spark, responses, output)


def weather_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history responses in batches, keeping one row per postal code and hour."""
    table = loads.ObservationTable(spark, new_scratch_folder(spark, "observations"))
    for batch_id, batch_df in split_batches(
        read_table(spark, data_dir, HISTORY.responses), "response_id"
    ).items():
        table.merge(batch_df, batch_id)
    return table.read()


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and readings with their raw body, and return the reject reasons."""
    quarantine = Table(spark, new_scratch_folder(spark, "weather-quarantine"))
    quarantine.replace(checks.collect_rejects(_read_all_feeds(spark, data_dir)))
    return quarantine.read().select("feed", "response_id", "position", "reason")


def response_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys of the weather and death register responses to detect schema drift."""
    sources = {
        feed.name: responses
        for feed, responses in _read_all_feeds(spark, data_dir).items()
    }
    return checks.profile_response_keys(
        {**sources, "deaths": read_table(spark, data_dir, "death_responses")}
    )


def weather_sink_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings with a string that exceeds the length limit of its database column."""
    return checks.count_length_violations(_read_all_feeds(spark, data_dir))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postal codes with a missing or unusable response in each poll, so they can be retried."""
    return checks.poll_coverage(
        read_table(spark, data_dir, "postal_locations"),
        _read_all_feeds(spark, data_dir),
    )


def daily_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the observed weather by city and day."""
    return observed.daily_city_weather(read_table(spark, data_dir, HISTORY.responses))


def weather_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly temperature series per postal code, with its 24-hour mean."""
    return observed.hourly_grid(read_table(spark, data_dir, HISTORY.responses))


def precipitation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of continuous rain or snow per postal code, with their duration and total precipitation."""
    return observed.precipitation_spells(read_table(spark, data_dir, HISTORY.responses))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely sensor faults: observed temperatures that are ten degrees off both adjacent hours."""
    return observed.temperature_spikes(read_table(spark, data_dir, HISTORY.responses))


def weather_best_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one hourly timeline per postal code, preferring history, then current readings, then forecasts."""
    return observed.build_merged_timeline(_read_all_feeds(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each province's daily temperature range using percentiles, which are robust to outliers."""
    return observed.estimate_temperature_bands(
        read_table(spark, data_dir, HISTORY.responses)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each hour's forecast changed between consecutive polls."""
    return forecasts.revisions(read_table(spark, data_dir, FORECAST.responses))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature forecast error by province and lead time in hours."""
    return forecasts.error_by_lead(*_read_forecasts_and_history(spark, data_dir))


def forecast_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear bias correction per postal code that maps forecast to observed temperatures."""
    coefficients = Table(spark, new_scratch_folder(spark, "forecast-corrections"))
    coefficients.replace(
        forecasts.fit_bias_corrections(*_read_forecasts_and_history(spark, data_dir))
    )
    return coefficients.read()


def precipitation_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted precipitation probability and actual outcome per forecast hour from December 2023 on."""
    output = new_scratch_folder(spark, "precipitation-model")
    return forecasts.precipitation_probability(
        *_read_forecasts_and_history(spark, data_dir), output
    )


def nearest_reading_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed current weather response to the nearest valid reading within 25 km in the same poll."""
    return places.nearest_fallback(read_table(spark, data_dir, CURRENT.responses))


def location_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into contiguous reporting regions by linking locations up to 2 km apart."""
    return places.cluster_regions(read_table(spark, data_dir, "postal_locations"))
