"""Parse responses from the three weather feeds into typed readings. Only `latest_observations` shuffles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.functions.amounts import kelvin_to_celsius
from tillwind.functions.clock import (
    MIN_EPOCH_SECONDS,
    SECONDS_PER_HOUR,
    MAX_EPOCH_SECONDS,
    epoch_ceiling,
    from_epoch,
)
from tillwind.operators.documents import parse_json_column
from tillwind.operators.ranking import deduplicate_by_key


@dataclass(frozen=True)
class Feed:
    """A weather feed. Each response contains a list of hourly readings if `listed`, otherwise a single reading."""

    name: str
    table: str
    listed: bool
    horizon_hours: int | None = None

    @property
    def responses(self) -> str:
        """The name of the landing table for the feed's raw responses."""
        return f"{self.name}_responses"

    @property
    def loadable(self) -> str:
        """The SQL predicate that selects valid parsed readings within the feed's horizon."""
        if self.horizon_hours is None:
            return "reason IS NULL"
        return (
            f"reason IS NULL AND lead_seconds < {self.horizon_hours * SECONDS_PER_HOUR}"
        )


CURRENT = Feed("current", "current_weather", listed=False)
FORECAST = Feed("forecast", "forecasted_weather", listed=True, horizon_hours=25)
HISTORY = Feed("history", "historical_weather", listed=True)
FEEDS = (CURRENT, FORECAST, HISTORY)

# Ordering columns for deduplicating readings by location and time; higher values are more recent.
RECENCY_COLUMNS = ["queried_at", "response_id", "position"]

# Parse Kelvin values as decimals, because floating-point error would round some halfway values incorrectly.
READING_SCHEMA = """
    dt bigint,
    weather array<struct<main: string, description: string>>,
    main struct<temp: decimal(28,20), feels_like: decimal(28,20), temp_min: decimal(28,20),
                temp_max: decimal(28,20), humidity: int>,
    visibility int,
    wind struct<speed: double, gust: double>,
    clouds struct<all: int>,
    rain struct<`1h`: double, `3h`: double>,
    snow struct<`1h`: double, `3h`: double>"""

# Source field paths mapped to flattened column names, in validation order.
REQUIRED_FIELDS = {
    "dt": "dt",
    "weather.main": "weather",
    "weather.description": "description",
    "main.temp": "temperature",
    "main.feels_like": "feels_like",
    "main.temp_min": "temperature_min",
    "main.temp_max": "temperature_max",
    "main.humidity": "humidity",
    "wind.speed": "wind_speed",
    "clouds.all": "clouds",
}
FIELDS = {
    **REQUIRED_FIELDS,
    "visibility": "visibility",
    "wind.gust": "wind_gust",
    "rain.1h": "rain_1h",
    "rain.3h": "rain_3h",
    "snow.1h": "snow_1h",
    "snow.3h": "snow_3h",
}
KELVIN_FIELDS = ["main.temp", "main.feels_like", "main.temp_min", "main.temp_max"]

# Values that parse but can't be stored: out-of-range timestamps and temperatures with over eight integer digits.
_OUT_OF_RANGE = {
    "dt": f"reading.dt < {MIN_EPOCH_SECONDS} OR reading.dt > {MAX_EPOCH_SECONDS}",
    **{name: f"reading.{name} <= 273.15 - 99999999.995" for name in KELVIN_FIELDS},
}


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode responses into one row per reading, with a 1-based `position`; an unusable body gets position 0.

    `reason` is null for a valid reading. Otherwise it is `malformed`, `no_list`, the first missing required field,
    or `invalid <field>` for a value that doesn't fit its column type. Only the first rejected row of a response
    keeps the raw `body`. `lead_seconds` is the time from the poll to the reading, rounded down to whole seconds.
    Also supports streaming DataFrames.
    """
    passthrough_columns = [column for column in responses.columns if column != "body"]
    readings_sql = "document.list" if feed.listed else "array(document)"
    body_error_sql = f"CASE WHEN document IS NULL THEN 'malformed' WHEN {readings_sql} IS NULL THEN 'no_list' END"
    reason_sql = _reject_reason_sql(
        "get(given.list, index)" if feed.listed else "given"
    )
    reject_indexes_sql = (
        f"transform({readings_sql}, (reading, index) -> IF({reason_sql} IS NULL, NULL, index))"
        if feed.listed
        else "array(0)"
    )
    return (
        parse_json_column(
            responses,
            "body",
            f"list array<struct<{READING_SCHEMA}>>" if feed.listed else READING_SCHEMA,
        )
        .selectExpr(
            "*",
            f"{body_error_sql} AS fault",
            f"coalesce(array_min({reject_indexes_sql}), 0) AS first_flawed",
        )
        .withColumn("polled", epoch_ceiling("queried_at"))
        .selectExpr(
            "* EXCEPT (document)",
            f"posexplode(coalesce({readings_sql}, array(NULL))) AS (index, reading)",
        )
        .selectExpr(
            "*",
            f"IF({_OUT_OF_RANGE['dt']}, NULL, reading.dt) AS dt",
            f"coalesce(fault, {reason_sql}) AS reason",
        )
        .select(
            *passthrough_columns,
            F.expr("IF(fault IS NULL, index + 1, 0) AS position"),
            "dt",
            from_epoch("dt").alias("reading_time"),
            F.expr("dt - polled AS lead_seconds"),
            *[
                kelvin_to_celsius(_path(name)).alias(FIELDS[name])
                for name in KELVIN_FIELDS
            ],
            *[
                F.expr(_path(name)).alias(FIELDS[name])
                for name in FIELDS
                if name not in ("dt", *KELVIN_FIELDS)
            ],
            "reason",
            F.expr(
                "IF(reason IS NOT NULL AND index = first_flawed, body, NULL) AS body"
            ),
        )
    )


def _path(field: str, reading_sql: str = "reading") -> str:
    """Build the SQL expression that accesses a field, using the first entry of the `weather` array."""
    root_field, *nested_fields = field.split(".")
    root_sql = (
        f"get({reading_sql}.weather, 0)"
        if root_field == "weather"
        else f"{reading_sql}.{root_field}"
    )
    return root_sql + "".join(f".`{name}`" for name in nested_fields)


def _reject_reason_sql(raw_reading_sql: str) -> str:
    """Build the SQL expression for the reject reason of `reading`, which is null if it is valid.

    `raw_reading_sql` refers to the same reading with string values, populated if its body has type mismatches.
    """
    condition_prefixes = {
        name: f"{_path(name)} IS NULL AND {_path(name, raw_reading_sql)}"
        for name in FIELDS
    }
    missing_checks = [
        f"WHEN {condition_prefixes[name]} IS NULL THEN '{name}'"
        for name in REQUIRED_FIELDS
    ]
    range_checks = [
        f"WHEN {condition} THEN 'invalid {name}'"
        for name, condition in _OUT_OF_RANGE.items()
    ]
    type_checks = [
        f"WHEN {condition_prefixes[name]} IS NOT NULL THEN 'invalid {name}'"
        for name in FIELDS
    ]
    return f"CASE {' '.join(missing_checks + range_checks)} WHEN given IS NOT NULL THEN CASE {' '.join(type_checks)} END END"


def select_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their reasons. The first reject of each response includes the raw body."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "response_id", "queried_at", "position", "reason", "body"
    )


def readings(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid readings within the feed's horizon, without deduplicating them."""
    return parse_responses(responses, feed).filter(feed.loadable).drop("reason", "body")


def readings_with_postal_code(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the `readings` with a non-null postal code."""
    return readings(responses.filter("postal_code IS NOT NULL"), feed)


def latest_observations(history: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest history reading for each `postal_code` and `dt`."""
    candidates = readings_with_postal_code(history, HISTORY).select(
        "postal_code", "dt", *columns, *RECENCY_COLUMNS
    )
    return deduplicate_by_key(candidates, ["postal_code", "dt"], RECENCY_COLUMNS).drop(
        *RECENCY_COLUMNS
    )
