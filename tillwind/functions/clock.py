"""UTC time arithmetic on `timestamp_ntz`, independent of the session time zone.

Spark's `timestamp_seconds`, `unix_seconds` and `date_format` convert through the session time zone,
which shifts values and skips the daylight saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def utc_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal. Naive datetimes are assumed to be in UTC."""
    naive_utc = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return F.expr(f"TIMESTAMP_NTZ '{naive_utc}'")


def from_epoch(seconds: str) -> Column:
    """Convert an expression in epoch seconds to a UTC timestamp."""
    return F.expr(f"timestampadd(SECOND, {seconds}, {_EPOCH})")


def epoch_ceiling(timestamp: str) -> Column:
    """Convert a UTC timestamp to epoch seconds, rounding up to a whole second."""
    return F.expr(
        f"CAST(ceil(CAST({timestamp} - {_EPOCH} AS DECIMAL(20, 6))) AS BIGINT)"
    )


def time_of_day(timestamp: str) -> Column:
    """Format the time part of a timestamp as `HH:mm:ss`."""
    return F.expr(f"left(substring_index(CAST({timestamp} AS STRING), ' ', -1), 8)")


def hour_of_day(time_column: str) -> Column:
    """Extract the hour from an `HH:mm:ss` string, returning null for any other string."""
    return F.when(
        F.col(time_column).rlike(_TIME_OF_DAY_PATTERN),
        F.expr(f"try_cast(left({time_column}, 2) AS INT)"),
    )
