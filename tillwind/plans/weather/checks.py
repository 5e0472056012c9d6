"""Data quality checks on landed responses: rejects, schema drift, length violations and poll coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.documents import parse_json_column
from tillwind.operators.running import running_sum
from tillwind.operators.series import fill_gaps
from tillwind.operators.skew import lookup_join
from tillwind.operators.stack import union_by_name
from tillwind.plans.weather.loads import WEATHER_MAX_LENGTHS
from tillwind.plans.weather.readings import (
    Feed,
    readings,
    select_rejects,
    parse_responses,
)
from tillwind.workspace import checkpoint


def collect_rejects(responses_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the rejected responses and readings of every `feed`, with the reject reason and raw body."""
    return union_by_name(
        select_rejects(parse_responses(responses, feed)).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed, responses in responses_by_feed.items()
    )


def profile_response_keys(responses_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the top-level keys of valid JSON bodies per `source`: response count, first seen and last seen."""
    bodies = union_by_name(
        responses.select(F.lit(source).alias("source"), "queried_at", "body")
        for source, responses in responses_by_source.items()
    )
    return (
        parse_json_column(bodies, "body")
        .filter("document IS NOT NULL")
        .selectExpr(
            "source",
            "queried_at",
            "explode(array_distinct(json_object_keys(body))) AS json_key",
        )
        .groupBy("source", "json_key")
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("min(queried_at) AS first_seen"),
            F.expr("max(queried_at) AS last_seen"),
        )
    )


def count_length_violations(
    responses_by_feed: Mapping[Feed, DataFrame],
    max_lengths: Mapping[str, int] = WEATHER_MAX_LENGTHS,
) -> DataFrame:
    """Count readings over the length limit for each feed and string column, and report the longest length seen."""
    checks_sql = ", ".join(
        f"""struct('{column}' AS column_name, {max_length} AS max_length,
                   count_if(length({column}) > {max_length}) AS violations, max(length({column})) AS longest)"""
        for column, max_length in max_lengths.items()
    )
    return union_by_name(
        readings(responses, feed).selectExpr(
            f"'{feed.name}' AS feed", f"array({checks_sql}) AS findings"
        )
        for feed, responses in responses_by_feed.items()
    ).selectExpr("feed", "inline(findings)")


def poll_coverage(
    locations: DataFrame, responses_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """For each poll, return the expected postal codes with no response (`missing`) or no valid reading (`unusable`).

    Polls (only a few per day) are numbered sequentially, and each postal code's missing polls are
    the gaps in its sequence. This avoids a cross join of all polls with all postal codes.
    """
    poll_keys = ["feed", "queried_at"]
    postal_codes = locations.select("postal_code").dropna().distinct()
    attempts = checkpoint(
        union_by_name(
            _answers_and_readings(responses, feed)
            for feed, responses in responses_by_feed.items()
        )
        .groupBy(*poll_keys, "postal_code")
        .agg(
            F.expr("count_if(NOT is_reading) AS responses"),
            F.expr("any(is_reading) AS covered"),
        )
    )
    polls = checkpoint(
        running_sum(
            attempts.select(*poll_keys).distinct(), "number", "1", order_by=poll_keys
        )
    )
    matched_attempts = attempts.join(postal_codes, "postal_code", "semi")
    poll_numbers = union_by_name(
        [
            postal_codes.withColumn("number", F.lit(0)),
            lookup_join(matched_attempts, polls, poll_keys),
        ]
    )
    gap_filled = fill_gaps(
        poll_numbers.select("postal_code", "number"),
        ["postal_code"],
        "number",
        last=polls.count(),
    )
    missing = lookup_join(gap_filled.filter("gap > 0"), polls, ["number"])
    return union_by_name(
        [
            missing.selectExpr(
                *poll_keys, "postal_code", "'missing' AS status", "0L AS responses"
            ),
            matched_attempts.filter("NOT covered").selectExpr(
                *poll_keys, "postal_code", "'unusable' AS status", "responses"
            ),
        ]
    )


def _answers_and_readings(responses: DataFrame, feed: Feed) -> DataFrame:
    key_exprs = [f"'{feed.name}' AS feed", "queried_at", "postal_code"]
    valid_readings = (
        parse_responses(responses, feed)
        .filter("reason IS NULL")
        .selectExpr(*key_exprs, "true AS is_reading")
    )
    return valid_readings.union(responses.selectExpr(*key_exprs, "false AS is_reading"))
