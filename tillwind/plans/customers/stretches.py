"""Weekly customer history, compressed into week ranges until the last step.

Most of a customer's weeks are inactive. A range is one row covering a `week` with orders and the
inactive weeks after it, through week `until`. Joins and running sums operate on ranges;
`explode_week_ranges` expands them into weekly rows after the last shuffle.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.operators.series import steps
from tillwind.operators.skew import HotKeys, salted_join
from tillwind.operators.stack import union_by_name
from tillwind.plans.customers.star import Star
from tillwind.session import get_shuffle_partitions

# Exclusive end of the reporting period, and so of each customer's latest conversion span.
CLOSING_WEEK = "2024-W01"


def build_week_ranges(
    facts: DataFrame, accounts: DataFrame, star: Star, *aggregates: Column
) -> DataFrame:
    """Build week ranges covering the whole calendar for each `fk_customer` in `accounts`, with weekly `aggregates`."""
    window = Window.partitionBy("fk_customer").orderBy("week")
    # Seed each account with a row in week 1, so that its series starts there even if it never ordered.
    seed_rows = accounts.selectExpr("fk_customer", "1 AS week", "true AS enrolled")
    return (
        union_by_name([seed_rows, facts])
        .groupBy("fk_customer", "week")
        .agg(F.expr("any(enrolled) AS enrolled"), *aggregates)
        .repartition(get_shuffle_partitions(facts.sparkSession), "fk_customer")
        .withColumns(
            {
                "enrolled": F.first("enrolled").over(window),
                "until": F.lead("week", default=len(star.weeks) + 1).over(window) - 1,
            }
        )
        .filter("enrolled")
        .drop("enrolled")
    )


def with_week_span(
    conversions: DataFrame, star: Star, closing_week: str | None
) -> DataFrame:
    """Add each conversion's `first_week` and `last_week` indexes, dropping conversions with an empty span.

    A span runs from `conversion_week` (inclusive) to `next_conversion_week` (exclusive). Without a next
    conversion it ends before `closing_week`, or at the end of the calendar if that is None.
    """
    weeks = star.weeks
    default_last_week = (
        len(weeks) if closing_week is None else bisect_left(weeks.labels, closing_week)
    )
    return conversions.withColumns(
        {
            "first_week": weeks.number("conversion_week"),
            "last_week": F.coalesce(
                weeks.number("next_conversion_week") - 1, F.lit(default_last_week)
            ),
        }
    ).filter("first_week <= last_week")


def clip_ranges_to_spans(
    spans: DataFrame,
    week_ranges: DataFrame,
    total_cols: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Join each span to its customer's week ranges and clip them, zeroing totals if a range starts before the span."""
    clipped_totals = {
        name: F.expr(f"IF(week >= first_week, {name}, 0)") for name in total_cols
    }
    if hot_keys:
        # If Spark broadcasts the ranges, salting has no effect and the spans fan out in their existing partitions.
        spans = spans.repartition(
            get_shuffle_partitions(spans.sparkSession), *spans.columns
        )
    return (
        salted_join(spans, week_ranges, ["fk_customer"], hot=hot_keys)
        .filter("week <= last_week AND until >= first_week")
        .withColumns(
            {
                **clipped_totals,
                "week": F.greatest("week", "first_week"),
                "until": F.least("until", "last_week"),
            }
        )
    )


def explode_week_ranges(
    week_ranges: DataFrame, star: Star, total_cols: Sequence[str]
) -> DataFrame:
    """Explode each range into one row per `week`, labelled `order_week`, zeroing `total_cols` in inactive weeks."""
    weekly_totals = {
        name: F.expr(f"IF(_week = week, {name}, 0)") for name in total_cols
    }
    return (
        week_ranges.withColumn("_week", steps("week", "until"))
        .withColumns(
            {
                **weekly_totals,
                "week": F.col("_week"),
                "order_week": star.weeks.label("_week"),
            }
        )
        .drop("_week", "until")
    )
