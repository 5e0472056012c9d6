"""Weekly cohort and customer activity metrics.

Order lines are first aggregated to one row per customer and week. This limits skew: no customer has
more rows than the calendar has weeks, not even a house account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_money, safe_divide, sum_or_zero
from tillwind.functions.sketches import distinct_sketch
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.series import steps
from tillwind.operators.stack import constant_rows, union_by_name
from tillwind.plans.customers.star import Star


def retention(star: Star) -> DataFrame:
    """Return the share of each weekly first-conversion cohort that orders in each week from the cohort week on."""
    conversions = star.in_weeks(star.conversions, "fk_conversion_date")
    cohort_members = conversions.groupBy("fk_customer").agg(
        F.expr("min(week) AS cohort")
    )
    active_counts = (
        _active_customer_weeks(star)
        .join(cohort_members, "fk_customer")
        .groupBy("cohort", "week")
        .agg(F.expr("count(*) AS active"))
    )
    return (
        cohort_members.groupBy("cohort")
        .agg(F.expr("count(*) AS cohort_size"))
        .withColumn("week", steps("cohort", len(star.weeks)))
        .join(active_counts, ["cohort", "week"], "left")
        .withColumn("cohort_week", star.weeks.label("cohort"))
        .selectExpr(
            "cohort_week",
            "week - cohort AS weeks_since",
            "cohort_size",
            "coalesce(active, 0) AS active_customers",
            "coalesce(active, 0) / cohort_size AS retention",
        )
    )


def channel_revenue_curve(star: Star) -> DataFrame:
    """Return revenue by acquisition channel and week of tenure, where week 1 is the week of first conversion."""
    conversions = star.in_weeks(star.conversions, "fk_conversion_date").selectExpr(
        "fk_customer", "week AS joined", "conversion_id", "conversion_channel"
    )
    first_conversions = deduplicate_by_key(
        conversions, ["fk_customer"], ["-joined", "-conversion_id"]
    )
    cohort_sizes = (
        first_conversions.groupBy("conversion_channel", "joined")
        .agg(F.expr("count(*) AS customers"))
        .withColumn("week", steps("joined", len(star.weeks)))
    )
    weekly_revenue = (
        star.in_weeks(star.orders, "fk_order_date")
        .groupBy("fk_customer", "week")
        .agg(F.expr("sum(price_paid) AS paid"))
        .join(first_conversions, "fk_customer")
        .filter("week >= joined")
    )
    window = Window.partitionBy("conversion_channel").orderBy("week_counter")
    return (
        union_by_name([cohort_sizes, weekly_revenue])
        .groupBy("conversion_channel", F.expr("week - joined + 1 AS week_counter"))
        .agg(F.expr("sum(customers) AS customers"), sum_money("paid").alias("revenue"))
        .withColumns(
            {
                "cumulative_revenue": F.sum("revenue").over(window),
                "revenue_per_customer": safe_divide("revenue", "customers"),
            }
        )
    )


def weekly_growth(star: Star) -> DataFrame:
    """Count weekly active customers as new, retained or returned, plus those who lapsed since the previous week."""
    customer_window = Window.partitionBy("fk_customer").orderBy("week")
    events = (
        _active_customer_weeks(star)
        .withColumns(
            {
                "before": F.lag("week").over(customer_window),
                "after": F.lead("week").over(customer_window),
            }
        )
        .selectExpr("""stack(2,
                week, CASE WHEN before IS NULL THEN 'new' WHEN before = week - 1 THEN 'retained' ELSE 'returned' END,
                week + 1, IF(after = week + 1, NULL, 'lapsed')) AS (week, kind)""")
        .filter(f"week <= {len(star.weeks)}")
    )
    statuses = ("new", "retained", "returned", "lapsed")
    status_counts = [
        F.expr(f"count_if(kind = '{status}') AS {status}_customers")
        for status in statuses
    ]
    return _aggregate_by_week(
        star,
        events,
        F.expr("count_if(kind != 'lapsed') AS active_customers"),
        *status_counts,
    )


def estimate_active_customers(star: Star, window_weeks: int = 13) -> DataFrame:
    """Estimate distinct active customers per week, over the trailing `window_weeks` weeks, and to date.

    Order lines are scanned once to build one HLL sketch per week; longer windows merge those sketches.
    """
    weekly_sketches = (
        star.in_weeks(star.orders, "fk_order_date")
        .groupBy(F.expr("week AS ordered"))
        .agg(
            F.expr("count(*) AS lines"), distinct_sketch("fk_customer").alias("sketch")
        )
        .withColumn("week", steps("ordered", len(star.weeks)))
        .withColumn("age", F.expr("week - ordered"))
    )
    window_sizes = {
        "week": 1,
        f"{window_weeks}_weeks": window_weeks,
        "to_date": len(star.weeks),
    }
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {weeks})) AS customers_{name}"
        )
        for name, weeks in window_sizes.items()
    ]
    return _aggregate_by_week(
        star,
        weekly_sketches,
        sum_or_zero("IF(age = 0, lines, 0)").alias("lines"),
        *estimates,
    )


def _active_customer_weeks(star: Star) -> DataFrame:
    return (
        star.in_weeks(star.orders, "fk_order_date")
        .select("fk_customer", "week")
        .distinct()
    )


def _aggregate_by_week(star: Star, df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` for every `order_week` in the calendar, including weeks with no rows."""
    week_spine = constant_rows(df.sparkSession, "1").select(
        steps(1, len(star.weeks)).alias("week")
    )
    weekly = union_by_name([df, week_spine]).groupBy("week").agg(*aggregates)
    return weekly.select(
        star.weeks.label("week").alias("order_week"), *weekly.columns[1:]
    )
