"""The customer 360 view and its building blocks.

A naive implementation self-joins conversions to find the next one, cross joins customers with
weeks, and shuffles the result for each window. Here each conversion is exploded into only its own
weeks, after the last shuffle. Customers with very many conversions are split into blocks, and each
block gets one narrow carryover row per week with the revenue from the other blocks.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import MONEY_TYPE, sum_money
from tillwind.operators.running import running_sum
from tillwind.operators.series import steps
from tillwind.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_of_each,
    lookup_join,
    many_to_many_join,
    get_min_hot_rows,
    rows_with_keys,
    salted_join,
)
from tillwind.operators.stack import union_by_name
from tillwind.plans.customers.star import (
    WEEKLY_TOTALS,
    Star,
    weekly_total_aggregates,
    with_product,
    with_week,
)
from tillwind.plans.customers.stretches import (
    CLOSING_WEEK,
    build_week_ranges,
    explode_week_ranges,
    with_week_span,
    clip_ranges_to_spans,
)
from tillwind.session import get_shuffle_partitions
from tillwind.sinks.table import Table
from tillwind.sinks.views import publish_view
from tillwind.workspace import checkpoint, run_concurrently

PROFILE_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "conversion_id",
    "conversion_number",
    "conversion_type",
    "conversion_date",
    "conversion_week",
    "conversion_channel",
    "next_conversion_week",
    "first_order_number",
    "first_order_date",
    "first_order_week",
    "first_order_product",
    "first_order_unit_price",
    "first_order_discount",
    "first_order_total_paid",
]

_SPEND_COLUMNS = ["orders_placed", *WEEKLY_TOTALS]
_LINE_SORT_COLUMNS = [
    "first_order_date",
    "first_order_week",
    "first_order_unit_price",
    "first_order_discount",
    "first_order_total_paid",
]


def with_next_conversion(
    conversions: DataFrame, dates: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `fk_next_conversion_date`, the minimum date key of the customer's conversions on later days, and its week.

    Conversions are pre-aggregated to one row per customer and day, so the window size is bounded by the number of days.
    """
    day_keys = ["fk_customer", "conversion_date"]
    latest_first_window = Window.partitionBy("fk_customer").orderBy(
        F.desc("conversion_date")
    )
    later_days_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    next_conversions = (
        conversions.dropna(subset=day_keys)
        .groupBy(*day_keys)
        .agg(F.expr("min(fk_conversion_date) AS day_key"))
        .select(
            *day_keys,
            F.min("day_key").over(later_days_window).alias("fk_next_conversion_date"),
        )
        .dropna()
    )
    joined = salted_join(conversions, next_conversions, day_keys, "left", hot_keys)
    return with_week(joined, dates, "fk_next_conversion_date", "next_conversion_week")


def first_order_profile(star: Star) -> DataFrame:
    """Return one row per conversion and first-order line, with customer details, conversion number and weeks."""
    profiles = _Profiles.of(star)
    return profiles.with_lines(profiles.lines).select(*PROFILE_COLUMNS)


def week_history(star: Star) -> DataFrame:
    """Return weekly totals for every account, zero-filling weeks with no orders."""
    return explode_week_ranges(
        _build_order_week_ranges(star), star, _SPEND_COLUMNS
    ).selectExpr("fk_customer AS sk_customer", "order_week", *_SPEND_COLUMNS)


def customer_360(
    star: Star, closing_week: str | None = CLOSING_WEEK, whole_orders: bool = False
) -> DataFrame:
    """Return weekly rows from each conversion until the next, with first order, weekly spend and cumulative revenue.

    A multi-line first order repeats each week once per line, and the cumulative revenue columns
    include all of those rows. With `whole_orders`, the lines are first aggregated into one row,
    using their minimum date and date key, so each week appears once.
    """
    profiles = _Profiles.of(star, whole_orders)
    lines = running_sum(
        profiles.lines,
        "line",
        "1",
        partition_by=["order_number"],
        order_by=_LINE_SORT_COLUMNS,
        hot=profiles.long_orders,
    )
    block_id = F.expr(
        f"(conversion_number + line - 2) DIV {get_min_hot_rows(lines.sparkSession)}"
    )
    conversion_lines = (
        profiles.with_lines(lines).fillna({"line": 1}).withColumn("block", block_id)
    )
    conversion_lines = checkpoint(
        with_week_span(
            conversion_lines.filter("sk_customer IS NOT NULL"), star, closing_week
        )
    )
    hot_accounts = find_hot_keys(conversion_lines, ["fk_customer"])

    # Repartition the ranges by the window keys before exploding, to avoid shuffling the many weekly rows.
    block_window = Window.partitionBy("customer_id", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    line_window = Window.partitionBy(
        "customer_id", "block", "conversion_id", "line"
    ).orderBy("week")
    week_ranges = (
        union_by_name(
            [
                clip_ranges_to_spans(
                    conversion_lines,
                    _build_order_week_ranges(star),
                    _SPEND_COLUMNS,
                    hot_accounts,
                ),
                *_build_carryover_ranges(conversion_lines, star, hot_accounts),
            ]
        )
        .repartition(
            get_shuffle_partitions(conversion_lines.sparkSession),
            "customer_id",
            "block",
        )
        .withColumn("paid_so_far", F.sum("total_paid_in_week").over(line_window))
    )
    lifetime_revenue = F.sum("total_paid_in_week").over(
        block_window.orderBy("week", "conversion_id", "line")
    )
    weekly_rows = explode_week_ranges(week_ranges, star, _SPEND_COLUMNS).withColumn(
        "lifetime_cumulative_revenue", lifetime_revenue
    )
    conversion_revenue_sql = (
        "paid_so_far * line_count - total_paid_in_week * (line_count - line)"
    )
    return weekly_rows.filter("line IS NOT NULL").selectExpr(
        *PROFILE_COLUMNS,
        "(week - first_week) * line_count + 1 AS week_counter",
        "order_week",
        *_SPEND_COLUMNS,
        f"CAST({conversion_revenue_sql} AS {MONEY_TYPE}) AS conversion_cumulative_revenue",
        "lifetime_cumulative_revenue",
    )


def publish_customer_360(
    star: Star,
    path: str,
    closing_week: str | None = CLOSING_WEEK,
    whole_orders: bool = False,
    namespace: str = "customer360",
    view: str = "customer360",
) -> DataFrame:
    """Write the customer 360 table to `path`, publish it as `namespace.view`, and return the view's rows."""
    table = Table(star.conversions.sparkSession, path)
    table.replace(customer_360(star, closing_week, whole_orders))
    return publish_view(table, namespace, view)


@dataclass(frozen=True)
class _Profiles:
    """One enriched row per conversion, the first-order `lines`, and the hot order numbers on each side."""

    conversions: DataFrame
    lines: DataFrame
    shared_orders: HotKeys
    long_orders: HotKeys

    @classmethod
    def of(cls, star: Star, whole_orders: bool = False) -> "_Profiles":
        orders = star.orders.filter("order_number IS NOT NULL")
        (hot_accounts, shared_orders), long_orders = run_concurrently(
            orders.sparkSession,
            partial(
                find_hot_keys_of_each,
                star.conversions,
                ["fk_customer"],
                ["order_number"],
            ),
            partial(find_hot_keys, orders, ["order_number"]),
        )
        enriched, lines = run_concurrently(
            orders.sparkSession,
            lambda: checkpoint(_enrich_conversions(star, hot_accounts)),
            lambda: checkpoint(
                _first_order_lines(star, orders, long_orders, whole_orders)
            ),
        )
        line_counts = lines.groupBy("order_number").agg(
            F.expr("count(*) AS line_count")
        )
        with_counts = salted_join(
            enriched, line_counts, ["order_number"], "left", shared_orders
        ).fillna({"line_count": 1})
        # A conversion's rank within its customer is 1 plus the total line count of the preceding conversions.
        hot_customers = find_hot_keys(enriched, ["customer_id"])
        ranked = running_sum(
            with_counts,
            "reached",
            "line_count",
            partition_by=["customer_id"],
            order_by=["conversion_id"],
            hot=hot_customers,
        ).withColumn("conversion_number", F.expr("reached - line_count + 1"))
        return cls(ranked.drop("reached"), lines, shared_orders, long_orders)

    def with_lines(self, lines: DataFrame) -> DataFrame:
        hot_keys = (self.shared_orders, self.long_orders)
        return many_to_many_join(
            self.conversions, lines, ["order_number"], "left", *hot_keys
        )


def _build_order_week_ranges(star: Star) -> DataFrame:
    lines = star.in_weeks(star.orders, "fk_order_date")
    orders_placed = F.expr("int(count(fk_order_date) > 0) AS orders_placed")
    return build_week_ranges(
        lines,
        star.accounts.selectExpr("sk_customer AS fk_customer"),
        star,
        orders_placed,
        *weekly_total_aggregates(),
    )


def _build_carryover_ranges(
    conversion_lines: DataFrame, star: Star, hot_accounts: HotKeys
) -> list[DataFrame]:
    """Build ranges with no `line` that add revenue from a customer's other blocks to each block's running sum."""
    split_customers = conversion_lines.filter("block > 0").selectExpr(
        "struct(customer_id) AS person"
    )
    if split_customers.isEmpty():
        return []
    block_keys = ["customer_id", "block"]
    spans = lookup_join(
        conversion_lines.withColumn("person", F.struct("customer_id")),
        split_customers.distinct(),
        ["person"],
        "semi",
    )
    spans = checkpoint(
        spans.select(
            *block_keys,
            "conversion_id",
            "line",
            "fk_customer",
            "first_week",
            "last_week",
        )
    )
    accounts = spans.select("fk_customer").distinct()
    lines = rows_with_keys(star.in_weeks(star.orders, "fk_order_date"), accounts)
    payments = build_week_ranges(
        lines, accounts, star, sum_money("price_paid").alias("paid")
    )
    block_bounds = spans.groupBy(*block_keys).agg(
        F.min("first_week").alias("first"), F.max("last_week").alias("last")
    )
    week_spine = block_bounds.withColumn("week", steps("first", "last"))
    by_block_week = union_by_name(
        [clip_ranges_to_spans(spans, payments, ["paid"], hot_accounts), week_spine]
    ).groupBy(*block_keys, "week")
    weekly_totals = checkpoint(by_block_week.agg(sum_money("paid").alias("paid")))
    # Accumulate by week first, then by block within each week, so no single task gets all of a customer's rows.
    weekly_totals = weekly_totals.withColumn("person", F.struct("customer_id"))
    cumulative_paid = F.sum(F.sum("paid")).over(
        Window.partitionBy("person").orderBy("week")
    )
    opening_balances = weekly_totals.groupBy("person", "week").agg(
        (cumulative_paid - F.sum("paid")).alias("opening")
    )
    week_running_total = F.sum("paid").over(
        Window.partitionBy("person", "week").orderBy("block")
    )
    running_totals = weekly_totals.join(
        opening_balances, ["person", "week"]
    ).withColumn("reached", F.col("opening") + week_running_total)
    previous_total = F.lag("reached", default=0).over(
        Window.partitionBy(*block_keys).orderBy("week")
    )
    carryover = (F.expr("reached - paid") - previous_total).alias("total_paid_in_week")
    return [
        running_totals.select(
            *block_keys, "week", F.col("week").alias("until"), carryover
        )
    ]


def _enrich_conversions(star: Star, hot_accounts: HotKeys) -> DataFrame:
    conversions = with_next_conversion(star.conversions, star.dates, hot_accounts)
    conversions = with_week(
        conversions, star.dates, "fk_conversion_date", "conversion_week"
    )
    conversions = with_product(conversions, star.products, "first_order_product")
    accounts = star.accounts.withColumn("fk_customer", F.col("sk_customer"))
    enriched = salted_join(conversions, accounts, ["fk_customer"], "left", hot_accounts)
    return enriched.drop("fk_product", "fk_conversion_date", "fk_next_conversion_date")


def _first_order_lines(
    star: Star, orders: DataFrame, hot_orders: HotKeys, whole_orders: bool
) -> DataFrame:
    lines = salted_join(orders, star.first_orders, ["order_number"], "semi", hot_orders)
    if whole_orders:
        lines = lines.groupBy("order_number").agg(
            *[
                F.min(column).alias(column)
                for column in ("order_date", "fk_order_date")
            ],
            *[
                F.sum(column).cast(MONEY_TYPE).alias(column)
                for column in WEEKLY_TOTALS.values()
            ],
        )
    return with_week(lines, star.dates, "fk_order_date", "first_order_week").selectExpr(
        "order_number",
        "order_number AS first_order_number",
        "order_date AS first_order_date",
        "first_order_week",
        "unit_price AS first_order_unit_price",
        "discount_value AS first_order_discount",
        "price_paid AS first_order_total_paid",
    )
