"""Streaming jobs that maintain customer tables from conversions and order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_money
from tillwind.operators.series import assign_run_ids
from tillwind.plans.customers.star import (
    WEEKLY_TOTALS,
    weekly_total_aggregates,
    with_product,
    with_week,
)
from tillwind.sinks.keyed import KeyedTable
from tillwind.sinks.table import MergeFunction, Table, bucket_partitioning
from tillwind.streaming.joins import start_stream_join
from tillwind.streaming.runner import RunningQueries, start
from tillwind.workspace import cached, run_concurrently

# Number of consecutive order numbers that share a join state bucket, so a micro-batch of new orders touches few buckets.
ORDERS_PER_SPAN = 2**16


def week_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_week_totals`."""
    return KeyedTable(spark, f"{output}/customer_weeks", ["fk_customer", "order_week"])


def streaks_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_order_streaks`."""
    return KeyedTable(spark, f"{output}/streaks", ["fk_customer", "first_order_date"])


def start_conversion_orders(
    conversions: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    output: str,
    every: str | None = None,
) -> RunningQueries:
    """Join each conversion to its first order's lines and append to `conversion_orders`. Either side may arrive first."""
    conversion_columns = [
        "conversion_id",
        "fk_customer",
        "conversion_date",
        "conversion_channel",
    ]
    order_line_columns = ["order_number", "order_date", "price_paid"]
    return start_stream_join(
        conversions.select(*conversion_columns, "fk_product", "order_number"),
        orders.select(*order_line_columns),
        on=["order_number"],
        partitioning=bucket_partitioning(
            orders.sparkSession, "order_number", span=ORDERS_PER_SPAN
        ),
        shape=lambda joined_df: with_product(joined_df, products).select(
            *conversion_columns, "product_name", *order_line_columns
        ),
        output=output,
        name="conversion_orders",
        every=every,
    )


def start_week_totals(
    orders: DataFrame, dates: DataFrame, output: str, every: str | None = None
) -> RunningQueries:
    """Maintain weekly spend and cumulative revenue per customer in `customer_weeks`.

    Late rows also update cumulative revenue for all later weeks. A small micro-batch processes only its own
    customers and writes only the changed weeks. Rows without a customer or a known week are quarantined in `set_aside`.
    """
    group_keys = ["fk_customer", "order_week"]
    valid_condition = "fk_customer IS NOT NULL AND order_week IS NOT NULL"
    cumulative_window = Window.partitionBy("fk_customer").orderBy("order_week")

    def merge_weekly_totals(weekly_df: DataFrame) -> DataFrame:
        totals_df = weekly_df.groupBy(*group_keys).agg(
            *[F.expr(f"sum({name}) AS {name}") for name in ["lines", *WEEKLY_TOTALS]]
        )
        return totals_df.withColumn(
            "cumulative_revenue", F.sum("total_paid_in_week").over(cumulative_window)
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        spark = batch_df.sparkSession
        changes = (
            batch_df.filter(valid_condition)
            .groupBy(*group_keys)
            .agg(F.expr("count(*) AS lines"), *weekly_total_aggregates())
        )
        run_concurrently(
            spark,
            partial(
                _upsert_customer_rows,
                week_totals_table(spark, output),
                changes,
                merge_weekly_totals,
                batch,
            ),
            partial(
                Table(spark, f"{output}/set_aside").append,
                batch_df.filter(f"NOT ({valid_condition})"),
                batch,
            ),
        )

    return start(
        with_week(orders, dates, "fk_order_date", "order_week"),
        process_batch,
        f"{output}/progress",
        every,
    )


def start_order_streaks(
    orders: DataFrame, output: str, max_pause_days: int = 14, every: str | None = None
) -> RunningQueries:
    """Maintain each customer's streaks of orders at most `max_pause_days` apart in `streaks`.

    The table is the job's only state. Each new order date starts as a one-day streak and is merged with the
    customer's existing streaks, so a late row can bridge two of them. Other customers' streaks are unchanged.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        daily_totals_df = batch_df.groupBy("fk_customer", "order_date").agg(
            F.expr("count(*) AS lines"), sum_money("price_paid").alias("revenue")
        )
        changes = daily_totals_df.selectExpr(
            "fk_customer",
            "order_date AS first_order_date",
            "order_date AS last_order_date",
            "lines",
            "revenue",
        )
        merge_fn = partial(_merge_streaks, max_pause_days=max_pause_days)
        _upsert_customer_rows(
            streaks_table(batch_df.sparkSession, output), changes, merge_fn, batch
        )

    valid_orders_df = orders.select("fk_customer", "order_date", "price_paid").dropna(
        subset=["fk_customer", "order_date"]
    )
    return start(valid_orders_df, process_batch, f"{output}/progress", every)


def _upsert_customer_rows(
    stored: KeyedTable, changes: DataFrame, combine: MergeFunction, batch: int
) -> None:
    """Merge `changes` into the affected customers' stored rows using `combine`, skipping already committed batches."""
    if stored.table.holds(batch):
        return
    with cached(changes):
        customer_keys_df = changes.select("fk_customer").distinct()
        versions_df = stored.versions_of(customer_keys_df)
        union_df = (
            changes
            if versions_df is None
            else changes.union(stored.current(versions_df).select(*changes.columns))
        )
        stored.replace_owners(customer_keys_df, combine(union_df), batch)


def _merge_streaks(streaks: DataFrame, max_pause_days: int) -> DataFrame:
    sort_columns = ["first_order_date", "last_order_date"]
    cumulative_window = Window.partitionBy("fk_customer").orderBy(*sort_columns)
    running_max_df = streaks.withColumn(
        "reach", F.max("last_order_date").over(cumulative_window)
    )
    same_streak_condition = f"datediff(first_order_date, previous) <= {max_pause_days}"
    return (
        assign_run_ids(
            running_max_df,
            ["fk_customer"],
            sort_columns,
            "reach",
            same_streak_condition,
        )
        .groupBy("fk_customer", "run")
        .agg(
            F.expr("min(first_order_date) AS first_order_date"),
            F.expr("max(last_order_date) AS last_order_date"),
            F.expr("sum(lines) AS lines"),
            F.expr("sum(revenue) AS revenue"),
        )
        .drop("run")
    )
