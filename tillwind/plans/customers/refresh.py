"""A table of revenue by conversion and week, refreshed incrementally from new and late-arriving facts."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_money
from tillwind.operators.skew import HotKeys, find_hot_keys, rows_with_keys
from tillwind.operators.stack import union_by_name
from tillwind.plans.customers.star import Star, with_week
from tillwind.plans.customers.stretches import (
    CLOSING_WEEK,
    build_week_ranges,
    explode_week_ranges,
    with_week_span,
    clip_ranges_to_spans,
)
from tillwind.plans.customers.view import with_next_conversion
from tillwind.sinks.keyed import KeyedTable
from tillwind.sinks.table import Table, bucket_partitioning
from tillwind.workspace import checkpoint, run_concurrently


class ConversionWeeksTable:
    """Maintains the `conversion_weeks` table under `output`, using the dimensions of `star`.

    The `received` state table holds all conversions and weekly payments ingested so far, and is also
    split into `buckets` by customer. A batch recomputes only the affected customers from this state,
    without rereading earlier order lines. It writes only the changed weeks, or whole buckets if most of
    their customers are affected. The result is committed last, so replay the batch after a failure.
    """

    def __init__(
        self,
        star: Star,
        output: str,
        closing_week: str | None = CLOSING_WEEK,
        buckets: int | None = None,
    ):
        self.star, self.closing_week = star, closing_week
        spark = star.dates.sparkSession
        keys = ["fk_customer", "conversion_id", "order_week"]
        self.received = Table(
            spark,
            f"{output}/received",
            bucket_partitioning(spark, "fk_customer", buckets),
        )
        self.weeks = KeyedTable(spark, f"{output}/conversion_weeks", keys, buckets)

    def refresh(self, conversions: DataFrame, orders: DataFrame, batch_id: str) -> None:
        """Apply a batch of facts idempotently, deleting any conversion weeks superseded by a new conversion."""
        if self.weeks.table.holds(batch_id):
            return
        payments = (
            self.star.in_weeks(orders, "fk_order_date")
            .groupBy("fk_customer", "week")
            .agg(sum_money("price_paid").alias("paid"))
        )
        conversions = conversions.select(
            "conversion_id", "fk_customer", "fk_conversion_date", "conversion_date"
        )
        new_facts = checkpoint(
            union_by_name([conversions, payments]).filter("fk_customer IS NOT NULL")
        )
        affected_keys = checkpoint(new_facts.select("fk_customer").distinct())
        buckets, accounts, _ = run_concurrently(
            new_facts.sparkSession,
            partial(self.received.partitions_of, affected_keys),
            partial(
                rows_with_keys,
                self.star.accounts.selectExpr("sk_customer AS fk_customer"),
                affected_keys,
            ),
            partial(self.received.append, self.received.clustered(new_facts), batch_id),
        )
        history = checkpoint(rows_with_keys(self.received.read(buckets), affected_keys))
        conversions = history.filter("conversion_id IS NOT NULL").select(
            *conversions.columns
        )
        hot_keys = find_hot_keys(conversions, ["fk_customer"])
        recomputed_weeks = self._weeks(
            accounts, conversions, history.filter("conversion_id IS NULL"), hot_keys
        )
        self.weeks.replace_owners(affected_keys, recomputed_weeks, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.weeks.read().selectExpr(
            "conversion_id",
            "order_week",
            "fk_customer AS sk_customer",
            "week_counter",
            "total_paid_in_week",
            "conversion_cumulative_revenue",
        )

    def _weeks(
        self,
        accounts: DataFrame,
        conversions: DataFrame,
        payments: DataFrame,
        hot_keys: HotKeys,
    ) -> DataFrame:
        star, paid_col = self.star, "total_paid_in_week"
        conversions = with_week(
            conversions, star.dates, "fk_conversion_date", "conversion_week"
        )
        spans = with_week_span(
            with_next_conversion(conversions, star.dates, hot_keys),
            star,
            self.closing_week,
        )
        week_ranges = build_week_ranges(
            payments, accounts, star, sum_money("paid").alias(paid_col)
        )
        window = Window.partitionBy("fk_customer", "conversion_id").orderBy("week")
        clipped_ranges = clip_ranges_to_spans(
            spans, week_ranges, [paid_col], hot_keys
        ).withColumns(
            {
                "conversion_cumulative_revenue": F.sum(paid_col).over(window),
                # Prevent duplicate weeks when the same conversion was ingested twice.
                "until": F.least("until", F.lead("week").over(window) - 1),
            }
        )
        return explode_week_ranges(clipped_ranges, star, [paid_col]).selectExpr(
            "conversion_id",
            "order_week",
            "fk_customer",
            "week - first_week + 1 AS week_counter",
            paid_col,
            "conversion_cumulative_revenue",
        )
