"""Streaming aggregations over bakery point-of-sale line items."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_or_zero
from tillwind.operators.ranking import top_with_ties
from tillwind.operators.skew import rows_with_keys
from tillwind.operators.stack import union_by_name
from tillwind.plans.bakery.audit import BY_SALE_MONTH, LINE_COLUMNS, LINE_RULES
from tillwind.plans.bakery.reports import aggregate_valid_article_sales
from tillwind.session import num_partitions_for_rows
from tillwind.sinks.table import Partitioning, Table
from tillwind.streaming.runner import RunningQueries, start
from tillwind.workspace import cached, checkpoint

BY_SALE_YEAR = Partitioning("sale_year", "year(sale_date)")
BY_MONTH_AND_TICKET = BY_SALE_MONTH._replace(sort_by="ticket_number")

# Approximate maximum number of ticket ranges per micro-batch, kept small enough to broadcast.
TICKET_RUNS = 200_000


def start_top_articles(
    sales: DataFrame, output: str, places: int = 3, every: str | None = None
) -> RunningQueries:
    """Maintain each day's best-selling articles in the `board` table.

    A refund can drop an article out of the top ranks, so totals for all articles are also stored in `totals`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = Table(batch_df.sparkSession, f"{output}/totals", BY_SALE_YEAR)
        leaderboard_table = Table(
            batch_df.sparkSession, f"{output}/board", BY_SALE_YEAR
        )
        totals_table.accumulate(
            aggregate_valid_article_sales(batch_df, "sale_date").drop("lines"),
            ["sale_date", "article"],
            batch_id,
        )
        updated_years = totals_table.last_written()
        top_articles_df = top_with_ties(
            totals_table.read(updated_years),
            ["sale_date"],
            "quantity",
            places,
            "quantity_rank",
        )
        leaderboard_table.replace_partitions(top_articles_df, updated_years, batch_id)

    return start(
        sales.select("sale_date", "article", "quantity", "unit_price"),
        process_batch,
        f"{output}/progress",
        every,
    )


def start_quality_counters(
    sales: DataFrame, output: str, every: str | None = None
) -> RunningQueries:
    """Maintain total, invalid and duplicate row counts per sale date in the `counters` table.

    Distinct rows are stored in `seen`, partitioned by month and sorted by ticket, so duplicates are detected
    however late they arrive. Each micro-batch is range-partitioned by date and ticket together with its stored
    duplicate candidates. This single shuffle supports full-row deduplication and limits the number of output files.
    """
    range_columns = dict.fromkeys(["sale_date", "ticket_number", *LINE_COLUMNS])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counters_table = Table(
            batch_df.sparkSession, f"{output}/counters", BY_SALE_MONTH
        )
        seen_table = Table(batch_df.sparkSession, f"{output}/seen", BY_MONTH_AND_TICKET)
        bounds = _get_batch_bounds(seen_table, batch_df)
        deduplicated_df = (
            union_by_name(
                [
                    batch_df.withColumn("arrived", F.lit(1)),
                    _read_duplicate_candidates(seen_table, batch_df, bounds),
                ]
            )
            .repartitionByRange(
                num_partitions_for_rows(batch_df.sparkSession, bounds.size),
                *range_columns,
            )
            .groupBy(*LINE_COLUMNS)
            .agg(
                F.expr("count(arrived) AS copies"),
                F.expr("count(arrived) = count(*) AS is_new"),
            )
            .filter("copies > 0")
        )
        with cached(deduplicated_df):
            increments_df = deduplicated_df.groupBy("sale_date").agg(
                F.expr("sum(copies) AS total_rows"),
                *[
                    F.expr(f"sum(IF({violation_condition}, copies, 0)) AS {rule}_rows")
                    for rule, violation_condition in LINE_RULES.items()
                ],
                F.expr("sum(copies) - count_if(is_new) AS surplus_rows"),
            )
            # Commit `counters` before `seen`, or a retry would count this batch's rows as duplicates.
            counters_table.accumulate(increments_df, ["sale_date"], batch_id)
            seen_table.append(
                seen_table.in_file_order(
                    deduplicated_df.filter("is_new").select(*LINE_COLUMNS)
                ),
                batch_id,
            )

    return start(
        sales.select(*LINE_COLUMNS), process_batch, f"{output}/progress", every
    )


def _get_batch_bounds(seen_table: Table, batch_df: DataFrame) -> Row:
    """Return the batch's row count, min and max ticket numbers, and the `seen_table` partitions it maps to."""
    ticket_bound_exprs = ["min(ticket_number) AS low", "max(ticket_number) AS high"]
    daily_stats_df = batch_df.groupBy("sale_date").agg(
        F.expr("count(*) AS size"), *map(F.expr, ticket_bound_exprs)
    )
    return daily_stats_df.agg(
        sum_or_zero("size").alias("size"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
        F.collect_set(seen_table.partition_name()).alias("partitions"),
    ).first()


def _read_duplicate_candidates(
    seen_table: Table, batch_df: DataFrame, bounds: Row
) -> DataFrame:
    """Read stored rows that match `batch_df` on sale date and ticket range, which covers all possible duplicates.

    For small batches, each range contains a single ticket. The scan skips data outside the batch's `bounds`.
    """
    if not seen_table.folders(bounds.partitions):
        return batch_df.limit(0)
    ticket_col = F.col("ticket_number")
    range_width = math.ceil(bounds.size / TICKET_RUNS)
    range_key = F.expr(f"xxhash64(sale_date, ticket_number DIV {range_width}) AS run")
    in_bounds_df = seen_table.rows_like(batch_df, bounds.partitions).filter(
        ticket_col.between(bounds.low, bounds.high) | ticket_col.isNull()
    )
    return rows_with_keys(
        in_bounds_df.select("*", range_key),
        checkpoint(batch_df.select(range_key).distinct()),
    ).drop("run")
