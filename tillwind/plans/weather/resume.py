"""Load all feeds incrementally by poll, so an interrupted run can resume where it stopped.

Each feed has a readings table, a quarantine table and a ledger of completed polls. The ledger is
written last. If a run stores responses but stops before updating the ledger, the next run skips
them by `response_id`. A completed poll becomes pending again when late responses arrive for it.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.stack import union_by_name
from tillwind.plans.weather.loads import BY_POLL_DATE
from tillwind.plans.weather.readings import Feed, select_rejects, parse_responses
from tillwind.sinks.table import Table
from tillwind.workspace import cached, run_concurrently

# Maximum polls per batch. A larger backlog is split into batches that are committed independently.
POLLS_PER_STEP = 1000


class FeedLoader:
    """Incremental loader that manages one feed's tables under an output directory."""

    def __init__(self, spark: SparkSession, output: str, feed: Feed):
        self.feed = feed
        self.readings = Table(spark, f"{output}/{feed.name}_readings", BY_POLL_DATE)
        self.quarantine = Table(spark, f"{output}/{feed.name}_quarantine")
        self.ledger = Table(spark, f"{output}/{feed.name}_finished_polls")

    def unfinished_polls(self, responses: DataFrame) -> DataFrame:
        """Return each `queried_at` with more landed `responses` than the ledger records, oldest first."""
        poll_counts = _count_by_poll(responses)
        return poll_counts.join(
            self.ledger.rows_like(poll_counts), ["queried_at", "responses"], "anti"
        ).orderBy("queried_at")

    def load(self, responses: DataFrame, max_polls: int | None = None) -> None:
        """Load the pending polls, limited to the oldest `max_polls` if given."""
        while max_polls is None or max_polls > 0:
            batch_size = (
                POLLS_PER_STEP if max_polls is None else min(POLLS_PER_STEP, max_polls)
            )
            polls = [
                poll.queried_at
                for poll in self.unfinished_polls(responses).take(batch_size)
            ]
            if polls or not self.ledger.exists:
                timestamps_sql = (
                    ", ".join(f"TIMESTAMP_NTZ '{poll}'" for poll in polls) or "NULL"
                )
                self._load_polls(responses.filter(f"queried_at IN ({timestamps_sql})"))
            if len(polls) < batch_size:
                return
            max_polls = max_polls and max_polls - batch_size

    def report(self) -> DataFrame:
        """Count the responses, stored rows and responses without a stored row for each completed poll."""
        polls = (
            self.ledger.read()
            .groupBy("queried_at")
            .agg(F.expr("max(responses) AS responses"))
        )
        stored_counts = (
            self.readings.read()
            .groupBy("queried_at")
            .agg(
                F.expr("count(*) AS stored_rows"),
                F.expr("count(DISTINCT response_id) AS fruitful"),
            )
        )
        return polls.join(stored_counts, "queried_at", "left").selectExpr(
            f"'{self.feed.name}' AS feed",
            "queried_at",
            "responses",
            "coalesce(stored_rows, 0) AS stored_rows",
            "responses - coalesce(fruitful, 0) AS empty_responses",
        )

    def _load_polls(self, responses: DataFrame) -> None:
        def append_new_responses(table: Table, df: DataFrame) -> None:
            if table.exists:
                existing_ids = (
                    table.read(table.partitions_of(responses))
                    .select("response_id")
                    .distinct()
                )
                df = df.join(existing_ids, "response_id", "anti").select(*df.columns)
            table.append(df)

        with cached(parse_responses(responses, self.feed)) as parsed_df:
            readings = parsed_df.filter(self.feed.loadable).drop(
                "reason", "body", "dt", "lead_seconds"
            )
            run_concurrently(
                responses.sparkSession,
                partial(append_new_responses, self.readings, readings),
                partial(
                    append_new_responses, self.quarantine, select_rejects(parsed_df)
                ),
            )
        self.ledger.append(_count_by_poll(responses))


def load_all_feeds(
    spark: SparkSession,
    responses: Mapping[Feed, DataFrame],
    output: str,
    max_polls: int | None = None,
) -> DataFrame:
    """Load the pending polls of every feed and return a report of all completed polls.

    `max_polls` limits the number of polls loaded per feed; the next run resumes from there.
    """
    loaders = [FeedLoader(spark, output, feed) for feed in responses]
    run_concurrently(
        spark,
        *[
            partial(loader.load, responses[loader.feed], max_polls)
            for loader in loaders
        ],
    )
    return union_by_name(loader.report() for loader in loaders)


def _count_by_poll(responses: DataFrame) -> DataFrame:
    return responses.groupBy("queried_at").agg(F.expr("count(*) AS responses"))
