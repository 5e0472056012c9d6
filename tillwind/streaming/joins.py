"""A stream-stream inner join with unbounded state retention and skew handling for hot keys.

Spark's built-in stream-stream join would keep both streams entirely in the state store and process
all rows for a join key in a single task.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.skew import find_hot_keys, many_to_many_join, rows_with_keys
from tillwind.operators.stack import union_by_name
from tillwind.sinks.table import Partitioning, Table
from tillwind.streaming.runner import RunningQueries, start
from tillwind.workspace import cached, run_concurrently


def start_stream_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    partitioning: Partitioning,
    shape: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
    every: str | None = None,
) -> RunningQueries:
    """Join two streams, transform the result with `shape`, and append it to the table `name` under `output`.

    Each match is emitted exactly once, when its second row arrives. The streams must share only the join
    keys `on`, from which `partitioning` derives the partitions of the `waiting` state table. Each micro-batch
    scans the affected partitions once and shuffles only the rows that match its join keys.
    """
    tagged_stream_df = union_by_name(
        [
            left_df.withColumn("is_left", F.lit(True)),
            right_df.withColumn("is_left", F.lit(False)),
        ]
    )

    def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter("is_left").select(*left_df.columns), df.filter(
            "NOT is_left"
        ).select(*right_df.columns)

    def join_new_rows(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        (new_left_df, new_right_df), (old_left_df, _) = split_sides(
            batch_df
        ), split_sides(state_df)
        all_left_df, all_right_df = split_sides(state_df.unionByName(batch_df))
        hot_keys = run_concurrently(
            batch_df.sparkSession,
            *[partial(find_hot_keys, df, on) for df in (all_left_df, all_right_df)],
        )
        join_inputs = [(new_left_df, all_right_df), (old_left_df, new_right_df)]
        return union_by_name(
            many_to_many_join(*input_pair, on, "inner", *hot_keys)
            for input_pair in join_inputs
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        output_table = Table(spark, f"{output}/{name}")
        state_table = Table(spark, f"{output}/waiting", partitioning)
        with cached(batch_df):
            # Commit the output before updating the state table, or a retry would emit duplicate matches.
            if not output_table.holds(batch_id):
                candidates_df = state_table.rows_like(
                    batch_df, state_table.partitions_of(batch_df)
                )
                with cached(
                    rows_with_keys(candidates_df, batch_df.select(*on).distinct())
                ) as state_df:
                    output_table.append(
                        shape(join_new_rows(batch_df, state_df)), batch_id
                    )
            state_table.append(state_table.clustered(batch_df), batch_id)

    return start(
        tagged_stream_df.dropna(subset=list(on)),
        process_batch,
        f"{output}/progress",
        every,
    )
