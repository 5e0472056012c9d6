"""Ranking with ties and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.operators.running import running_sum
from tillwind.operators.skew import salted_join
from tillwind.workspace import checkpoint


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], measure: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Rank each group by `measure` (descending, nulls last) and keep rows with `rank_col` up to `max_rank`.

    Spark limits each group to its top rows before the shuffle, so large groups are cheap.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(measure))
    return df.withColumn(rank_col, F.rank().over(window)).filter(
        f"{rank_col} <= {max_rank}"
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the one with the highest `precedence` expressions, compared in order."""
    value_cols_sql = ", ".join(column for column in df.columns if column not in keys)
    top_row = F.expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(precedence)})) AS _winner"
    )
    return df.groupBy(*keys).agg(top_row).select(*keys, "_winner.*")


def global_rank(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: the rank (1, 1, 3) across all rows by a non-null `measure`, descending."""
    checkpointed = checkpoint(df)
    tie_counts = checkpointed.groupBy(measure).agg(F.expr("count(*) AS _tied"))
    cumulative_counts = running_sum(
        tie_counts, "_reached", "_tied", order_by=[F.desc(measure)]
    )
    ranks = cumulative_counts.selectExpr(measure, f"_reached - _tied + 1 AS {rank_col}")
    return salted_join(checkpointed, ranks, [measure]).select(*df.columns, rank_col)
