"""Exact model evaluation metrics for held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.running import running_sum
from tillwind.operators.skew import find_hot_keys, salted_join
from tillwind.workspace import checkpoint


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with `auc`: the probability that a positive scores above a negative, counting ties as half."""
    counts_by_score = predictions.groupBy(score_col).agg(
        F.expr(f"CAST(count_if({label_col}) AS DOUBLE) AS positives"),
        F.expr(f"count_if(NOT {label_col}) AS negatives"),
    )
    return running_sum(
        counts_by_score, "passed", "negatives", order_by=[score_col]
    ).selectExpr(
        "try_divide(sum(positives * (passed - negatives / 2)), sum(positives) * sum(negatives)) AS auc"
    )


def rank_correlation(predictions: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return one row with `spearman`: the rank correlation of two non-null columns, using average ranks for ties."""
    pairs = predictions.selectExpr(
        f"CAST({x_col} AS DOUBLE) AS x", f"CAST({y_col} AS DOUBLE) AS y"
    )
    value_counts = (
        pairs.unpivot([], ["x", "y"], "side", "value")
        .groupBy("side", "value")
        .agg(F.expr("count(*) AS tied"))
    )
    # Rank both columns in one sequence. This offsets all y ranks by a constant, which doesn't affect the correlation.
    ranks = checkpoint(
        running_sum(value_counts, "reached", "tied", order_by=["side", "value"])
    )
    ranked = pairs
    for side in ("x", "y"):
        side_ranks = ranks.filter(f"side = '{side}'").selectExpr(
            f"value AS {side}", f"reached - tied / 2 AS {side}_rank"
        )
        ranked = salted_join(
            ranked, side_ranks, [side], hot=find_hot_keys(pairs, [side])
        )
    return ranked.selectExpr(
        "try_divide(covar_pop(x_rank, y_rank), stddev_pop(x_rank) * stddev_pop(y_rank)) AS spearman"
    )
