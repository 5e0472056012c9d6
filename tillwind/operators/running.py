"""Running aggregates over groups of any size, up to the whole table.

Regular groups use a window, which processes each group in one task. Only groups too large for
one task are range-partitioned into evenly sized blocks. Each block is aggregated independently
and then combined with the aggregate of the preceding blocks in its group. Rows with equal sort
keys are accumulated one at a time, as in a `ROWS` frame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwind.operators.skew import HotKeys, find_hot_keys, row_salt
from tillwind.session import get_shuffle_partitions
from tillwind.workspace import checkpoint

Order = Sequence[Column | str]

_CARRY_MERGE_EXPRS = {
    "sum": "coalesce(_local + _carry, _local, _carry)",
    "max": "greatest(_local, _carry)",
}


def running_sum(
    df: DataFrame,
    name: str,
    value: str,
    *,
    order_by: Order,
    partition_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column `name`: the sum of the expression `value` over the group's current and preceding rows."""
    return _running_aggregate(
        df, name, "sum", value, order_by, partition_by, Window.currentRow, hot
    )


def running_sum_in_blocks(
    df: DataFrame,
    name: str,
    value: str,
    *,
    order_by: Order,
    partition_by: Sequence[str],
) -> DataFrame:
    """Compute `running_sum` for typically large groups, such as shards. Splits all groups and skips hot key detection."""
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _running_aggregate_in_blocks(
        df, name, "sum", F.expr(f"sum({value})"), order_by, partition_by, window
    )


def preceding_max(
    df: DataFrame,
    name: str,
    value: str,
    *,
    order_by: Order,
    partition_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column `name`: the maximum `value` over the group's preceding rows, ignoring nulls.

    If `value` is a struct that starts with the sort columns, this gives the latest preceding row,
    so it can serve as `lag` or as the core of an as-of join.
    """
    return _running_aggregate(df, name, "max", value, order_by, partition_by, -1, hot)


def full_window_mean(value: str, window: WindowSpec, num_rows: int) -> Column:
    """Return the moving average of `value` over a bounded series, or null unless the last `num_rows` rows all have a value."""
    trailing = window.rowsBetween(1 - num_rows, Window.currentRow)
    return F.when(
        F.expr(f"count({value})").over(trailing) == num_rows,
        F.expr(f"sum({value})").over(trailing) / num_rows,
    )


def _running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: str,
    value: str,
    order_by: Order,
    keys: Sequence[str],
    frame_end: int,
    hot: HotKeys | None,
) -> DataFrame:
    agg_expr = F.expr(f"{agg_func}({value})")
    window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
    if not keys:
        return _running_aggregate_in_blocks(
            df, name, agg_func, agg_expr, order_by, keys, window
        )
    hot = find_hot_keys(df, keys) if hot is None else hot
    regular_rows = df.filter(~hot.holds()).withColumn(
        name, agg_expr.over(window.partitionBy(*keys))
    )
    if not hot:
        return regular_rows
    hot_rows = _running_aggregate_in_blocks(
        df.filter(hot.holds()), name, agg_func, agg_expr, order_by, keys, window
    )
    return regular_rows.unionByName(hot_rows)


def _running_aggregate_in_blocks(
    df: DataFrame,
    name: str,
    agg_func: str,
    agg_expr: Column,
    order_by: Order,
    keys: Sequence[str],
    window: WindowSpec,
) -> DataFrame:
    # Pin the partition count: Spark coalesces by compressed size, which would overload tasks with duplicate rows.
    # Range bounds are resampled on every execution, so checkpoint to give both consumers the same blocks.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    blocks = checkpoint(
        df.withColumn("_tie", row_salt(df))
        .repartitionByRange(num_partitions, *keys, *order_by, "_tie")
        .withColumn("_block", F.spark_partition_id())
        .drop("_tie")
    ).withColumn("_part", F.struct(*keys, "_block"))
    preceding_blocks = (
        Window.partitionBy(*[f"_part.{key}" for key in keys])
        .orderBy("_part._block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a block can start in an earlier block, so there is at most one carry per block.
    carries = (
        blocks.groupBy("_part")
        .agg(agg_expr.alias("_total"))
        .select(
            "_part",
            F.expr(f"{agg_func}(_total)").over(preceding_blocks).alias("_carry"),
        )
        .filter("_carry IS NOT NULL")
    )
    # Hash partitioning would assign several blocks to some tasks and leave others idle.
    repartitioned = blocks.repartitionById(num_partitions, "_block")
    local_aggs = repartitioned.withColumn(
        "_local", agg_expr.over(window.partitionBy(*keys, "_block"))
    )
    result = F.expr(_CARRY_MERGE_EXPRS[agg_func]).cast(
        local_aggs.schema["_local"].dataType
    )
    return local_aggs.join(F.broadcast(carries), "_part", "left").select(
        *df.columns, result.alias(name)
    )
