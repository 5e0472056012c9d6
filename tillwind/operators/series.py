"""Time series operators: period indexing, gap filling, run detection and smoothing.

Input must already be aggregated to one row per key and period. Each key's series is then
bounded by the calendar, regardless of its raw row count, and fits in one window partition.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.session import get_shuffle_partitions

STEPS_PER_CHUNK = 2**16


class PeriodIndex:
    """A 1-based index of the sorted, distinct labels in a calendar dimension column.

    Labels are embedded in the plan as a literal. Fact table dates are unbounded and are numbered in a DataFrame instead.
    """

    def __init__(self, df: DataFrame, column: str):
        distinct_labels = (
            df.select(column)
            .dropna()
            .distinct()
            .selectExpr(f"CAST({column} AS STRING)")
        )
        self.labels: list[str] = sorted(label for (label,) in distinct_labels.collect())
        label_array = F.from_json(F.lit(json.dumps(self.labels)), "array<string>")
        self._array = label_array.cast(f"array<{dict(df.dtypes)[column]}>")

    def __len__(self) -> int:
        return len(self.labels)

    def number(self, label: str) -> Column:
        """Return the period number for column `label`, or null if the label is null."""
        return F.array_position(self._array, F.col(label)).cast("int")

    def label(self, number_col: str) -> Column:
        """Return the label for the period number in `number_col`."""
        return F.try_element_at(self._array, F.col(number_col).cast("int"))


def steps(first: str | int, last: str | int) -> Column:
    """Generate one row per integer from `first` to `last` inclusive, or no rows if `last` < `first`."""
    return F.expr(f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))")


def fill_gaps(
    df: DataFrame, keys: Sequence[str], step_col: str, last: str | int | None = None
) -> DataFrame:
    """Forward-fill missing steps and add `gap`, the number of steps since the observed row.

    Each series ends at its last row, or at step `last` if given. Filled rows are generated
    after the shuffle, so they add no shuffle cost.
    """
    next_step = F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    end = f"coalesce(_next - 1, {step_col if last is None else last})"
    return (
        df.withColumn("_next", next_step)
        .withColumn("gap", steps(0, f"{end} - {step_col}"))
        .withColumn(step_col, F.expr(f"{step_col} + gap"))
        .drop("_next")
    )


def fill_gaps_in_chunks(
    df: DataFrame, keys: Sequence[str], step_col: str, lead_in: int
) -> DataFrame:
    """Forward-fill like `fill_gaps`, but partition by `chunk` of steps so a long gap does not cause a straggler.

    Each chunk also includes the preceding `lead_in` steps, flagged `is_lead_in`, for lookback windows.
    """
    next_step = F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    start = f"chunk * {STEPS_PER_CHUNK}"
    stop = f"(chunk + 1) * {STEPS_PER_CHUNK}"
    return (
        df.withColumn("_until", F.coalesce(next_step - 1, step_col))
        .withColumn(
            "chunk",
            steps(
                *[
                    f"floor(({bound}) / {STEPS_PER_CHUNK})"
                    for bound in (step_col, f"_until + {lead_in}")
                ]
            ),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "chunk")
        .withColumn(
            "gap",
            steps(
                f"greatest({start} - {lead_in} - {step_col}, 0)",
                f"least(_until, {stop} - 1) - {step_col}",
            ),
        )
        .withColumns(
            {
                step_col: F.expr(f"{step_col} + gap"),
                "is_lead_in": F.expr(f"{step_col} + gap < {start}"),
            }
        )
        .drop("_until")
    )


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, continues: str
) -> DataFrame:
    """Add a `run` id that increments whenever the `continues` condition is not true.

    The condition can reference the previous row's `value` as `previous`.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("previous", F.lag(value).over(window))
        .withColumn("run", F.expr(f"sum(IF({continues}, 0, 1))").over(window))
        .drop("previous")
    )


def smooth_exponentially(
    df: DataFrame, keys: Sequence[str], order: str, value: str, weight: float
) -> DataFrame:
    """Add the smoothed `level`: `value` on a series' first row, then `weight * value + (1 - weight) * previous level`.

    The recurrence unrolls into a running sum of values scaled by powers of the decay. Those powers
    would overflow in a long series, so the sum restarts for each segment, and each row adds the
    decayed final levels of the preceding segments.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = f"{1 - weight!r}D"
    segment_size = math.ceil(-100 / math.log10(1 - weight))
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    decay_power = f"pow({decay}, _row % {segment_size})"
    scaled_sum = F.expr(f"sum(IF(_row = 0, 1D, {weight!r}D) * {value} / {decay_power})")
    segment_end_levels = F.expr(
        f"collect_list(IF(_row % {segment_size} = {segment_size - 1}, struct(_row, _own), NULL))"
    )
    level_sql = f"aggregate(_closings, _own, (level, past) -> level + past._own * pow({decay}, _row - past._row))"
    return (
        df.withColumn("_row", F.row_number().over(window) - 1)
        .withColumn(
            "_own",
            F.expr(decay_power)
            * scaled_sum.over(
                window.partitionBy(*keys, F.expr(f"_row DIV {segment_size}"))
            ),
        )
        .withColumn(
            "_closings",
            segment_end_levels.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("level", F.expr(level_sql))
        .drop("_row", "_own", "_closings")
    )
