"""Data-quality checks on any table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.functions.amounts import safe_divide
from tillwind.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


class RejectedInputError(ValueError):
    """Raised when a strict load finds input that would otherwise be quarantined."""


def any_null(columns: list[str]) -> str:
    """Return a SQL predicate that is true when any of `columns` is null."""
    return "({})".format(" OR ".join(f"{column} IS NULL" for column in columns))


def null_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null in any column."""
    return df.filter(any_null(df.columns))


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `copies`. Nulls compare as equal."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Return each distinct row that occurs more than once, with its count in `copies`."""
    return collapse_duplicates(df).filter("copies > 1")


def expand_duplicates(row_counts: DataFrame) -> DataFrame:
    """Reverse `collapse_duplicates`. Rows with very high counts are expanded in chunks across tasks."""
    columns = [column for column in row_counts.columns if column != "copies"]
    chunk_starts = F.expr(f"explode(sequence(1L, copies, {_COPIES_PER_CHUNK}L))")
    return (
        row_counts.filter("copies > 0")
        .withColumn("_start", chunk_starts)
        .repartition(
            get_shuffle_partitions(row_counts.sparkSession), *columns, "_start"
        )
        .withColumn(
            "_copy",
            F.expr(
                f"explode(sequence(_start, least(copies, _start + {_COPIES_PER_CHUNK - 1})))"
            ),
        )
        .select(*columns)
    )


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and `rule` whose violation condition it matches, in one filtered scan."""
    rule_names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    invalid_rows = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return invalid_rows.selectExpr(
        f"explode(array({rule_names_sql})) AS rule", "*"
    ).filter("rule IS NOT NULL")


def value_profile(column: str) -> list[Column]:
    """Return aggregates for a numeric column's exact mean (weighted by `copies`), maximum and minimum."""
    return [
        safe_divide(
            f"sum({column} * copies)",
            f"sum(copies) FILTER (WHERE {column} IS NOT NULL)",
        ).alias(f"average_{column}"),
        F.expr(f"max({column}) AS max_{column}"),
        F.expr(f"min({column}) AS min_{column}"),
    ]


def require_no_rejects(rejects: DataFrame) -> None:
    """Raise `RejectedInputError` with an example row if `rejects` is not empty."""
    example = rejects.first()
    if example is not None:
        raise RejectedInputError(f"unusable input, for example {example.asDict()}")
