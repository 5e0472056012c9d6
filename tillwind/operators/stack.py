"""Helpers for unions and small constant DataFrames."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(spark: SparkSession, *expressions: str) -> DataFrame:
    """Build a DataFrame from constant expressions, for report rows that must appear even without data."""
    return spark.sql(f"SELECT {', '.join(expressions)}")


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed a few rows in the plan as a literal, avoiding the Python workers that `createDataFrame` would start."""
    row_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return constant_rows(spark, "1").select(F.inline(row_array))
