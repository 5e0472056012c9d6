"""Publish results as catalog views that can be queried with SQL."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tillwind.sinks.table import NULL_PARTITION, Table


def publish_query(
    spark: SparkSession, query: str, namespace: str, view: str
) -> DataFrame:
    """Create or replace `namespace.view` from the SQL `query` and return the view as a DataFrame.

    The namespace is created if it doesn't exist. An existing view is replaced atomically, so
    readers see either the old rows or the new ones.
    """
    qualified_name = f"{quote_identifier(namespace)}.{quote_identifier(view)}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
    return spark.table(qualified_name)


def publish_view(table: Table, namespace: str, view: str) -> DataFrame:
    """Publish the table's current snapshot as `namespace.view` and return the view as a DataFrame."""
    dtypes = table.read().dtypes
    columns_sql = ", ".join(
        f"CAST({quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}"
        for name, dtype in dtypes
    )
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quote_identifier(name)}" for name, dtype in dtypes
    )
    selects = [
        f"SELECT {columns_sql} FROM {source}" for source in _current_sources(table)
    ]
    return publish_query(
        table.spark,
        " UNION ALL ".join(selects) or f"SELECT {null_columns_sql} LIMIT 0",
        namespace,
        view,
    )


def quote_identifier(identifier: str) -> str:
    """Quote a name or path with backticks for use as a SQL identifier."""
    return "`{}`".format(identifier.replace("`", "``"))


def _current_sources(table: Table) -> list[str]:
    """Return a SQL source for each active data folder, filtering out partitions that later commits replaced."""
    if table.partitioning is None:
        return [f"parquet.{quote_identifier(folder)}" for folder in table.folders()]
    values_by_dir = defaultdict(list)
    for folder in table.folders():
        change_dir, partition = folder.rsplit("/", 1)
        values_by_dir[change_dir].append(repr(partition.partition("=")[2]))
    partition_sql = (
        f"coalesce(CAST({table.partitioning.column} AS STRING), '{NULL_PARTITION}')"
    )
    return [
        f"parquet.{quote_identifier(change_dir)} WHERE {partition_sql} IN ({', '.join(values)})"
        for change_dir, values in values_by_dir.items()
    ]
