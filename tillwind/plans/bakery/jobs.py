"""Bakery jobs that write their results to tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.schema import require_schema
from tillwind.operators.stack import constant_rows, union_by_name
from tillwind.plans.bakery import reports
from tillwind.plans.bakery.audit import AuditFindings
from tillwind.sinks.export import write_sorted
from tillwind.sinks.table import Partitioning, Table
from tillwind.sources.tables import SCHEMAS
from tillwind.workspace import run_concurrently


def export_by_quantity(sales: DataFrame, table: Table) -> None:
    """Overwrite `table` with all sales lines by descending quantity, nulls last; file names follow the sort order."""
    write_sorted(sales, [F.desc_nulls_last("quantity")], table)


def run_report(spark: SparkSession, sales_path: str, output_dir: str) -> DataFrame:
    """Run the full analysis of the sales lines at `sales_path`, overwriting its ten tables under `output_dir`.

    Fails before writing anything if the input doesn't match the declared schema.
    Returns each `result` with the `row_count` read back from its table.
    """
    sales = require_schema(spark.read.parquet(sales_path), SCHEMAS["bakery_sales"])
    findings = AuditFindings(sales)
    results = {
        "top_articles": reports.top_articles(sales),
        "large_baskets": reports.large_baskets(sales),
        "peak_hour": reports.peak_hour(sales),
        "null_rows": findings.lines("null"),
        "duplicates": findings.duplicate_groups(),
        "quantity_profile": findings.profile("quantity"),
        "price_profile": findings.profile("unit_price"),
        "bad_quantity": findings.lines("non_positive_quantity"),
        "zero_price": findings.lines("zero_price"),
    }
    tables = {
        name: Table(spark, f"{output_dir}/{name}") for name in ["by_quantity", *results]
    }
    run_concurrently(
        spark,
        partial(export_by_quantity, sales, tables["by_quantity"]),
        *[partial(tables[name].replace, df) for name, df in results.items()],
    )
    result_names = constant_rows(spark, f"explode(array{tuple(tables)}) AS result")
    written_dfs = [
        table.read().selectExpr(f"'{name}' AS result", "1 AS found")
        for name, table in tables.items()
    ]
    return (
        union_by_name([result_names, *written_dfs])
        .groupBy("result")
        .agg(F.expr("count(found) AS row_count"))
    )


class MonthlyArticleSales:
    """An incrementally updated table of line count, quantity and revenue by month and article."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = Partitioning(
            "sale_month", "format_string('%04d-%02d', year, month)", small=True
        )
        self.table = Table(spark, path, partitioning)

    def merge(self, sales: DataFrame, batch_id: str) -> None:
        """Idempotently merge a batch of new or late-arriving sales lines, rewriting only the affected months."""
        increments = reports.aggregate_valid_article_sales(sales, *reports.sale_month())
        self.table.accumulate(increments, ["year", "month", "article"], batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read().drop("sale_month")
