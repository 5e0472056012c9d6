"""The star schema of conversions and orders, and the dimension lookups shared by the customer jobs.

The date and product dimensions are joined without a broadcast hint: Spark broadcasts them based on
their size, and falls back to a shuffle join if they exceed the broadcast threshold.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tillwind.functions.amounts import sum_money
from tillwind.operators.series import PeriodIndex
from tillwind.sources.tables import read_tables

# Maps each weekly customer total to the order line column it sums.
WEEKLY_TOTALS = {
    "total_before_discounts": "unit_price",
    "total_discounts": "discount_value",
    "total_paid_in_week": "price_paid",
}


@dataclass(frozen=True)
class Star:
    """The two fact tables and their three dimensions."""

    conversions: DataFrame
    orders: DataFrame
    accounts: DataFrame
    products: DataFrame
    dates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema tables from `data_dir`."""
        table_names = [
            "conversions",
            "order_facts",
            "customer_dimension",
            "product_dimension",
            "date_dimension",
        ]
        return cls(*read_tables(spark, data_dir, *table_names))

    @cached_property
    def weeks(self) -> PeriodIndex:
        """The date dimension's week labels in lexicographic order. They aren't ISO weeks and are never computed."""
        return PeriodIndex(self.dates, "year_week")

    @property
    def first_orders(self) -> DataFrame:
        """The distinct `order_number` values referenced by conversions."""
        return self.conversions.select("order_number").distinct()

    def in_weeks(self, facts: DataFrame, date_key: str) -> DataFrame:
        """Add the `week` index to `facts`, dropping rows with a null customer or an unmatched date key."""
        week_lookup = self.dates.select(
            self.dates.sk_date.alias(date_key),
            self.weeks.number("year_week").alias("week"),
        )
        return facts.filter("fk_customer IS NOT NULL").join(week_lookup, date_key)


def with_week(
    facts: DataFrame, dates: DataFrame, date_key: str, output_col: str
) -> DataFrame:
    """Add the week label for `date_key` as `output_col`, or null if the key is null or unmatched."""
    return facts.join(
        dates.selectExpr(f"sk_date AS {date_key}", f"year_week AS {output_col}"),
        date_key,
        "left",
    )


def with_product(
    facts: DataFrame, products: DataFrame, output_col: str = "product_name"
) -> DataFrame:
    """Add the product name for `fk_product` as `output_col`, or null if the key is null or unmatched."""
    return facts.join(
        products.selectExpr(
            "sk_product AS fk_product", f"product_name AS {output_col}"
        ),
        "fk_product",
        "left",
    )


def weekly_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum order lines into a customer's weekly totals."""
    return [
        sum_money(amount_col).alias(output_col)
        for output_col, amount_col in WEEKLY_TOTALS.items()
    ]
