"""Market basket analysis: basket sizes, ticket values and articles frequently bought together."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_money
from tillwind.functions.sketches import distinct_sketch, quantile_estimates
from tillwind.operators.itemsets import frequent_itemsets
from tillwind.plans.bakery.reports import LINE_REVENUE, sale_month


def size_distribution(sales: DataFrame) -> DataFrame:
    """Return ticket count, revenue and share of monthly tickets by month and number of distinct articles."""
    return (
        sales.dropna(subset=["ticket_number", "sale_date"])
        .groupBy(*sale_month(), "ticket_number")
        .agg(
            F.expr("count(DISTINCT article) AS number_of_articles"),
            F.expr(f"sum({LINE_REVENUE}) AS revenue"),
        )
        .groupBy("year", "month", "number_of_articles")
        .agg(F.expr("count(*) AS tickets"), sum_money("revenue").alias("revenue"))
        .withColumn(
            "share",
            F.col("tickets")
            / F.sum("tickets").over(Window.partitionBy("year", "month")),
        )
    )


def frequent_sets(
    sales: DataFrame,
    max_size: int = 5,
    min_tickets: int = 5,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Return all frequent itemsets of articles with their exact ticket count and support."""
    itemsets = frequent_itemsets(
        sales.filter("quantity > 0"),
        "ticket_number",
        "article",
        max_size=max_size,
        min_count=min_tickets,
        min_share=min_support,
    )
    return itemsets.sets.selectExpr(
        "items AS articles",
        "size(items) AS set_size",
        "count AS tickets",
        f"count / {itemsets.baskets}D AS support",
    )


def pair_affinity(sales: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Return article pairs that co-occur on at least `min_tickets` tickets, with confidence both ways and lift."""
    purchases = sales.filter("quantity > 0")
    itemsets = frequent_itemsets(
        purchases, "ticket_number", "article", max_size=2, min_count=min_tickets
    )
    singletons, pairs = itemsets.levels
    return (
        pairs.selectExpr(
            "items[0] AS article_a", "items[1] AS article_b", "count AS tickets"
        )
        .join(
            singletons.selectExpr("items[0] AS article_a", "count AS with_a"),
            "article_a",
        )
        .join(
            singletons.selectExpr("items[0] AS article_b", "count AS with_b"),
            "article_b",
        )
        .selectExpr(
            "article_a",
            "article_b",
            "tickets",
            "tickets / with_a AS confidence_ab",
            "tickets / with_b AS confidence_ba",
            f"tickets * {itemsets.baskets}D / (CAST(with_a AS DOUBLE) * with_b) AS lift",
        )
    )


def estimate_article_tickets(sales: DataFrame) -> DataFrame:
    """Estimate the distinct ticket count per article, by month and overall (period `all`).

    The input is scanned once: the overall estimate comes from merging the monthly HLL sketches.
    """
    monthly_sketches = (
        sales.dropna(subset=["article", "sale_date", "ticket_number"])
        .groupBy("article", F.expr("trunc(sale_date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS lines"),
            distinct_sketch("ticket_number").alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("article", "period")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS tickets"),
        )
    )


def estimate_value_quantiles(sales: DataFrame) -> DataFrame:
    """Return the monthly ticket count and the approximate median, 90th and 99th percentile of ticket value."""
    return (
        sales.dropna(subset=["ticket_number", "sale_date", "quantity", "unit_price"])
        .groupBy(*sale_month(), "ticket_number")
        .agg(sum_money(LINE_REVENUE).alias("value"))
        .groupBy("year", "month")
        .agg(
            F.expr("count(*) AS tickets"),
            quantile_estimates("value", p50=0.5, p90=0.9, p99=0.99).alias("at"),
        )
        .select("year", "month", "tickets", "at.*")
    )
