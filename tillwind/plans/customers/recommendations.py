"""Product recommendations using item-based collaborative filtering (Sarwar et al., WWW 2001)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.operators.itemsets import frequent_itemsets
from tillwind.operators.models import report_model_metrics
from tillwind.operators.series import steps
from tillwind.operators.skew import lookup_join
from tillwind.operators.stack import union_by_name
from tillwind.session import get_shuffle_partitions
from tillwind.sinks.table import Table
from tillwind.workspace import checkpoint

# Two products are related if they meet both thresholds: common buyers and lift (observed / expected co-occurrence).
MIN_COMMON_BUYERS = 2
MIN_LIFT = 2.0


def recommend(
    purchases: DataFrame,
    products: DataFrame,
    top_k: int = 5,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Return the `top_k` unpurchased products for each customer in the deduplicated `purchases`, ranked by `position`.

    A product's score is the sum of its cosine similarities to the related products the customer has
    bought. If too few products have a score, the most popular products fill the remaining positions.
    """
    itemsets = frequent_itemsets(
        purchases, "fk_customer", "sk_product", max_size=2, min_count=MIN_COMMON_BUYERS
    )
    singletons, pairs = itemsets.levels
    buyer_counts = singletons.selectExpr("items[0] AS sk_product", "count AS buyers")
    similarities = (
        pairs.selectExpr(
            "stack(2, items[0], items[1], items[1], items[0]) AS (sk_product, related)",
            "count",
        )
        .join(buyer_counts, "sk_product")
        .join(
            buyer_counts.selectExpr(
                "sk_product AS related", "buyers AS related_buyers"
            ),
            "related",
        )
        .filter(f"count * {itemsets.baskets}D >= {min_lift}D * buyers * related_buyers")
        # Scale scores to integers so that sums are order-independent and ties break deterministically.
        .selectExpr(
            "sk_product",
            "related",
            "bigint(1E6 * count / sqrt(buyers) / sqrt(related_buyers)) AS score",
        )
    )
    # The join fans out the purchases, so repartition explicitly rather than rely on their small size in bytes.
    repartitioned = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), "fk_customer"
    )
    scored = lookup_join(
        repartitioned, checkpoint(similarities), ["sk_product"]
    ).selectExpr("fk_customer", "related AS sk_product", "score")

    popularity_window = Window.orderBy(F.desc_nulls_last("buyers"), "sk_product")
    ranked_products = products.join(buyer_counts, "sk_product", "left").withColumn(
        "popularity", F.row_number().over(popularity_window)
    )
    # For a customer who bought n products, the n + top_k most popular include at least top_k unpurchased ones.
    fallback = (
        repartitioned.groupBy("fk_customer")
        .agg(F.expr("count(*) AS owned"))
        .select("fk_customer", steps(1, f"owned + {top_k}").alias("popularity"))
        .join(ranked_products.select("sk_product", "popularity"), "popularity")
    )
    rank_window = Window.partitionBy("fk_customer").orderBy(
        F.desc_nulls_last("score"), F.asc_nulls_last("popularity"), "sk_product"
    )
    return (
        union_by_name([scored, fallback, purchases.withColumn("bought", F.lit(True))])
        .groupBy("fk_customer", "sk_product")
        .agg(
            F.expr("sum(score) AS score"),
            F.expr("min(popularity) AS popularity"),
            F.expr("any(bought) AS bought"),
        )
        .filter("bought IS NULL")
        .select(
            "fk_customer",
            F.row_number().over(rank_window).alias("position"),
            "sk_product",
        )
        .filter(f"position <= {top_k}")
    )


def recommend_and_evaluate(
    orders: DataFrame, products: DataFrame, output: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Write `recommendations` based on orders before `cutoff`, and their hit rate on later orders as `quality`."""
    first_purchases = checkpoint(
        orders.selectExpr("fk_customer", "fk_product AS sk_product", "order_date")
        .dropna()
        .join(products, "sk_product", "semi")
        .groupBy("fk_customer", "sk_product")
        .agg(F.expr(f"min(order_date) < DATE '{cutoff}' AS known"))
    )
    table = Table(orders.sparkSession, f"{output}/recommendations")
    table.replace(recommend(first_purchases.filter("known").drop("known"), products))
    outcomes = (
        first_purchases.join(table.read(), ["fk_customer", "sk_product"], "left")
        .groupBy("fk_customer")
        .agg(
            F.expr("any(known) AND NOT every(known) AS testable"),
            F.expr("count(position) > 0 AS hit"),
        )
    )
    metric_exprs = [
        "count(*) AS testable",
        "count_if(hit) AS hits",
        "avg(int(hit)) AS hit_rate",
    ]
    report_model_metrics(outcomes.filter("testable").selectExpr(*metric_exprs), output)
    return table.read()
