"""Revenue attribution by conversion, customer, channel and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_money, safe_divide, sum_or_zero
from tillwind.operators.ranking import global_rank
from tillwind.operators.running import preceding_max
from tillwind.operators.skew import salted_join
from tillwind.operators.stack import constant_rows, union_by_name
from tillwind.plans.customers.star import Star, with_product, with_week


def attribute_orders(star: Star) -> DataFrame:
    """Return the line count and revenue attributed to each conversion, plus a null-key row for unattributed lines.

    Uses last-touch attribution: a line is credited to its customer's latest conversion on or before the
    order date, with ties broken by highest id. Both tables are aggregated to one row per customer
    and day before lines are matched to conversions.
    """
    conversions = star.conversions.selectExpr(
        "fk_customer", "conversion_date AS day", "conversion_id"
    ).dropna()
    order_lines = star.orders.selectExpr(
        "fk_customer", "order_date AS day", "1 AS line", "price_paid"
    )
    customer_window = Window.partitionBy("fk_customer").orderBy(
        F.asc_nulls_first("day")
    )
    attributed = (
        union_by_name([conversions, order_lines])
        .groupBy("fk_customer", "day")
        .agg(
            F.expr("max(conversion_id) AS claim"),
            F.expr("count(line) AS lines"),
            F.expr("sum(price_paid) AS paid"),
        )
        .withColumn(
            "conversion_id", F.last("claim", ignorenulls=True).over(customer_window)
        )
        .filter("lines > 0")
    )
    unattributed = constant_rows(
        order_lines.sparkSession, "CAST(NULL AS BIGINT) AS conversion_id"
    )
    return (
        union_by_name(
            [
                attributed,
                star.conversions.select("conversion_id", "conversion_channel"),
                unattributed,
            ]
        )
        .groupBy("conversion_id")
        .agg(
            F.expr("max(conversion_channel) AS conversion_channel"),
            sum_or_zero("lines").alias("lines"),
            sum_money("paid").alias("revenue"),
            F.expr("max(day) AS last_order_date"),
        )
    )


def lifetime_value(star: Star) -> DataFrame:
    """Return lifetime metrics per customer across all their accounts, ranked globally by revenue."""
    accounts = star.accounts.filter("customer_id IS NOT NULL").selectExpr(
        "sk_customer AS fk_customer", "customer_id"
    )
    order_lines = star.orders.select(
        "fk_customer", "order_number", "order_date", "price_paid", "discount_value"
    )
    facts = union_by_name(
        [order_lines, star.conversions.select("fk_customer", "conversion_id")]
    )
    customer_metrics = (
        union_by_name(
            [
                salted_join(facts, accounts, ["fk_customer"]),
                accounts.withColumn("account", F.lit(1)),
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count(account) AS accounts"),
            F.expr("count(conversion_id) AS conversions"),
            F.expr("count(DISTINCT order_number) AS orders"),
            sum_money("price_paid").alias("revenue"),
            sum_money("discount_value").alias("discounts"),
            F.expr("min(order_date) AS first_order_date"),
            F.expr("max(order_date) AS last_order_date"),
        )
    )
    return global_rank(customer_metrics, "revenue", "revenue_rank")


def channel_transitions(conversions: DataFrame) -> DataFrame:
    """Count channel transitions between each customer's consecutive conversions, with share and mean gap in days."""
    valid_conversions = conversions.dropna(subset=["fk_customer", "conversion_date"])
    with_previous = preceding_max(
        valid_conversions.select(
            "fk_customer", "conversion_date", "conversion_id", "conversion_channel"
        ),
        "before",
        "struct(conversion_date, conversion_id, conversion_channel)",
        partition_by=["fk_customer"],
        order_by=["conversion_date", "conversion_id"],
    )
    return (
        with_previous.filter("before IS NOT NULL")
        .groupBy(
            F.expr("before.conversion_channel AS from_channel"),
            F.expr("conversion_channel AS to_channel"),
        )
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr(
                "avg(datediff(conversion_date, before.conversion_date)) AS mean_days"
            ),
        )
        .withColumn(
            "share",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_channel")),
        )
    )


def product_discounts(star: Star) -> DataFrame:
    """Aggregate weekly sales and discounts per product, split into first and repeat orders."""
    first_orders = star.first_orders.withColumn("is_first_order", F.lit(True))
    order_lines = salted_join(
        star.orders.drop("fk_customer", "order_date"),
        first_orders,
        ["order_number"],
        "left",
    )
    return (
        with_week(
            with_product(order_lines, star.products),
            star.dates,
            "fk_order_date",
            "order_week",
        )
        .fillna({"is_first_order": False})
        .groupBy("product_name", "order_week", "is_first_order")
        .agg(
            F.expr("count(*) AS lines"),
            sum_money("unit_price").alias("total_before_discounts"),
            sum_money("discount_value").alias("total_discounts"),
            sum_money("price_paid").alias("total_paid"),
        )
        .withColumn(
            "discount_rate", safe_divide("total_discounts", "total_before_discounts")
        )
    )
