"""Entry points that run the customer jobs with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.customers import (
    attribution,
    cohorts,
    integrity,
    predictions,
    recommendations,
    segments,
    view,
)
from tillwind.plans.customers.refresh import ConversionWeeksTable
from tillwind.plans.customers.star import Star
from tillwind.plans.customers.stretches import CLOSING_WEEK
from tillwind.sources.batches import split_batches
from tillwind.sources.tables import read_table, read_tables
from tillwind.workspace import new_persistent_folder, new_scratch_folder


def customer_360(
    spark: SparkSession,
    data_dir: str,
    closing_week: str | None = CLOSING_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Publish `customer360.customer360`: weekly rows per conversion with first order, spend and cumulative revenue.

    The data is written to `output`, by default in the session's warehouse.
    """
    output = output or new_persistent_folder(spark, "customer-360")
    return view.publish_customer_360(Star.read(spark, data_dir), output, closing_week)


def customer_360_whole_orders(
    spark: SparkSession,
    data_dir: str,
    closing_week: str | None = CLOSING_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Publish `customer360.customer360_whole_orders`: the customer-360 view with first-order lines summed per order."""
    star = Star.read(spark, data_dir)
    output = output or new_persistent_folder(spark, "customer-360-whole-orders")
    return view.publish_customer_360(
        star, output, closing_week, whole_orders=True, view="customer360_whole_orders"
    )


def next_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key and week of the same customer's next conversion for each conversion."""
    conversions = view.with_next_conversion(
        *read_tables(spark, data_dir, "conversions", "date_dimension")
    )
    return conversions.select(
        "conversion_id", "fk_next_conversion_date", "next_conversion_week"
    )


def conversion_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion with its customer, per-customer sequence number, weeks and first order."""
    return view.first_order_profile(Star.read(spark, data_dir))


def customer_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled weekly order history of each account."""
    return view.week_history(Star.read(spark, data_dir))


def conversion_week_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the table of revenue by conversion and week from out-of-order batches of facts."""
    star = Star.read(spark, data_dir)
    table = ConversionWeeksTable(star, new_scratch_folder(spark, "conversion-weeks"))
    order_batches = split_batches(star.orders, "*")
    for batch_id, conversions in split_batches(
        star.conversions, "conversion_id"
    ).items():
        table.refresh(conversions, order_batches[batch_id], batch_id)
    return table.read()


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphan foreign keys that exclude rows from the customer-360 view."""
    return integrity.count_orphan_keys(Star.read(spark, data_dir))


def misdated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversions and order lines whose reporting week doesn't match their date."""
    return integrity.misdated_facts(Star.read(spark, data_dir))


def first_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversions whose first order is missing, multi-line, or inconsistent internally or with the conversion."""
    return integrity.reconcile_first_orders(Star.read(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by a shared person or order."""
    return integrity.linked_accounts(Star.read(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a disproportionate share of order lines, which skew customer metrics."""
    return integrity.find_hot_accounts(read_table(spark, data_dir, "order_facts"))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per conversion, attributing each payment to the latest preceding conversion (last touch)."""
    return attribution.attribute_orders(Star.read(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's totals across all their accounts, ranked by lifetime revenue."""
    return attribution.lifetime_value(Star.read(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel transitions and elapsed time between customers' consecutive conversions."""
    return attribution.channel_transitions(read_table(spark, data_dir, "conversions"))


def product_weekly_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales and discounts per product, for first and repeat orders."""
    return attribution.product_discounts(Star.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly acquisition cohort that orders in each later week."""
    return cohorts.retention(Star.read(spark, data_dir))


def channel_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer revenue by acquisition channel."""
    return cohorts.channel_revenue_curve(Star.read(spark, data_dir))


def weekly_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers per week."""
    return cohorts.weekly_growth(Star.read(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling 13-week and cumulative distinct counts of customers who ordered."""
    return cohorts.estimate_active_customers(Star.read(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active customer's probability of not ordering in the eight weeks from October 2023."""
    return predictions.predict_churn(
        Star.read(spark, data_dir), new_scratch_folder(spark, "churn-model")
    )


def conversion_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual 90-day revenue for conversions from January to September 2023."""
    return predictions.predict_conversion_revenue(
        Star.read(spark, data_dir), new_scratch_folder(spark, "revenue-model")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        read_table(spark, data_dir, "order_facts"),
        new_scratch_folder(spark, "segments"),
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, based on orders before July 2023."""
    orders, products = read_tables(spark, data_dir, "order_facts", "product_dimension")
    return recommendations.recommend_and_evaluate(
        orders, products, new_scratch_folder(spark, "recommendations")
    )
