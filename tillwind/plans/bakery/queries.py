"""Entry points that run the bakery jobs with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwind.operators import quality
from tillwind.plans.bakery import audit, baskets, demand, jobs, reports
from tillwind.sinks.export import read_with_positions
from tillwind.sinks.table import Table
from tillwind.sources.tables import read_table, table_path
from tillwind.workspace import new_scratch_folder


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bakery_sales")


def bakery_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten result tables of the full bakery analysis and return their row counts."""
    return jobs.run_report(
        spark,
        table_path(data_dir, "bakery_sales"),
        new_scratch_folder(spark, "bakery-report"),
    )


def bakery_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates and invalid values in the sales lines, and write out the offending rows."""
    return audit.run_audit(
        _read_sales(spark, data_dir), new_scratch_folder(spark, "bakery-audit")
    )


def bakery_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid, deduplicated sales lines and quarantine the rest with a reason."""
    return audit.publish_clean(
        _read_sales(spark, data_dir), new_scratch_folder(spark, "bakery-clean")
    )


def bakery_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales lines by descending quantity and return them numbered in file order."""
    export_table = Table(spark, new_scratch_folder(spark, "bakery-export"))
    jobs.export_by_quantity(_read_sales(spark, data_dir), export_table)
    return read_with_positions(export_table)


def top_articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling articles per month, including ties, with their revenue."""
    return reports.top_articles(_read_sales(spark, data_dir))


def large_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the December 2021 tickets with five or more distinct articles."""
    return reports.large_baskets(_read_sales(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak sales hour for the traditional baguette in July."""
    return reports.peak_hour(_read_sales(spark, data_dir))


def audit_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with a null in any column."""
    return quality.null_rows(_read_sales(spark, data_dir))


def audit_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated sales lines with their occurrence counts."""
    return quality.duplicate_groups(_read_sales(spark, data_dir))


def audit_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with a non-positive quantity or a zero price, one row per rule violation."""
    return quality.find_rule_violations(_read_sales(spark, data_dir), audit.VALUE_RULES)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund line to the sale it most likely reverses within the preceding seven days."""
    return audit.match_refunds(_read_sales(spark, data_dir))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines whose quantity is a high outlier for their article."""
    return audit.find_quantity_outliers(_read_sales(spark, data_dir))


def audit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines priced a factor of ten above or below their article's typical price that month."""
    return audit.find_price_outliers(_read_sales(spark, data_dir))


def audit_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock drift for each day on which till timestamps disagree with the sale date and time."""
    return audit.compute_clock_drift(_read_sales(spark, data_dir))


def audit_article_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article names that are variants of a more frequent spelling."""
    return audit.find_article_name_variants(_read_sales(spark, data_dir))


def bakery_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bakery's cumulative revenue at each sale timestamp."""
    return reports.running_revenue(_read_sales(spark, data_dir))


def bakery_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, ticket count, quantity and revenue by day, month, year and overall."""
    return reports.calendar_rollup(_read_sales(spark, data_dir))


def article_rolling_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's daily quantity, rolling mean over five selling days and running total."""
    return reports.rolling_quantity(_read_sales(spark, data_dir))


def article_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak sales hours per article and calendar month, for production planning."""
    return reports.article_peak_hours(_read_sales(spark, data_dir))


def article_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's rank month over month and its monthly quantity year over year."""
    return reports.rank_movement(_read_sales(spark, data_dir))


def article_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each article's price history from the sales lines as validity periods."""
    return reports.price_periods(_read_sales(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket count and revenue by month and number of distinct articles."""
    return baskets.size_distribution(_read_sales(spark, data_dir))


def article_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs that co-occur on five or more tickets, with confidence and lift."""
    return baskets.pair_affinity(_read_sales(spark, data_dir))


def frequent_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: itemsets of up to five articles with at least five tickets and 0.2% support."""
    return baskets.frequent_sets(_read_sales(spark, data_dir))


def approx_article_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ticket count per article, by month and overall."""
    return baskets.estimate_article_tickets(_read_sales(spark, data_dir))


def approx_ticket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of ticket value per month."""
    return baskets.estimate_value_quantiles(_read_sales(spark, data_dir))


def article_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's exponentially smoothed demand as the forecast for the next trading day."""
    return demand.smoothed_demand(_read_sales(spark, data_dir))


def article_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily quantities per article for November 2023, training on earlier sales."""
    return demand.forecast_month(
        _read_sales(spark, data_dir), new_scratch_folder(spark, "demand-forecast")
    )
