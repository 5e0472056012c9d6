"""Demand smoothing and forecasting per article."""

import calendar
import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.operators.models import report_model_metrics
from tillwind.operators.running import running_sum
from tillwind.operators.series import fill_gaps, smooth_exponentially, steps
from tillwind.operators.skew import lookup_join
from tillwind.plans.bakery.reports import daily_quantities
from tillwind.sinks.table import Table
from tillwind.workspace import checkpoint

# Standard deviation, in days, of the Gaussian kernel that weights history around the target's time of year.
SEASON_DAYS = 20


def smoothed_demand(sales: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return each article's exponentially smoothed demand `level` for every trading day since its first sale.

    A day's `expected` quantity is the level of the previous trading day.
    """
    daily = checkpoint(daily_quantities(sales.filter("quantity > 0")))
    day_index = checkpoint(
        running_sum(
            daily.select("sale_date").distinct(), "day", "1", order_by=["sale_date"]
        )
    )
    indexed = lookup_join(daily, day_index, ["sale_date"]).select(
        "article", "day", "quantity"
    )
    gap_filled = fill_gaps(
        indexed, ["article"], "day", last=day_index.count()
    ).selectExpr("article", "day", "IF(gap = 0, quantity, 0) AS quantity")
    smoothed = smooth_exponentially(
        gap_filled, ["article"], "day", "quantity", alpha
    ).withColumn(
        "expected", F.lag("level").over(Window.partitionBy("article").orderBy("day"))
    )
    return lookup_join(smoothed, day_index, ["day"]).select(
        "article", "sale_date", "quantity", "expected", "level"
    )


def forecast_month(
    sales: DataFrame, output_dir: str, year: int = 2023, month: int = 11
) -> DataFrame:
    """Return predicted and actual daily quantities per article for one month, training on earlier sales.

    Writes the `model` and its holdout `quality` metrics under `output_dir`.
    """
    start = date(year, month, 1)
    n_days = calendar.monthrange(year, month)[1]
    sold = sales.filter("quantity > 0")
    model_table = Table(sales.sparkSession, f"{output_dir}/model")
    model_table.replace(
        fit_demand_model(
            sold.filter(f"sale_date < DATE '{start}'"), start.replace(day=15)
        )
    )

    actuals = daily_quantities(
        sold.filter(
            f"sale_date BETWEEN DATE '{start}' AND DATE '{start.replace(day=n_days)}'"
        )
    )
    predictions = checkpoint(
        model_table.read()
        .withColumn("day", steps(0, n_days - 1))
        .withColumn("sale_date", F.expr(f"date_add(DATE '{start}', day)"))
        .join(actuals, ["article", "sale_date"], "left")
        .selectExpr(
            "article",
            "sale_date",
            "coalesce(quantity, 0) AS actual",
            "daily_rate * weekday_factors[weekday(sale_date)] AS predicted",
            f"training_quantity / datediff(DATE '{start}', trained_since) AS flat_mean",
        )
    )
    error_exprs = [
        "sum(abs(predicted - actual)) AS absolute_error",
        "sum(abs(flat_mean - actual)) AS flat_mean_error",
    ]
    report_model_metrics(predictions.selectExpr(*error_exprs), output_dir)
    return predictions.drop("flat_mean")


def fit_demand_model(history: DataFrame, target_date: date) -> DataFrame:
    """Return one row per article with its expected `daily_rate` around `target_date` and the weekday factors.

    The rate is a weighted mean of past daily quantities, each scaled by the bakery's growth since that
    day. Weights decay with distance from the target's time of year and with the cumulative growth or
    decline since. Growth and weekday factors are pooled across all articles, because most have too
    few sales to estimate them individually.
    """
    daily = checkpoint(daily_quantities(history))
    daily_totals = daily.groupBy("sale_date").agg(F.expr("sum(quantity) AS demand"))
    # Shift by 52 weeks so that weekdays align.
    prior_year = daily_totals.selectExpr(
        "date_add(sale_date, 364) AS sale_date", "demand AS earlier"
    )
    factors = [
        f"coalesce(avg(demand) FILTER (WHERE weekday(sale_date) = {d}) / avg(demand), 1D)"
        for d in range(7)
    ]
    pooled_stats = (
        daily_totals.join(prior_year, "sale_date", "left")
        .selectExpr(
            "coalesce(sum(demand) FILTER (WHERE earlier IS NOT NULL) / sum(earlier), 1D) AS growth",
            f"array({', '.join(factors)}) AS weekday_factors",
            "min(sale_date) AS first_day",
        )
        .first()
    )
    age_years = f"(datediff(DATE '{target_date}', sale_date) / 365.25D)"
    growth_rate = math.log(pooled_stats.growth)
    seasonal_penalty = (
        f"pow(({age_years} - rint({age_years})) * 365.25D / {SEASON_DAYS}, 2) / 2"
    )
    log_weight = f"-{seasonal_penalty} - {abs(growth_rate)}D * {age_years}"
    total_weight = daily_totals.selectExpr(f"sum(exp({log_weight}))").first()[0] or 1.0
    return daily.groupBy("article").agg(
        F.expr(
            f"sum(quantity * exp({log_weight} + {growth_rate}D * {age_years})) / {total_weight}D AS daily_rate"
        ),
        F.lit(pooled_stats.weekday_factors).alias("weekday_factors"),
        F.expr("sum(quantity) AS training_quantity"),
        F.lit(pooled_stats.first_day).cast("date").alias("trained_since"),
    )
