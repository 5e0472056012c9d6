"""Reports over sales lines. Input is used as is; cleaning is a separate job."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import MONEY_TYPE, sum_money, sum_or_zero
from tillwind.functions.clock import hour_of_day
from tillwind.operators.ranking import top_with_ties, deduplicate_by_key
from tillwind.operators.running import full_window_mean, running_sum
from tillwind.operators.series import assign_run_ids

LINE_REVENUE = "quantity * unit_price"


def sale_month() -> list[Column]:
    """Return the `year` and `month` grouping columns derived from `sale_date`."""
    return [F.expr("year(sale_date) AS year"), F.expr("month(sale_date) AS month")]


def aggregate_article_sales(sales: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Aggregate `lines`, `quantity` and `revenue` by period and article; a sum over only nulls is null.

    Quantities are pre-aggregated by unit price, so the pass over the input only sums integers.
    This takes half the time of multiplying decimals on every row.
    """
    by_price = sales.groupBy(*period_cols, "article", "unit_price").agg(
        F.expr("count(*) AS lines"), F.expr("sum(quantity) AS quantity")
    )
    return by_price.groupBy(*by_price.columns[: len(period_cols)], "article").agg(
        F.expr("sum(lines) AS lines"),
        F.expr("sum(quantity) AS quantity"),
        F.expr(f"CAST(sum({LINE_REVENUE}) AS {MONEY_TYPE}) AS revenue"),
    )


def aggregate_valid_article_sales(
    sales: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Apply `aggregate_article_sales` to lines with a non-null date and article, filling null sums with 0."""
    totals = aggregate_article_sales(
        sales.dropna(subset=["sale_date", "article"]), *period_cols
    )
    return totals.fillna(0, ["quantity", "revenue"])


def top_articles(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each month's `top_n` articles by quantity with their revenue, ties included, sorted by month and rank."""
    monthly = aggregate_article_sales(sales, *sale_month()).drop("lines")
    ranked = top_with_ties(
        monthly, ["year", "month"], "quantity", top_n, "highest_quantity"
    )
    return ranked.orderBy("year", "month", "highest_quantity")


def large_baskets(
    sales: DataFrame, year: int = 2021, month: int = 12, min_articles: int = 5
) -> DataFrame:
    """Return the given month's tickets with at least `min_articles` distinct articles."""
    # A date range predicate is pushed down to the Parquet statistics; year() and month() would not be.
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    return (
        sales.filter(f"sale_date >= DATE '{start}' AND sale_date < DATE '{end}'")
        .groupBy("ticket_number")
        .agg(F.expr("count(DISTINCT article) AS number_of_articles"))
        .filter(f"number_of_articles >= {min_articles}")
    )


def peak_hour(
    sales: DataFrame, article: str = "Traditional Baguette", month: int = 7
) -> DataFrame:
    """Return an article's peak sales hour in a calendar month across all years, including ties."""
    hourly = (
        sales.filter(
            (F.col("article") == article) & F.expr(f"month(sale_date) = {month}")
        )
        .groupBy("article", hour_of_day("sale_time").alias("hour_of_day"))
        .agg(F.expr("sum(quantity) AS quantity"))
    )
    return top_with_ties(hourly, ["article"], "quantity", 1, "rank").select(
        "hour_of_day"
    )


def article_peak_hours(sales: DataFrame) -> DataFrame:
    """Return the peak sales hours per article and calendar month, with that month's total quantity."""
    hourly = (
        sales.select(
            "article", F.expr("month(sale_date) AS month"), "quantity", "sale_time"
        )
        .withColumn("hour_of_day", hour_of_day("sale_time"))
        .groupBy("article", "month", "hour_of_day")
        .agg(F.expr("sum(quantity) AS quantity"))
        .dropna()
        .withColumn(
            "month_quantity",
            F.sum("quantity").over(Window.partitionBy("article", "month")),
        )
    )
    return top_with_ties(hourly, ["article", "month"], "quantity", 1, "rank").drop(
        "rank"
    )


def running_revenue(sales: DataFrame) -> DataFrame:
    """Return the revenue at each sale timestamp and the bakery-wide running total."""
    revenue_by_timestamp = (
        sales.filter("sale_datetime IS NOT NULL")
        .groupBy("sale_datetime")
        .agg(sum_money(LINE_REVENUE).alias("revenue"))
    )
    return running_sum(
        revenue_by_timestamp, "running_revenue", "revenue", order_by=["sale_datetime"]
    )


def daily_quantities(sales: DataFrame) -> DataFrame:
    """Sum `quantity` by non-null article and sale date; days without sales lines are omitted."""
    return (
        sales.dropna(subset=["article", "sale_date"])
        .groupBy("article", "sale_date")
        .agg(sum_or_zero("quantity").alias("quantity"))
    )


def rolling_quantity(sales: DataFrame, days: int = 5) -> DataFrame:
    """Return each article's daily quantity, rolling mean over the last `days` selling days and running total."""
    window = Window.partitionBy("article").orderBy("sale_date")
    return daily_quantities(sales).withColumns(
        {
            "rolling_mean": full_window_mean("quantity", window, days),
            "running_quantity": F.sum("quantity").over(window),
        }
    )


def rank_movement(sales: DataFrame) -> DataFrame:
    """Return each article's monthly quantity and rank, with its prior-month rank and year-ago quantity."""
    month_window = Window.partitionBy("article").orderBy(F.expr("year * 12 + month"))
    return (
        sales.dropna(subset=["article", "sale_date"])
        .groupBy(*sale_month(), "article")
        .agg(sum_or_zero("quantity").alias("quantity"))
        .withColumn(
            "quantity_rank",
            F.rank().over(
                Window.partitionBy("year", "month").orderBy(F.desc("quantity"))
            ),
        )
        .withColumns(
            {
                "previous_rank": F.max("quantity_rank").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "year_ago_quantity": F.max("quantity").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Return each article's price history as validity periods.

    A day's price is the mode of its lines (lowest on a tie), so a data entry error doesn't start a new period.
    """
    price_counts = (
        sales.filter("article IS NOT NULL AND sale_date IS NOT NULL AND unit_price > 0")
        .groupBy("article", "sale_date", "unit_price")
        .agg(F.expr("count(*) AS lines"))
    )
    daily_prices = deduplicate_by_key(
        price_counts, ["article", "sale_date"], ["lines", "-unit_price"]
    )
    return (
        assign_run_ids(
            daily_prices,
            ["article"],
            ["sale_date"],
            "unit_price",
            continues="unit_price = previous",
        )
        .groupBy("article", "run", "unit_price")
        .agg(F.expr("min(sale_date) AS valid_from"), F.expr("count(*) AS selling_days"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy("article").orderBy("run")),
        )
        .select("article", "valid_from", "valid_to", "unit_price", "selling_days")
    )


def calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up line count, distinct tickets, quantity and revenue by day, month, year and overall.

    A distinct count under ROLLUP would shuffle every ticket four times. Instead each ticket is
    counted on its first day in a period, which makes the counts additive.
    """
    ticket_days = (
        sales.filter("sale_date IS NOT NULL")
        .groupBy("ticket_number", "sale_date")
        .agg(
            F.expr("count(*) AS lines"),
            sum_or_zero("quantity").alias("quantity"),
            sum_or_zero(LINE_REVENUE).alias("revenue"),
        )
        .withColumn(
            "seen",
            F.lag("sale_date").over(
                Window.partitionBy("ticket_number").orderBy("sale_date")
            ),
        )
    )
    count_sql = "count_if(ticket_number IS NOT NULL AND (seen IS NULL OR seen < trunc(sale_date, '{0}'))) AS new_in_{0}"
    daily_totals = ticket_days.groupBy(
        *sale_month(), F.expr("day(sale_date) AS day")
    ).agg(
        *[
            F.expr(f"sum({measure}) AS {measure}")
            for measure in ("lines", "quantity", "revenue")
        ],
        F.expr("count(ticket_number) AS new_in_day"),
        F.expr(count_sql.format("month")),
        F.expr(count_sql.format("year")),
        F.expr("count_if(ticket_number IS NOT NULL AND seen IS NULL) AS new_in_all"),
    )
    rollup_level = "grouping(year) + grouping(month) + grouping(day)"
    ticket_counts = (
        "array(sum(new_in_day), sum(new_in_month), sum(new_in_year), sum(new_in_all))"
    )
    return (
        daily_totals.rollup("year", "month", "day")
        .agg(
            F.expr(f"array('day', 'month', 'year', 'all')[{rollup_level}] AS level"),
            F.expr("sum(lines) AS lines"),
            F.expr(f"{ticket_counts}[{rollup_level}] AS tickets"),
            F.expr("sum(quantity) AS quantity"),
            sum_money("revenue").alias("revenue"),
        )
        .select(
            "level", "year", "month", "day", "lines", "tickets", "quantity", "revenue"
        )
    )
