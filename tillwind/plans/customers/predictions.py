"""Customer churn and conversion revenue prediction.

Training and scoring use the same code to build features and labels. To avoid data leakage, training
examples only use data from before the cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import MONEY_TYPE
from tillwind.operators.evaluation import area_under_roc, rank_correlation
from tillwind.operators.models import LinearModel, report_model_metrics
from tillwind.operators.skew import salted_join
from tillwind.operators.stack import union_by_name
from tillwind.plans.customers.star import Star
from tillwind.workspace import checkpoint, run_concurrently

CHURN_DAYS = 56

CHURN_MODEL = LinearModel(
    family="binomial",
    label="churned",
    numeric={
        "idle": f"idle_days / {CHURN_DAYS}",
        "log_idle": "ln(idle_days)",
        "missed_orders": "log1p(idle_days * order_days / (tenure_days - idle_days + 14))",
        "order_rate": "ln(order_days / (tenure_days + 14))",
        "recent_orders": "ln(recent_order_days)",
        "tenure": "ln(tenure_days)",
        "conversions": "log1p(conversions)",
        "since_conversion": "ln(coalesce(days_since_conversion, tenure_days))",
    },
)

REVENUE_DAYS = 90

# Log-transform revenue so that outliers such as house accounts don't dominate the fit.
REVENUE_MODEL = LinearModel(
    family="gaussian",
    label="log1p(greatest(actual_revenue, 0))",
    numeric={
        "paid_that_day": "log1p(greatest(paid_that_day, 0))",
        "paid_at_all_that_day": "paid_that_day > 0",
        "paid_lately": "log1p(greatest(paid_lately, 0))",
        "lines_lately": "log1p(lines_lately)",
        "paid_earlier": "log1p(greatest(paid_earlier, 0))",
        "returning": "paid_earlier IS NOT NULL",
    },
    categorical=("conversion_channel", "conversion_type"),
    penalty=1e-2,
)


def daily_customer_activity(star: Star) -> DataFrame:
    """Aggregate order `lines`, amount `paid` and `conversions` per customer and active `day`."""
    lines = star.orders.selectExpr(
        "fk_customer", "order_date AS day", "1 AS line", "price_paid"
    )
    conversions = star.conversions.selectExpr(
        "fk_customer", "conversion_date AS day", "conversion_id"
    )
    return (
        union_by_name([lines, conversions])
        .dropna(subset=["fk_customer", "day"])
        .groupBy("fk_customer", "day")
        .agg(
            F.expr("count(line) AS lines"),
            F.expr("sum(price_paid) AS paid"),
            F.expr("count(conversion_id) AS conversions"),
        )
    )


def predict_churn(
    star: Star, output: str, cutoff: date = date(2023, 10, 1), training_periods: int = 6
) -> DataFrame:
    """Predict the churn probability of each customer who ordered in the eight weeks before `cutoff`.

    Churn means no order in the eight weeks starting at `cutoff`. The model is trained on
    `training_periods` earlier cutoffs, eight weeks apart, which bounds the training set size.
    Writes the `model` and its holdout metrics (`quality`) under `output`.
    """
    activity = checkpoint(daily_customer_activity(star))
    train_cutoffs = [
        cutoff - timedelta(CHURN_DAYS * (period + 1))
        for period in range(training_periods)
    ]
    model, holdout = run_concurrently(
        activity.sparkSession,
        lambda: CHURN_MODEL.train(
            checkpoint(
                _build_churn_examples(
                    activity.filter(f"day < DATE '{cutoff}'"), train_cutoffs
                )
            ),
            output,
        ),
        lambda: checkpoint(_build_churn_examples(activity, [cutoff])),
    )
    scored = CHURN_MODEL.score(holdout, model).selectExpr(
        "fk_customer", "churned", "prediction AS churn_probability"
    )
    report_model_metrics(area_under_roc(scored, "churn_probability", "churned"), output)
    return scored


def predict_conversion_revenue(
    star: Star,
    output: str,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2023, 9, 30),
) -> DataFrame:
    """Return predicted and actual 90-day customer revenue for each conversion from `start_date` to `end_date`.

    The model is trained on conversions whose 90-day window ended before `start_date`. Writes the
    `model` and its holdout metrics (`quality`) under `output`.
    """
    examples = checkpoint(_build_revenue_examples(star))
    model = REVENUE_MODEL.train(
        examples.filter(
            f"conversion_date <= DATE '{start_date - timedelta(REVENUE_DAYS)}'"
        ),
        output,
    )
    holdout = examples.filter(
        f"conversion_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    scored = checkpoint(
        REVENUE_MODEL.score(holdout, model).selectExpr(
            "conversion_id",
            "actual_revenue",
            "expm1(least(prediction, 700)) AS predicted_revenue",
        )
    )
    report_model_metrics(
        rank_correlation(scored, "actual_revenue", "predicted_revenue"), output
    )
    return scored


def _build_churn_examples(activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    prior_orders_filter = "FILTER (WHERE lines > 0 AND age > 0)"
    return (
        activity.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", "day"))
        .filter(f"age > -{CHURN_DAYS}")
        .groupBy("fk_customer", "cutoff")
        .agg(
            F.expr(f"min(age) {prior_orders_filter} AS idle_days"),
            F.expr(f"max(age) {prior_orders_filter} AS tenure_days"),
            F.expr(f"count(*) {prior_orders_filter} AS order_days"),
            F.expr(
                f"count_if(lines > 0 AND age > 0 AND age <= {CHURN_DAYS}) AS recent_order_days"
            ),
            F.expr("sum(conversions) FILTER (WHERE age > 0) AS conversions"),
            F.expr(
                "min(age) FILTER (WHERE conversions > 0 AND age > 0) AS days_since_conversion"
            ),
            F.expr("count_if(lines > 0 AND age <= 0) = 0 AS churned"),
        )
        .filter("recent_order_days > 0")
    )


def _build_revenue_examples(star: Star) -> DataFrame:
    """Build each conversion's features (customer spend through its date) and label (90-day spend from its date)."""
    window = Window.partitionBy("fk_customer").orderBy("day_number")
    lookback = window.rangeBetween(-REVENUE_DAYS, -1)
    lookahead = window.rangeBetween(0, REVENUE_DAYS - 1)
    daily_metrics = (
        daily_customer_activity(star)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "fk_customer",
            "conversions",
            F.expr("day AS conversion_date"),
            F.expr("paid AS paid_that_day"),
            F.sum("paid").over(lookback).alias("paid_lately"),
            F.sum("lines").over(lookback).alias("lines_lately"),
            F.sum("paid")
            .over(window.rangeBetween(Window.unboundedPreceding, -1))
            .alias("paid_earlier"),
            F.coalesce(F.sum("paid").over(lookahead), F.lit(0))
            .cast(MONEY_TYPE)
            .alias("actual_revenue"),
        )
        .filter("conversions > 0")
    )
    conversions = star.conversions.select(
        "conversion_id", "fk_customer", "conversion_date", *REVENUE_MODEL.categorical
    )
    return salted_join(conversions, daily_metrics, ["fk_customer", "conversion_date"])
