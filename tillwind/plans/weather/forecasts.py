"""Forecast revisions, error metrics and correction models."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwind.functions.amounts import safe_divide
from tillwind.functions.clock import SECONDS_PER_HOUR
from tillwind.operators.models import LinearModel, report_model_metrics
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.skew import find_hot_keys, salted_join
from tillwind.plans.weather.observed import PRECIPITATION
from tillwind.plans.weather.readings import (
    FORECAST,
    RECENCY_COLUMNS,
    readings_with_postal_code,
    latest_observations,
)
from tillwind.workspace import checkpoint, run_concurrently

PRECIPITATION_TYPES = ("Rain", "Snow")

PRECIPITATION_MODEL = LinearModel(
    family="binomial",
    label="wet",
    numeric={
        "wet_forecast": f"weather IN {PRECIPITATION_TYPES}",
        "clear_forecast": "weather = 'Clear'",
        "amount": f"log1p({PRECIPITATION})",
        "humidity": "humidity / 100",
        "clouds": "clouds / 100",
        "lead_days": f"lead_seconds / {24 * SECONDS_PER_HOUR}",
        "wet_lead_days": f"IF(weather IN {PRECIPITATION_TYPES}, lead_seconds / {24 * SECONDS_PER_HOUR}, 0)",
    },
)


def revisions(forecasts: DataFrame) -> DataFrame:
    """Compare the forecast for each postal code and hour with the previous poll's forecast."""
    forecast_keys = ["postal_code", "reading_time"]
    candidates = readings_with_postal_code(forecasts, FORECAST).select(
        *forecast_keys, *RECENCY_COLUMNS, "temperature", "weather"
    )
    poll_window = Window.partitionBy(*forecast_keys).orderBy("queried_at")
    return (
        deduplicate_by_key(
            candidates, [*forecast_keys, "queried_at"], ["response_id", "position"]
        )
        .withColumn(
            "before",
            F.lag(F.struct("queried_at", "temperature", "weather")).over(poll_window),
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            *forecast_keys,
            "queried_at",
            "before.queried_at AS previous_queried_at",
            "temperature",
            "CAST(temperature - before.temperature AS DECIMAL(10, 2)) AS temperature_change",
            "weather != before.weather AS weather_changed",
        )
    )


def join_observations(
    forecasts: DataFrame, history: DataFrame, value_column: str
) -> DataFrame:
    """Inner join forecasts with a non-negative lead time to observations, adding their `value_column` as `observed`."""
    forecast_readings = readings_with_postal_code(forecasts, FORECAST).filter(
        "lead_seconds >= 0"
    )
    observations = latest_observations(history, value_column).withColumnRenamed(
        value_column, "observed"
    )
    return salted_join(
        forecast_readings,
        observations,
        ["postal_code", "dt"],
        hot=find_hot_keys(forecasts, ["postal_code"]),
    )


def error_by_lead(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of temperature forecasts by province and lead time in hours."""
    return (
        join_observations(forecasts, history, "temperature")
        .withColumn("error", F.expr("temperature - observed"))
        .groupBy(
            "province",
            F.expr(f"CAST(lead_seconds DIV {SECONDS_PER_HOUR} AS INT) AS lead_hours"),
        )
        .agg(
            F.expr("count(*) AS pairs"),
            safe_divide("sum(error)", "count(*)").alias("bias"),
            safe_divide("sum(abs(error))", "count(*)").alias("mae"),
            F.sqrt(safe_divide("sum(error * error)", "count(*)")).alias("rmse"),
        )
    )


def fit_bias_corrections(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Regress observed on forecast temperature per postal code, and report RMSE before and after correction.

    All least-squares fits come from a single aggregation. The sums are exact integers in hundredths
    of a degree, which avoids catastrophic cancellation when forecast variance is low.
    """
    sum_terms = {"sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y", "syy": "y * y"}
    return (
        join_observations(forecasts, history, "temperature")
        .selectExpr(
            "postal_code",
            "CAST(temperature * 100 AS DECIMAL(10, 0)) AS x",
            "CAST(observed * 100 AS DECIMAL(10, 0)) AS y",
        )
        .groupBy("postal_code")
        .agg(
            F.expr("count(*) AS pairs"),
            *[F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()],
        )
        .selectExpr(
            "*",
            "double(pairs * sxx - sx * sx) AS spread_x",
            "double(pairs * syy - sy * sy) AS spread_y",
            "double(pairs * sxy - sx * sy) AS spread_xy",
        )
        .filter("spread_x > 0")
        .selectExpr(
            "postal_code",
            "pairs",
            "(sy - spread_xy / spread_x * sx) / pairs / 100 AS intercept",
            "spread_xy / spread_x AS slope",
            "sqrt(double(sxx - 2 * sxy + syy) / pairs) / 100 AS rmse_before",
            "sqrt(greatest(spread_x * spread_y - spread_xy * spread_xy, 0) / spread_x) / pairs / 100 AS rmse_after",
        )
    )


def precipitation_probability(
    forecasts: DataFrame,
    history: DataFrame,
    output_dir: str,
    cutoff: date = date(2023, 12, 1),
) -> DataFrame:
    """Predict the hourly probability of rain or snow for polls on or after `cutoff`, training on earlier polls.

    Writes the `model` and its holdout `quality` metrics under `output_dir`.
    """
    is_before_cutoff = F.expr(f"queried_at < TIMESTAMP_NTZ '{cutoff}'")
    feature_columns = [
        "weather",
        "rain_1h",
        "snow_1h",
        "humidity",
        "clouds",
        "lead_seconds",
    ]

    def build_labeled_data(
        forecast_polls: DataFrame, history_polls: DataFrame
    ) -> DataFrame:
        joined = join_observations(forecast_polls, history_polls, "weather")
        return checkpoint(
            joined.selectExpr(
                "response_id",
                "position",
                *feature_columns,
                f"observed IN {PRECIPITATION_TYPES} AS wet",
            )
        )

    model, holdout = run_concurrently(
        forecasts.sparkSession,
        lambda: PRECIPITATION_MODEL.train(
            build_labeled_data(
                forecasts.filter(is_before_cutoff), history.filter(is_before_cutoff)
            ),
            output_dir,
        ),
        lambda: build_labeled_data(forecasts.filter(~is_before_cutoff), history),
    )
    scored = PRECIPITATION_MODEL.score(holdout, model).selectExpr(
        "response_id", "position", "wet", "prediction AS probability"
    )
    metric_exprs = [
        "avg(pow(probability - double(wet), 2)) AS squared_error",
        "var_pop(double(wet)) AS constant_error",
    ]
    report_model_metrics(scored.selectExpr(*metric_exprs), output_dir)
    return scored
