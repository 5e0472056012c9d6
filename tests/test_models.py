"""Tests for the models: exact labels, accuracy on held-out data, and no leakage of that data into predictions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, connect, rows
from tests.odd_tables import create_df
from tillwind.plain_sql import load_sql
from tillwind.plans.bakery.demand import forecast_month
from tillwind.plans.customers.predictions import (
    predict_churn,
    predict_conversion_revenue,
)
from tillwind.plans.customers.recommendations import recommend, recommend_and_evaluate
from tillwind.plans.customers.segments import segment_customers
from tillwind.plans.customers.star import Star
from tillwind.plans.weather.forecasts import precipitation_probability
from tillwind.sinks.table import Table
from tillwind.sources.tables import read_table, read_tables


@pytest.fixture
def data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def little_data(data_root):
    return str(data_root / "sf0.001")


def read_quality_metrics(spark, output_dir):
    return Table(spark, f"{output_dir}/quality").read().first()


def test_demand_forecast_beats_mean_baseline(spark, data, tmp_path):
    result_df = forecast_month(read_table(spark, data, "bakery_sales"), str(tmp_path))
    daily_sales_sql = """
        WITH sold AS (SELECT * FROM bakery_sales WHERE quantity > 0 AND article IS NOT NULL),
        trained AS (
            SELECT article, sum(quantity) / (SELECT DATE '2023-11-01' - min(sale_date) FROM sold) AS flat
            FROM sold WHERE sale_date < '2023-11-01' GROUP BY article
        )
        SELECT article, sale_date, coalesce(sum(quantity), 0)::BIGINT AS actual, flat
        FROM (SELECT *, DATE '2023-11-01' + unnest(range(30))::INT AS sale_date FROM trained)
        LEFT JOIN sold USING (article, sale_date) GROUP BY ALL"""
    assert_matches_sql(
        result_df.drop("predicted"),
        f"SELECT * EXCLUDE (flat) FROM ({daily_sales_sql})",
        data,
    )

    scored = result_df.toPandas()
    metrics = read_quality_metrics(spark, tmp_path)
    [(baseline_error,)] = (
        connect(data)
        .sql(f"SELECT sum(abs(flat - actual)) FROM ({daily_sales_sql})")
        .fetchall()
    )
    assert scored.predicted.between(0, np.inf, "left").all()
    assert metrics.flat_mean_error == pytest.approx(baseline_error)
    assert metrics.absolute_error == pytest.approx(
        (scored.predicted - scored.actual).abs().sum()
    )
    assert metrics.absolute_error <= 0.95 * baseline_error


def test_demand_forecast_is_robust_to_scaling_and_outlier_date(spark, data, tmp_path):
    sales_df = read_table(spark, data, "bakery_sales").selectExpr(
        "article", "sale_date", "24 * quantity AS quantity"
    )
    outlier_df = spark.sql("SELECT 'Traditional Baguette', DATE '1023-11-15', 24")
    scored = forecast_month(sales_df.union(outlier_df), str(tmp_path)).toPandas()
    forecast_month(sales_df, str(tmp_path))
    metrics = read_quality_metrics(spark, tmp_path)
    assert (
        max(metrics.absolute_error, (scored.predicted - scored.actual).abs().sum())
        <= 0.95 * metrics.flat_mean_error
    )
    assert scored.predicted.sum() == pytest.approx(scored.actual.sum(), rel=0.1)


def test_churn_model_meets_auc_threshold(spark, data, tmp_path):
    result_df = predict_churn(Star.read(spark, data), str(tmp_path))
    labels_sql = """
        SELECT fk_customer, NOT bool_or(day BETWEEN 0 AND 55) AS churned
        FROM (SELECT fk_customer, order_date - DATE '2023-10-01' AS day FROM order_facts WHERE fk_customer NOT NULL)
        GROUP BY ALL HAVING bool_or(day BETWEEN -56 AND -1)"""
    assert_matches_sql(result_df.drop("churn_probability"), labels_sql, data)

    scored = result_df.toPandas()
    churned, retained = (
        scored.churn_probability[scored.churned == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(churned, retained)).mean() + 1) / 2
    assert scored.churn_probability.between(0, 1).all()
    assert read_quality_metrics(spark, tmp_path).auc == pytest.approx(auc)
    assert auc >= 0.72


def test_conversion_revenue_model_meets_spearman_threshold(spark, data, tmp_path):
    result_df = predict_conversion_revenue(Star.read(spark, data), str(tmp_path))
    labels_sql = """
        SELECT conversion_id, coalesce(sum(price_paid), 0) AS actual_revenue
        FROM conversions LEFT JOIN order_facts AS line
            ON line.fk_customer = conversions.fk_customer AND order_date - conversion_date BETWEEN 0 AND 89
        WHERE conversions.fk_customer NOT NULL AND conversion_date BETWEEN '2023-01-01' AND '2023-09-30'
        GROUP BY ALL"""
    assert_matches_sql(result_df.drop("predicted_revenue"), labels_sql, data)

    scored = result_df.toPandas()
    spearman = (
        scored.actual_revenue.astype(float).rank().corr(scored.predicted_revenue.rank())
    )
    assert np.isfinite(scored.predicted_revenue).all()
    assert read_quality_metrics(spark, tmp_path).spearman == pytest.approx(spearman)
    assert spearman >= 0.3


def test_precipitation_model_beats_base_rate(spark, data, tmp_path):
    feeds = read_tables(spark, data, "forecast_responses", "history_responses")
    result_df = precipitation_probability(*feeds, str(tmp_path))
    labels_sql = f"""
        SELECT response_id, position, observed_weather IN ('Rain', 'Snow') AS wet
        FROM ({load_sql("verified_forecasts")}) WHERE queried_at >= '2023-12-01'"""
    assert_matches_sql(result_df.drop("probability"), labels_sql, data)

    scored = result_df.toPandas()
    brier_score = ((scored.probability - scored.wet) ** 2).mean()
    assert scored.probability.between(0, 1).all()
    assert read_quality_metrics(spark, tmp_path).squared_error == pytest.approx(
        brier_score
    )
    assert brier_score <= 0.6 * scored.wet.var(ddof=0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_centroids_are_stored(
    spark, data_root, scale, tmp_path
):
    data = str(data_root / scale)
    result_df = segment_customers(read_table(spark, data, "order_facts"), str(tmp_path))
    rfm_sql = """
        SELECT fk_customer, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
               count(DISTINCT order_date) AS order_days, coalesce(sum(price_paid), 0) AS revenue
        FROM order_facts WHERE fk_customer NOT NULL AND order_date NOT NULL GROUP BY fk_customer"""
    assert_matches_sql(result_df.drop("segment"), rfm_sql, data)

    rfm = result_df.toPandas()
    features = np.column_stack(
        [
            rfm.recency_days,
            np.log(rfm.order_days),
            np.log1p(rfm.revenue.astype(float).clip(0)),
        ]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(rfm.segment) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [scaled[rfm.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == rfm.segment
    ).mean() >= 0.97
    assert ((scaled - centroids[rfm.segment]) ** 2).sum() <= 0.3 * (scaled**2).sum()

    stored = (
        Table(spark, f"{tmp_path}/centres")
        .read()
        .where("coordinate = 'recency_days'")
        .sort("segment")
        .toPandas()
    )
    assert stored.centre.to_numpy() == pytest.approx(centroids[:, 0], abs=0.05)
    assert (stored["mean"][0], stored.deviation[0]) == pytest.approx(
        (features[:, 0].mean(), features[:, 0].std())
    )


def test_recommendations_beat_popularity_baseline(spark, data, tmp_path):
    result_df = recommend_and_evaluate(
        *read_tables(spark, data, "order_facts", "product_dimension"), str(tmp_path)
    )
    purchases = (
        connect(data)
        .sql("""SELECT fk_customer, fk_product, min(order_date) < '2023-07-01' AS known
           FROM order_facts JOIN product_dimension ON sk_product = fk_product
           WHERE fk_customer NOT NULL AND order_date NOT NULL GROUP BY ALL""")
        .df()
    )
    train, holdout = (
        purchases[purchases.known == is_train]
        .groupby("fk_customer")
        .fk_product.agg(set)
        for is_train in (True, False)
    )
    buyer_counts = purchases[purchases.known].fk_product.value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = result_df.toPandas().groupby("fk_customer").sk_product.agg(set)
    product_count = read_table(spark, data, "product_dimension").count()
    for customer, purchased in train.items():
        assert len(recommended.get(customer, set()) - purchased) == min(
            5, product_count - len(purchased)
        )

    eval_customers = train.index.intersection(holdout.index)
    hits = sum(
        bool(recommended[customer] & holdout[customer]) for customer in eval_customers
    )
    baseline_hits = sum(
        bool(holdout[c] & set([p for p in popular if p not in train[c]][:5]))
        for c in eval_customers
    )
    assert read_quality_metrics(spark, tmp_path)[:2] == (len(eval_customers), hits)
    assert hits >= 1.5 * baseline_hits


def test_recommendations_fall_back_to_popularity_until_products_are_exhausted(spark):
    purchases = [
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 20),
        (3, 10),
        (4, 30),
        (5, 30),
        (6, 30),
        (7, 10),
        (7, 20),
        (7, 30),
    ]
    result_df = recommend(
        create_df(spark, purchases, "fk_customer bigint, sk_product bigint"),
        create_df(spark, [(10,), (20,), (30,), (40,)], "sk_product bigint"),
        min_lift=1.5,
    )
    assert rows(result_df.where("fk_customer IN (3, 7)")) == [
        (3, 1, 20),
        (3, 2, 30),
        (3, 3, 40),
        (7, 1, 40),
    ]


def test_future_sales_do_not_leak_into_demand_forecast(spark, little_data, tmp_path):
    sales_df = read_table(spark, little_data, "bakery_sales")
    forecasts = [
        forecast_month(df, str(tmp_path))
        for df in (sales_df, sales_df.where("sale_date < '2023-11-01'"))
    ]
    assert_same_rows(*[rows(forecast_df.drop("actual")) for forecast_df in forecasts])


def test_future_facts_do_not_leak_into_churn_predictions(spark, little_data, tmp_path):
    star = Star.read(spark, little_data)
    truncated_star = replace(
        star,
        orders=star.orders.where("order_date < '2023-10-01'"),
        conversions=star.conversions.where("conversion_date < '2023-10-01'"),
    )
    assert_same_rows(
        *[
            rows(predict_churn(facts, str(tmp_path)).drop("churned"))
            for facts in (star, truncated_star)
        ]
    )


def test_future_orders_do_not_leak_into_conversion_revenue_predictions(
    spark, little_data, tmp_path
):
    star = Star.read(spark, little_data)
    truncated_star = replace(
        star, orders=star.orders.where("order_date <= '2023-03-15'")
    )
    early_conversions_df = star.conversions.where("conversion_date <= '2023-03-15'")
    full_rows, truncated_rows = (
        rows(
            predict_conversion_revenue(facts, str(tmp_path)).join(
                early_conversions_df, "conversion_id", "semi"
            )
        )
        for facts in (star, truncated_star)
    )
    assert full_rows and full_rows != truncated_rows
    assert_same_rows(
        [(row[0], row[2]) for row in full_rows],
        [(row[0], row[2]) for row in truncated_rows],
    )


def test_future_observations_do_not_leak_into_precipitation_predictions(
    spark, little_data, tmp_path
):
    forecasts_df, history_df = read_tables(
        spark, little_data, "forecast_responses", "history_responses"
    )
    rain_in_december = (
        "IF(date(queried_at) < '2023-12-01', body, replace(body, 'Clouds', 'Rain'))"
    )
    modified_df = history_df.withColumn("body", F.expr(rain_in_december))
    predictions = [
        precipitation_probability(forecasts_df, df, str(tmp_path)).drop("wet")
        for df in (history_df, modified_df)
    ]
    assert_same_rows(*map(rows, predictions))
