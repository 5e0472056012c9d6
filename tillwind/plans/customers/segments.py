"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.functions.amounts import sum_money
from tillwind.operators.stack import literal_rows
from tillwind.sinks.table import Table
from tillwind.workspace import checkpoint

FEATURE_EXPRESSIONS = {
    "recency_days": "recency_days",
    "log_order_days": "ln(order_days)",
    "log_revenue": "log1p(greatest(revenue, 0))",
}


def segment_customers(
    orders: DataFrame, output: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's recency, order days, revenue and k-means `segment`, fitted on standardised features.

    Writes the `centres` table under `output`, with each segment's `centre` for each feature and the
    `mean` and `deviation` used to standardise that feature.
    """
    spark = orders.sparkSession
    totals = checkpoint(
        orders.dropna(subset=["fk_customer", "order_date"])
        .groupBy("fk_customer")
        .agg(
            F.expr("unix_date(max(order_date)) AS last_day"),
            F.expr("count(DISTINCT order_date) AS order_days"),
            sum_money("price_paid").alias("revenue"),
        )
    )
    latest_day = totals.agg(F.max("last_day")).first()[0]
    customers = totals.selectExpr(
        "fk_customer",
        f"{latest_day or 0} - last_day AS recency_days",
        "order_days",
        "revenue",
    )
    if latest_day is None:
        return customers.withColumn("segment", F.lit(0))

    stats_template = "struct(avg({1}) AS mean, stddev_pop({1}) AS deviation) AS {0}"
    stats = customers.selectExpr(
        *[stats_template.format(*feature) for feature in FEATURE_EXPRESSIONS.items()]
    ).first()
    scaled_exprs = [
        f"coalesce(try_divide({expr} - {stats[name].mean}D, {stats[name].deviation}D), 0D)"
        for name, expr in FEATURE_EXPRESSIONS.items()
    ]
    features = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=1e-2, predictionCol="segment"
    ).fit(features)

    centroids = [
        {
            "segment": segment,
            "coordinate": name,
            "centre": float(value),
            **stats[name].asDict(),
        }
        for segment, centroid in enumerate(model.clusterCenters())
        for name, value in zip(FEATURE_EXPRESSIONS, centroid, strict=True)
    ]
    schema = (
        "segment int, coordinate string, centre double, mean double, deviation double"
    )
    Table(spark, f"{output}/centres").replace(literal_rows(spark, centroids, schema))
    return model.transform(features).drop("features")
