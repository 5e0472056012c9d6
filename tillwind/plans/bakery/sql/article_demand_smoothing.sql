WITH RECURSIVE daily AS MATERIALIZED (
    SELECT article, sale_date, sum(quantity)::BIGINT AS quantity, dense_rank() OVER (ORDER BY sale_date) AS day
    FROM bakery_sales
    WHERE article IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0
    GROUP BY article, sale_date
),
trading_days AS MATERIALIZED (SELECT DISTINCT day, sale_date FROM daily),
smoothed AS (
    SELECT article, day, sale_date, quantity, NULL::DOUBLE AS expected, quantity::DOUBLE AS level
    FROM daily
    QUALIFY day = min(day) OVER (PARTITION BY article)
    UNION ALL
    SELECT smoothed.article, next.day, next.sale_date, coalesce(daily.quantity, 0), level,
           0.2::DOUBLE * coalesce(daily.quantity, 0) + 0.8 * level
    FROM smoothed
    JOIN trading_days AS next ON next.day = smoothed.day + 1
    LEFT JOIN daily ON daily.article = smoothed.article AND daily.day = next.day
)
SELECT * EXCLUDE (day) FROM smoothed
