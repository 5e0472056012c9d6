SELECT *,
       CASE WHEN row_number() OVER series >= 5 THEN avg(quantity) OVER (series ROWS 4 PRECEDING) END AS rolling_mean,
       (sum(quantity) OVER series)::BIGINT AS running_quantity
FROM (
    SELECT article, sale_date, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM bakery_sales
    WHERE article IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY article ORDER BY sale_date)
