WITH daily AS (
    SELECT article, sale_date, unit_price
    FROM bakery_sales
    WHERE article IS NOT NULL AND sale_date IS NOT NULL AND unit_price > 0
    GROUP BY article, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY article, sale_date ORDER BY count(*) DESC, unit_price) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY article ORDER BY sale_date)
            - row_number() OVER (PARTITION BY article, unit_price ORDER BY sale_date) AS island
    FROM daily
)
SELECT article, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY article ORDER BY min(sale_date)) AS valid_to,
       unit_price, count(*) AS selling_days
FROM islands
GROUP BY article, unit_price, island
