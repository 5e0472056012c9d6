-- The till lines with their year, month, hour and revenue.
SELECT *,
       year(sale_date)::INT AS year,
       month(sale_date)::INT AS month,
       CASE WHEN regexp_full_match(sale_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN sale_time[:2]::INT END AS hour_of_day,
       quantity::DECIMAL(20, 0) * unit_price AS amount
FROM bakery_sales
