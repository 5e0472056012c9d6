WITH starts AS (
    SELECT fk_customer, order_date AS first_order_date
    FROM (SELECT DISTINCT fk_customer, order_date FROM order_facts WHERE order_date IS NOT NULL)
    QUALIFY coalesce(order_date - lag(order_date) OVER (PARTITION BY fk_customer ORDER BY order_date) > 14, true)
)
SELECT line.fk_customer, first_order_date, max(order_date) AS last_order_date, count(*) AS lines,
       coalesce(sum(price_paid), 0) AS revenue
FROM order_facts AS line ASOF JOIN starts ON line.fk_customer = starts.fk_customer AND order_date >= first_order_date
GROUP BY ALL
