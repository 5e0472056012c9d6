WITH converted AS (
    SELECT customer_id, count(conversion_id) AS conversions
    FROM customer_dimension LEFT JOIN conversions ON fk_customer = sk_customer
    GROUP BY customer_id
)
SELECT customer_id, count(DISTINCT sk_customer) AS accounts, conversions, count(DISTINCT order_number) AS orders,
       coalesce(sum(price_paid), 0) AS revenue, coalesce(sum(discount_value), 0) AS discounts,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM customer_dimension JOIN converted USING (customer_id) LEFT JOIN order_facts ON fk_customer = sk_customer
GROUP BY customer_id, conversions
