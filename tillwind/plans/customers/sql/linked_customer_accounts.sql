WITH RECURSIVE uses AS (
    SELECT *
    FROM (SELECT fk_customer, order_number FROM conversions UNION SELECT fk_customer, order_number FROM order_facts)
    WHERE fk_customer IN (SELECT sk_customer FROM customer_dimension)
),
links (here, there) AS MATERIALIZED (
    SELECT a.fk_customer, b.fk_customer FROM uses AS a JOIN uses AS b USING (order_number)
    UNION
    SELECT a.sk_customer, b.sk_customer FROM customer_dimension AS a JOIN customer_dimension AS b USING (customer_id)
),
reached (sk_customer, other) AS (
    SELECT sk_customer, sk_customer FROM customer_dimension
    UNION
    SELECT sk_customer, there FROM reached JOIN links ON here = other
)
SELECT sk_customer, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY sk_customer
