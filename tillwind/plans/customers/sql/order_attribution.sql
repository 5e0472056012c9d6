WITH credited AS (
    SELECT order_date, price_paid, true AS is_line, (
        SELECT conversion_id
        FROM conversions
        WHERE fk_customer = line.fk_customer AND conversion_date <= line.order_date
        ORDER BY conversion_date DESC, conversion_id DESC
        LIMIT 1
    ) AS credited_to
    FROM order_facts AS line
)
SELECT conversion_id, conversion_channel, count(is_line) AS lines, coalesce(sum(price_paid), 0) AS revenue,
       max(order_date) AS last_order_date
FROM (SELECT conversion_id, conversion_channel FROM conversions UNION ALL SELECT NULL, NULL)
LEFT JOIN credited ON credited_to IS NOT DISTINCT FROM conversion_id
GROUP BY ALL
