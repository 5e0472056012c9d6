SELECT fact,
       (SELECT year_week FROM date_dimension WHERE sk_date = key) AS booked_week,
       (SELECT min(year_week) FROM date_dimension WHERE calendar_date = day) AS dated_week,
       count(*) AS misdated_rows
FROM (
    SELECT 'conversions' AS fact, fk_conversion_date AS key, conversion_date AS day FROM conversions
    UNION ALL
    SELECT 'order_facts', fk_order_date, order_date FROM order_facts
)
GROUP BY 1, 2, 3
HAVING booked_week <> dated_week
