WITH answers AS (SELECT feed, queried_at, postal_code, count(*) AS responses FROM ${weather_answers} GROUP BY ALL),
due AS (
    SELECT *, unnest((SELECT list(DISTINCT postal_code) FROM postal_locations)) AS postal_code
    FROM (SELECT DISTINCT feed, queried_at FROM answers)
)
SELECT feed, queried_at, postal_code,
       CASE WHEN responses IS NULL THEN 'missing' ELSE 'unusable' END AS status, coalesce(responses, 0) AS responses
FROM (SELECT * FROM due EXCEPT SELECT feed, queried_at, postal_code FROM ${all_readings} WHERE reason IS NULL)
LEFT JOIN answers USING (feed, queried_at, postal_code)
WHERE postal_code IS NOT NULL
