WITH texts AS (
    UNPIVOT (SELECT feed, postal_code, city, province, weather, description FROM ${loadable_readings})
    ON COLUMNS(* EXCLUDE (feed)) INTO NAME column_name VALUE text
)
SELECT feed, column_name, max_length,
       count(*) FILTER (length(text) > max_length) AS violations, max(length(text))::INT AS longest
FROM (
    SELECT unnest(['current', 'forecast', 'history']) AS feed, *
    FROM (VALUES ('postal_code', 6), ('city', 30), ('province', 30), ('weather', 50), ('description', 255))
        AS widths (column_name, max_length)
)
LEFT JOIN texts USING (feed, column_name)
GROUP BY ALL
