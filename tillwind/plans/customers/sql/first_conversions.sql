-- The week and the channel of each customer's first conversion.
SELECT fk_customer, year_week AS first_label, week AS first_week, conversion_channel
FROM conversions JOIN date_dimension ON sk_date = fk_conversion_date JOIN ${numbered_weeks} USING (year_week)
WHERE fk_customer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fk_customer ORDER BY week, conversion_id) = 1
