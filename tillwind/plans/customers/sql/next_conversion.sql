SELECT conversion_id, fk_next_conversion_date, year_week AS next_conversion_week
FROM (
    SELECT conversion_id, (
        SELECT min(fk_conversion_date)
        FROM conversions
        WHERE fk_customer = this.fk_customer AND conversion_date > this.conversion_date
    ) AS fk_next_conversion_date
    FROM conversions AS this
)
LEFT JOIN date_dimension ON sk_date = fk_next_conversion_date
