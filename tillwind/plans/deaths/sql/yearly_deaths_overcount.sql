SELECT year, coalesce(sum(total), 0)::BIGINT AS landed_total,
       coalesce(sum(total) FILTER (record_id IS NULL OR age = 1), 0)::BIGINT AS distinct_total,
       landed_total - distinct_total AS overcount
FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY response_id DESC, position DESC) AS age
    FROM ${death_records_clean}
    WHERE NOT rejected
)
GROUP BY year
