WITH repeats AS (
    SELECT response_id
    FROM ${death_records_clean}
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY response_id, position) > 1
)
SELECT response_id,
       CASE WHEN page IS NULL THEN 'malformed' WHEN pages.records IS NULL THEN 'no_records' ELSE 'ok' END AS status,
       len(pages.records) AS records,
       CASE WHEN status = 'ok' THEN (page ->> '/result/limit')::BIGINT END AS record_cap,
       len(pages.records) >= record_cap AS at_cap,
       CASE WHEN status = 'ok' THEN (SELECT count(*) FROM repeats WHERE response_id = pages.response_id) END
           AS repeated_records
FROM ${register_pages} AS pages
