WITH delivered AS (
    SELECT response_id, queried_at, unnest(records) AS record,
           (page ->> '/result/offset')::BIGINT + generate_subscripts(records, 1) - 1 AS register_offset
    FROM ${register_pages} JOIN death_responses USING (response_id)
    WHERE (page ->> '/result/offset')::BIGINT >= 0
),
held AS (
    SELECT register_offset, 'held' AS status, 1::BIGINT AS span, count(*) OVER (PARTITION BY register_offset) AS copies,
           response_id, (record ->> '_id')::BIGINT AS record_id, record ->> '/Year~1Année' AS year_text,
           record ->> '/Month~1Mois' AS month_text, record ->> '/Place~1Lieu' AS place,
           (record ->> '/Totals ~1 Totaux')::BIGINT AS total
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY register_offset ORDER BY queried_at DESC, response_id DESC) = 1
)
FROM held
UNION ALL BY NAME
SELECT expected AS register_offset, 'missing' AS status, found - expected AS span, 0::BIGINT AS copies
FROM (SELECT register_offset AS found, lag(found + 1, 1, 0) OVER (ORDER BY found) AS expected FROM held)
WHERE found > expected
