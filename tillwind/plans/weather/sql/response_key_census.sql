SELECT source, json_key, count(*) AS responses, min(queried_at) AS first_seen, max(queried_at) AS last_seen
FROM (
    SELECT feed AS source, queried_at, unnest(json_keys(document)) AS json_key FROM ${weather_answers}
    UNION ALL
    SELECT 'deaths', queried_at, unnest(json_keys(page)) FROM ${register_pages} JOIN death_responses USING (response_id)
)
GROUP BY ALL
