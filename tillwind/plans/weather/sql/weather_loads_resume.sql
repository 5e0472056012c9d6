SELECT feed, queried_at, count(*) AS responses, coalesce(sum(stored), 0)::BIGINT AS stored_rows,
       count(*) FILTER (stored IS NULL) AS empty_responses
FROM ${weather_answers}
LEFT JOIN (SELECT feed, response_id, count(*) AS stored FROM ${loadable_readings} GROUP BY ALL)
    USING (feed, response_id)
GROUP BY ALL
