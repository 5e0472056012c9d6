SELECT feed, response_id, position, reason FROM ${all_readings} WHERE reason IS NOT NULL
UNION ALL
SELECT feed, response_id, 0, CASE WHEN document IS NULL THEN 'malformed' ELSE 'no_list' END
FROM ${weather_answers}
WHERE readings IS NULL
