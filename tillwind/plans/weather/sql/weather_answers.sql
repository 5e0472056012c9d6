-- The answers of all feeds with their body as JSON, null unless that is one valid object.
SELECT *, CASE WHEN feed = 'current' THEN CASE WHEN document IS NOT NULL THEN [document] END
               ELSE (document -> 'list')::JSON[] END AS readings
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
    FROM (
        SELECT 'current' AS feed, * FROM current_responses
        UNION ALL SELECT 'forecast', * FROM forecast_responses
        UNION ALL SELECT 'history', * FROM history_responses
    )
)
