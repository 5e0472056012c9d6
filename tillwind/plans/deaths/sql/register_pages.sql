-- Each landed page with its body as JSON, null unless that is one valid object.
SELECT response_id, page, (page -> '/result/records')::JSON[] AS records
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS page
    FROM death_responses
)
