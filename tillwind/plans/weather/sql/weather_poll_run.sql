SELECT postal_code, longitude, latitude, city, province,
       'lat=' || latitude || '&lon=' || longitude AS request,
       CASE WHEN request IS NULL THEN 'no_position' WHEN body IS NULL THEN 'no_answer' ELSE 'answered' END AS status,
       body
FROM postal_locations
LEFT JOIN (
    SELECT latitude, longitude, body
    FROM current_responses
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY queried_at DESC, response_id DESC) = 1
) USING (latitude, longitude)
