WITH answers AS (
    SELECT * EXCLUDE (body)
    FROM current_responses
    LEFT JOIN (SELECT response_id, temperature FROM ${loadable_readings} WHERE feed = 'current') USING (response_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
nearest AS (
    SELECT a.response_id, b.response_id AS donor_response_id, b.temperature AS donated,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
    FROM answers AS a JOIN answers AS b USING (queried_at)
    WHERE a.temperature IS NULL AND b.temperature IS NOT NULL AND distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY a.response_id ORDER BY distance_km::DECIMAL(18, 10), b.response_id) = 1
)
SELECT response_id, postal_code, donor_response_id, distance_km, donated AS temperature
FROM answers LEFT JOIN nearest USING (response_id)
WHERE answers.temperature IS NULL
