WITH RECURSIVE places AS (
    SELECT DISTINCT postal_code, latitude, longitude
    FROM postal_locations
    WHERE postal_code IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
links AS MATERIALIZED (
    SELECT DISTINCT a.postal_code AS here, b.postal_code AS there
    FROM places AS a JOIN places AS b
        ON 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 2
),
reached (postal_code, other) AS (
    SELECT postal_code, postal_code FROM places
    UNION
    SELECT postal_code, there FROM reached JOIN links ON here = other
)
SELECT postal_code, min(other) AS region, count(*) AS region_size FROM reached GROUP BY postal_code
