SELECT from_channel, to_channel, count(*) AS transitions, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM (
    SELECT conversion_channel AS from_channel, lead(conversion_channel) OVER sequence AS to_channel,
           lead(conversion_date) OVER sequence - conversion_date AS days
    FROM conversions
    WHERE fk_customer IS NOT NULL AND conversion_date IS NOT NULL
    WINDOW sequence AS (PARTITION BY fk_customer ORDER BY conversion_date, conversion_id)
)
WHERE days IS NOT NULL
GROUP BY from_channel, to_channel
