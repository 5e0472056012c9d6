WITH seen AS ${observations}
SELECT now.postal_code, now.reading_time, now.temperature,
       earlier.temperature AS hour_before, later.temperature AS hour_after
FROM seen AS now
JOIN seen AS earlier ON earlier.postal_code = now.postal_code AND earlier.dt = now.dt - 3600
JOIN seen AS later ON later.postal_code = now.postal_code AND later.dt = now.dt + 3600
WHERE (now.temperature - hour_before >= 10 AND now.temperature - hour_after >= 10)
   OR (hour_before - now.temperature >= 10 AND hour_after - now.temperature >= 10)
