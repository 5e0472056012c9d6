SELECT sale_date, date_sub('second', sale_date + try_cast(sale_time AS TIME), sale_datetime) AS drift_seconds,
       count(*) AS lines
FROM ${till_lines}
WHERE hour_of_day IS NOT NULL AND drift_seconds <> 0
GROUP BY ALL
