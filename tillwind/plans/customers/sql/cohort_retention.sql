SELECT first_label AS cohort_week, calendar.week - first_week AS weeks_since, count(*) AS cohort_size,
       count(lines) AS active_customers, count(lines) / count(*) AS retention
FROM ${first_conversions} AS member
JOIN ${numbered_weeks} AS calendar ON calendar.week >= first_week
LEFT JOIN ${weekly_spend} AS spend ON spend.fk_customer = member.fk_customer AND spend.week = calendar.week
GROUP BY ALL
