SELECT *, sum(revenue) OVER (PARTITION BY conversion_channel ORDER BY week_counter) AS cumulative_revenue,
       revenue::DOUBLE / customers AS revenue_per_customer
FROM (
    SELECT conversion_channel, calendar.week - first_week + 1 AS week_counter, count(*) AS customers,
           coalesce(sum(total_paid_in_week), 0) AS revenue
    FROM ${first_conversions} AS member
    JOIN ${numbered_weeks} AS calendar ON calendar.week >= first_week
    LEFT JOIN ${weekly_spend} AS spend ON spend.fk_customer = member.fk_customer AND spend.week = calendar.week
    GROUP BY ALL
)
