SELECT province, ((epoch_us(reading_time) - epoch_us(queried_at)) // 3600000000)::INT AS lead_hours, count(*) AS pairs,
       avg(temperature - observed)::DOUBLE AS bias,
       avg(abs(temperature - observed))::DOUBLE AS mae,
       sqrt(avg(pow(temperature - observed, 2))) AS rmse
FROM ${verified_forecasts}
GROUP BY ALL
