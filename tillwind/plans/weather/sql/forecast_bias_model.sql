SELECT postal_code, count(*) AS pairs, any_value(intercept) AS intercept, any_value(slope) AS slope,
       sqrt(avg(pow(temperature - observed, 2))) AS rmse_before,
       sqrt(avg(pow(fitted.intercept + fitted.slope * temperature - observed, 2))) AS rmse_after
FROM (
    SELECT *, regr_intercept(observed, temperature) OVER code AS intercept,
           regr_slope(observed, temperature) OVER code AS slope
    FROM ${verified_forecasts}
    WINDOW code AS (PARTITION BY postal_code)
) AS fitted
GROUP BY postal_code
HAVING count(DISTINCT temperature) >= 2
