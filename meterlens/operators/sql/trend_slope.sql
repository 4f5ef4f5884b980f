-- Least-squares slope of daily totals on day position.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
x AS (SELECT *, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY date) - 1 AS DOUBLE) AS x FROM d),
s AS (SELECT meter_id, regr_slope(kwh, x) AS slope_per_day, avg(kwh) AS avg_daily_kwh FROM x GROUP BY ALL)
SELECT meter_id, slope_per_day,
       CASE WHEN slope_per_day IS NULL THEN NULL WHEN slope_per_day > 0.01 THEN 'increasing'
            WHEN slope_per_day < -0.01 THEN 'decreasing' ELSE 'stable' END AS direction, avg_daily_kwh
FROM s
