-- Mean reading per meter and weekday, Monday 0.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT meter_id, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, dayname(min(ts)) AS day_name,
       avg(energy_kwh) AS avg_kwh
FROM v GROUP BY meter_id, isodow(ts) - 1
