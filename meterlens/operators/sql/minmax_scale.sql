-- Daily totals scaled to 0..1 by the meter's least and greatest total.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS total_kwh FROM v GROUP BY ALL),
b AS (SELECT *, min(total_kwh) OVER (PARTITION BY meter_id) AS lo, max(total_kwh) OVER (PARTITION BY meter_id) AS hi FROM d)
SELECT meter_id, date, total_kwh, CASE WHEN hi = lo THEN 0.0 ELSE (total_kwh - lo) / (hi - lo) END AS scaled FROM b
