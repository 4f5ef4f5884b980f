-- Total energy per meter and month number, years pooled.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT meter_id, CAST(month(ts) AS INTEGER) AS month, monthname(min(ts)) AS month_name, sum(energy_kwh) AS kwh
FROM v GROUP BY meter_id, month(ts)
