-- Totals per calendar year and ISO week with change from the previous week present.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
w AS (SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS week,
             sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
p AS (SELECT *, lag(kwh) OVER (PARTITION BY meter_id ORDER BY year, week) AS prev FROM w)
SELECT meter_id, year, week, kwh,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND kwh = 0 THEN 0.0 WHEN prev = 0 THEN NULL
            ELSE (kwh - prev) * 100.0 / prev END AS pct_change
FROM p
