-- Totals per month number with change from the previous month present.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
m AS (SELECT meter_id, CAST(month(ts) AS INTEGER) AS month, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
p AS (SELECT *, lag(kwh) OVER (PARTITION BY meter_id ORDER BY month) AS prev FROM m)
SELECT meter_id, month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name, kwh,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND kwh = 0 THEN 0.0 WHEN prev = 0 THEN NULL
            ELSE (kwh - prev) * 100.0 / prev END AS pct_change
FROM p
