-- Last 7 present days against the 7 before.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY date DESC) AS back FROM d),
s AS (SELECT meter_id, sum(kwh) FILTER (WHERE back <= 7) AS last_week_kwh,
             coalesce(sum(kwh) FILTER (WHERE back > 7 AND back <= 14), 0.0) AS prev_week_kwh FROM b GROUP BY ALL),
p AS (SELECT *, round_even(round((last_week_kwh - prev_week_kwh) * 100.0 / prev_week_kwh, 10) * 10, 0) / 10 + 0.0 AS pct_change
      FROM s WHERE prev_week_kwh > 0)
SELECT meter_id, last_week_kwh, prev_week_kwh, pct_change,
       CASE WHEN pct_change > 5 THEN 'warning' WHEN pct_change < -3 THEN 'success' ELSE 'info' END AS severity,
       CASE WHEN pct_change > 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM p
