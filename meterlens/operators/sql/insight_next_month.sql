-- Change from the last reading's month total to the next month number's.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
m AS (SELECT meter_id, month(ts) AS month, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
l AS (SELECT meter_id, CAST(arg_max(month(ts), (ts, seq, reading_id)) AS INTEGER) AS current_month FROM v GROUP BY ALL),
j AS (SELECT l.meter_id, current_month, CAST(current_month % 12 + 1 AS INTEGER) AS next_month, c.kwh AS cur, n.kwh AS nxt
      FROM l JOIN m c ON c.meter_id = l.meter_id AND c.month = l.current_month
             JOIN m n ON n.meter_id = l.meter_id AND n.month = l.current_month % 12 + 1
      WHERE c.kwh <> 0),
p AS (SELECT *, round_even(round((nxt - cur) * 100.0 / cur, 10) * 10, 0) / 10 + 0.0 AS change_pct FROM j)
SELECT meter_id, current_month, next_month, change_pct,
       CASE WHEN change_pct > 10 THEN 'warning' WHEN change_pct < -5 THEN 'success' ELSE 'info' END AS severity
FROM p
