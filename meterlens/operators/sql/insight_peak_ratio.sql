-- Peak over quietest hourly mean and the load-shift saving.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
h AS (SELECT meter_id, hour(ts) AS hour, avg(energy_kwh) AS m FROM v GROUP BY ALL),
s AS (SELECT meter_id, CAST(arg_max(hour, (m, -hour)) AS INTEGER) AS peak_hour,
             CASE WHEN min(m) > 0 THEN round_even(round(max(m) / min(m), 10) * 10, 0) / 10 + 0.0 ELSE 0.0 END AS ratio
      FROM h GROUP BY ALL)
SELECT meter_id, peak_hour, ratio, CAST(least(round_even(round(3 * ratio, 10), 0), 25) AS INTEGER) AS saving_pct, 'info' AS severity
FROM s
