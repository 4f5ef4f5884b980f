-- Final daily totals over the user's threshold in force that day.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS total_kwh FROM v
      WHERE received_at <= CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR GROUP BY ALL),
s AS (SELECT d.meter_id, d.date, any_value(d.total_kwh) AS total_kwh,
             arg_max({'t': a.daily_threshold_kwh}, (a.set_at, a.setting_id)).t AS threshold
      FROM d JOIN alert_settings a ON a.meter_id = d.meter_id AND a.set_at < CAST(d.date + INTERVAL 1 DAY AS TIMESTAMP)
      GROUP BY ALL)
SELECT meter_id, date, total_kwh, threshold, CASE WHEN total_kwh > 1.3 * threshold THEN 'critical' ELSE 'warning' END AS severity
FROM s WHERE threshold IS NOT NULL AND total_kwh > threshold
