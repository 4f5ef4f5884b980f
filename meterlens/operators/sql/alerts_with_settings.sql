-- Daily alerts using the user's threshold in force that day, else the computed one.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS total_kwh FROM v GROUP BY ALL),
c AS (SELECT meter_id, round_even(round((avg(total_kwh) + 1.5 * stddev_samp(total_kwh)), 10) * 100, 0) / 100 + 0.0 AS computed
      FROM d GROUP BY ALL),
s AS (SELECT d.meter_id, d.date, arg_max({'t': a.daily_threshold_kwh}, (a.set_at, a.setting_id)).t AS user_t,
             count(a.setting_id) AS n
      FROM d LEFT JOIN alert_settings a ON a.meter_id = d.meter_id AND a.set_at < CAST(d.date + INTERVAL 1 DAY AS TIMESTAMP)
      GROUP BY ALL),
j AS (SELECT d.meter_id, d.date, total_kwh, coalesce(user_t, computed) AS threshold,
             CASE WHEN user_t IS NOT NULL THEN 'setting' ELSE 'computed' END AS source
      FROM d JOIN s USING (meter_id, date) JOIN c USING (meter_id))
SELECT meter_id, date, total_kwh, threshold, source,
       CASE WHEN total_kwh > 1.3 * threshold THEN 'critical' ELSE 'warning' END AS severity
FROM j WHERE total_kwh > threshold
