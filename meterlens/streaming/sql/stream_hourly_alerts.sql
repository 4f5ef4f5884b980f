-- Readings above the per-reading threshold in force at their time.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
s AS (SELECT v.reading_id, any_value(v.meter_id) AS meter_id, any_value(v.ts) AS ts, any_value(v.energy_kwh) AS value,
             arg_max({'t': a.hourly_threshold_kwh}, (a.set_at, a.setting_id)).t AS threshold
      FROM v JOIN alert_settings a ON a.meter_id = v.meter_id AND a.set_at <= v.ts GROUP BY v.reading_id)
SELECT reading_id, meter_id, ts, value, threshold, CASE WHEN value > 1.5 * threshold THEN 'critical' ELSE 'warning' END AS severity
FROM s WHERE threshold IS NOT NULL AND value > threshold
