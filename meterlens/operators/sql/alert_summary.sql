-- Alert totals per meter after the hourly cap.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
t AS (SELECT ds.meter_id, round_even(round((dm + 1.5 * dsd), 10) * 100, 0) / 100 + 0.0 AS daily_threshold,
             round_even(round((hm + 2 * hsd), 10) * 100, 0) / 100 + 0.0 AS hourly_threshold
      FROM (SELECT meter_id, avg(kwh) AS dm, stddev_samp(kwh) AS dsd FROM d GROUP BY ALL) ds
      JOIN (SELECT meter_id, avg(energy_kwh) AS hm, stddev_samp(energy_kwh) AS hsd FROM v GROUP BY ALL) hs USING (meter_id)),
ha AS (SELECT * FROM (
         SELECT v.meter_id, reading_id, 'hourly' AS type,
                CASE WHEN energy_kwh > 1.5 * hourly_threshold THEN 'critical' ELSE 'warning' END AS severity,
                strftime(ts, '%Y-%m-%d %H:%M') AS date_text, energy_kwh AS value, hourly_threshold AS threshold,
                ts, seq, row_number() OVER (PARTITION BY v.meter_id ORDER BY ts, seq, reading_id) AS position
         FROM v JOIN t USING (meter_id) WHERE energy_kwh > hourly_threshold) WHERE position <= 80),
ds AS (SELECT meter_id, count(*) AS total_days, count_if(kwh > daily_threshold) AS days_over,
              count_if(kwh > daily_threshold AND kwh > 1.3 * daily_threshold) AS days_critical FROM d JOIN t USING (meter_id) GROUP BY ALL),
rs AS (SELECT meter_id, count(*) AS total_readings, count_if(energy_kwh > hourly_threshold) AS hours_over
       FROM v JOIN t USING (meter_id) GROUP BY ALL),
hc AS (SELECT meter_id, count_if(severity = 'critical') AS hours_critical FROM ha GROUP BY ALL)
SELECT t.meter_id, days_over + least(hours_over, 80) AS total_alerts,
       days_critical + coalesce(hours_critical, 0) AS critical_count,
       days_over + least(hours_over, 80) - days_critical - coalesce(hours_critical, 0) AS warning_count,
       days_over, hours_over, total_days, total_readings, daily_threshold, hourly_threshold
FROM t JOIN ds USING (meter_id) JOIN rs USING (meter_id) LEFT JOIN hc USING (meter_id)
