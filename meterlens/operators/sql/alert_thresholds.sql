-- Daily and per-reading thresholds from each meter's history.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
t AS (SELECT ds.meter_id, round_even(round((dm + 1.5 * dsd), 10) * 100, 0) / 100 + 0.0 AS daily_threshold,
             round_even(round((hm + 2 * hsd), 10) * 100, 0) / 100 + 0.0 AS hourly_threshold
      FROM (SELECT meter_id, avg(kwh) AS dm, stddev_samp(kwh) AS dsd FROM d GROUP BY ALL) ds
      JOIN (SELECT meter_id, avg(energy_kwh) AS hm, stddev_samp(energy_kwh) AS hsd FROM v GROUP BY ALL) hs USING (meter_id))
SELECT meter_id, daily_threshold, hourly_threshold FROM t
