-- Daily and capped hourly alerts ranked critical first, then by date text; top 120.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
t AS (SELECT ds.meter_id, round_even(round((dm + 1.5 * dsd), 10) * 100, 0) / 100 + 0.0 AS daily_threshold,
             round_even(round((hm + 2 * hsd), 10) * 100, 0) / 100 + 0.0 AS hourly_threshold
      FROM (SELECT meter_id, avg(kwh) AS dm, stddev_samp(kwh) AS dsd FROM d GROUP BY ALL) ds
      JOIN (SELECT meter_id, avg(energy_kwh) AS hm, stddev_samp(energy_kwh) AS hsd FROM v GROUP BY ALL) hs USING (meter_id)),
da AS (SELECT d.meter_id, d.date, 'daily' AS type,
              CASE WHEN kwh > 1.3 * daily_threshold THEN 'critical' ELSE 'warning' END AS severity,
              strftime(d.date, '%Y-%m-%d') AS date_text, kwh AS value, daily_threshold AS threshold
       FROM d JOIN t USING (meter_id) WHERE kwh > daily_threshold),
ha AS (SELECT * FROM (
         SELECT v.meter_id, reading_id, 'hourly' AS type,
                CASE WHEN energy_kwh > 1.5 * hourly_threshold THEN 'critical' ELSE 'warning' END AS severity,
                strftime(ts, '%Y-%m-%d %H:%M') AS date_text, energy_kwh AS value, hourly_threshold AS threshold,
                ts, seq, row_number() OVER (PARTITION BY v.meter_id ORDER BY ts, seq, reading_id) AS position
         FROM v JOIN t USING (meter_id) WHERE energy_kwh > hourly_threshold) WHERE position <= 80),
u AS (SELECT meter_id, type, severity, date_text, value, threshold, NULL::TIMESTAMP AS ts, NULL::BIGINT AS seq,
             NULL::BIGINT AS reading_id FROM da
      UNION ALL SELECT meter_id, type, severity, date_text, value, threshold, ts, seq, reading_id FROM ha),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY CASE WHEN severity = 'critical' THEN 0 ELSE 1 END,
                                   date_text, ts NULLS FIRST, seq NULLS FIRST, reading_id NULLS FIRST) AS rank FROM u)
SELECT meter_id, CAST(rank AS INTEGER) AS rank, type, severity, date_text, value, threshold FROM r WHERE rank <= 120
