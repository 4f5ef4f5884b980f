-- Per meter defect counts.
WITH d AS (SELECT DISTINCT * FROM readings),
r AS (SELECT meter_id, count(*) AS rows FROM readings GROUP BY ALL),
m AS (SELECT meter_id, count(DISTINCT reading_id) AS readings,
             count(DISTINCT reading_id) FILTER (WHERE ts IS NULL) AS no_time,
             count(DISTINCT reading_id) FILTER (WHERE energy_kwh IS NULL OR isnan(energy_kwh)) AS bad_energy,
             count(DISTINCT reading_id) FILTER (WHERE energy_kwh < 0) AS negative,
             count(DISTINCT reading_id) FILTER (WHERE received_at > ts + INTERVAL 24 HOUR) AS late,
             count(DISTINCT reading_id) FILTER (WHERE ts IS NOT NULL) - count(DISTINCT ts) AS corrections,
             min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT date_trunc('hour', ts)) AS hours_held
      FROM d GROUP BY ALL)
SELECT meter_id, rows, readings, no_time, bad_energy, negative, late, corrections, first_ts, last_ts,
       CASE WHEN first_ts IS NULL THEN NULL
            ELSE (epoch_us(date_trunc('hour', last_ts)) - epoch_us(date_trunc('hour', first_ts))) // 3600000000 + 1 - hours_held END AS gap_hours
FROM r JOIN m USING (meter_id)
