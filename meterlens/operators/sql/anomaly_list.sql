-- Earliest 200 z-score anomalies per meter.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
z AS (SELECT *, CASE WHEN count(energy_kwh) OVER f = 24 AND stddev_samp(energy_kwh) OVER f <> 0
                   THEN (energy_kwh - avg(energy_kwh) OVER f) / stddev_samp(energy_kwh) OVER f END AS z
         FROM v WINDOW f AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)),
flags AS (SELECT *, coalesce(abs(z) > 3, false) AS z_anomaly FROM z),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, seq, reading_id) AS position FROM flags WHERE z_anomaly)
SELECT meter_id, CAST(position AS INTEGER) AS position, reading_id, strftime(ts, '%Y-%m-%d %H:%M') AS time_text,
       round_even(round(energy_kwh, 10) * 1000, 0) / 1000 + 0.0 AS energy_kwh, 'Z-Score' AS method
FROM r WHERE position <= 200
