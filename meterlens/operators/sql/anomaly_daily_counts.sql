-- Uncapped z-score anomalies per meter and day.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
z AS (SELECT *, CASE WHEN count(energy_kwh) OVER f = 24 AND stddev_samp(energy_kwh) OVER f <> 0
                   THEN (energy_kwh - avg(energy_kwh) OVER f) / stddev_samp(energy_kwh) OVER f END AS z
         FROM v WINDOW f AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)),
flags AS (SELECT *, coalesce(abs(z) > 3, false) AS z_anomaly FROM z)
SELECT meter_id, CAST(ts AS DATE) AS date, count(*) AS count FROM flags WHERE z_anomaly GROUP BY ALL
