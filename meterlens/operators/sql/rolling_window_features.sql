-- Trailing means and sample stds of the previous N readings.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT reading_id, meter_id,
       CASE WHEN count(energy_kwh) OVER w3 = 3 THEN avg(energy_kwh) OVER w3 END AS rolling_3_mean,
       CASE WHEN count(energy_kwh) OVER w6 = 6 THEN avg(energy_kwh) OVER w6 END AS rolling_6_mean,
       CASE WHEN count(energy_kwh) OVER w12 = 12 THEN avg(energy_kwh) OVER w12 END AS rolling_12_mean,
       CASE WHEN count(energy_kwh) OVER w24 = 24 THEN avg(energy_kwh) OVER w24 END AS rolling_24_mean,
       CASE WHEN count(energy_kwh) OVER w48 = 48 THEN avg(energy_kwh) OVER w48 END AS rolling_48_mean,
       CASE WHEN count(energy_kwh) OVER w168 = 168 THEN avg(energy_kwh) OVER w168 END AS rolling_168_mean,
       CASE WHEN count(energy_kwh) OVER w12 = 12 THEN stddev_samp(energy_kwh) OVER w12 ELSE 0.0 END AS rolling_12_std,
       CASE WHEN count(energy_kwh) OVER w24 = 24 THEN stddev_samp(energy_kwh) OVER w24 ELSE 0.0 END AS rolling_24_std,
       CASE WHEN count(energy_kwh) OVER w48 = 48 THEN stddev_samp(energy_kwh) OVER w48 ELSE 0.0 END AS rolling_48_std,
       CASE WHEN count(energy_kwh) OVER w168 = 168 THEN stddev_samp(energy_kwh) OVER w168 ELSE 0.0 END AS rolling_168_std
FROM v WINDOW w3 AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w24 AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w48 AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
