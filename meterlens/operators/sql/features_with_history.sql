-- Lag and rolling features of readings received in the last 30 days of arrivals, with the earlier readings first.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
c AS (SELECT max(received_at) - INTERVAL 30 DAY AS cutoff FROM v),
s AS (SELECT v.*, v.received_at > c.cutoff AS is_new FROM v, c),
f AS (SELECT reading_id, meter_id, is_new,
             lag(energy_kwh, 1) OVER w AS lag_1, lag(energy_kwh, 24) OVER w AS lag_24,
             CASE WHEN count(*) OVER f24 = 24 THEN avg(energy_kwh) OVER f24 END AS rolling_24_mean,
             CASE WHEN count(*) OVER f24 = 24 THEN stddev_samp(energy_kwh) OVER f24 ELSE 0.0 END AS rolling_24_std
      FROM s WINDOW w AS (PARTITION BY meter_id ORDER BY is_new, ts, seq, reading_id),
                    f24 AS (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT reading_id, meter_id, lag_1, lag_24, rolling_24_mean, rolling_24_std FROM f WHERE is_new
