-- Gaps of more than six hours between consecutive readings of a meter.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
l AS (SELECT meter_id, reading_id, ts, lag(ts) OVER w AS prev_ts, lag(reading_id) OVER w AS prev_id
      FROM v WINDOW w AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id))
SELECT meter_id, prev_id AS before_reading_id, prev_ts AS silent_from, reading_id AS after_reading_id, ts AS silent_until,
       (epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0 AS gap_hours
FROM l WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0 > 6
