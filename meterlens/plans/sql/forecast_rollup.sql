-- Daily and horizon sums of an hour-of-day mean forecast over the next 168 hours.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
prof AS (SELECT meter_id, hour(ts) AS hr, avg(energy_kwh) AS m FROM v GROUP BY ALL),
s AS (SELECT meter_id, max(ts) + to_hours(k) AS ts FROM v, range(1, 169) r(k) GROUP BY meter_id, k),
p AS (SELECT s.meter_id, s.ts, round_even(round(coalesce(prof.m, 0.0), 10) * 1000, 0) / 1000 + 0.0 AS pk
      FROM s LEFT JOIN prof ON prof.meter_id = s.meter_id AND prof.hr = hour(s.ts)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(pk) AS kwh, CAST(count(*) AS INTEGER) AS hours FROM p GROUP BY ALL)
SELECT d.*, t.horizon_kwh FROM d JOIN (SELECT meter_id, sum(pk) AS horizon_kwh FROM p GROUP BY ALL) t USING (meter_id)
