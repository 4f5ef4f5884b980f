-- Every floor(n / 150000)-th reading of longer meters in (seq, reading_id) order.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
p AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY seq, reading_id) AS p, count(*) OVER (PARTITION BY meter_id) AS n FROM v)
SELECT reading_id, meter_id, seq, ts, energy_kwh FROM p WHERE n <= 150000 OR (p - 1) % (n // 150000) = 0
