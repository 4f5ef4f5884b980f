-- 500 evenly spaced test pairs of the previous-reading forecaster, ordered by meter and time.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
p AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, seq, reading_id) - 1 AS pos,
             count(*) OVER (PARTITION BY meter_id) AS n FROM v),
b AS (SELECT *, lag(energy_kwh, 1) OVER w AS lag_1, lag(energy_kwh, 24) OVER w AS lag_24,
             avg(energy_kwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24 FROM p
      WINDOW w AS (PARTITION BY meter_id ORDER BY pos)),
k AS (SELECT *, pos - 24 AS j, n - 24 AS kn FROM b WHERE pos >= 24),
s AS (SELECT *, CASE WHEN j < floor(kn * CAST(0.8 AS DOUBLE)) THEN 'train' WHEN j < floor(kn * CAST(0.9 AS DOUBLE)) THEN 'validation' ELSE 'test' END AS split FROM k),
pred AS (SELECT reading_id, meter_id, ts, seq, j AS position, split, energy_kwh AS actual, 'lag_1' AS model, 0 AS candidate, lag_1 AS predicted FROM s
         UNION ALL SELECT reading_id, meter_id, ts, seq, j, split, energy_kwh, 'lag_24', 1, lag_24 FROM s
         UNION ALL SELECT reading_id, meter_id, ts, seq, j, split, energy_kwh, 'mean_24', 2, mean_24 FROM s),
t AS (SELECT *, row_number() OVER (ORDER BY meter_id, ts, seq, reading_id) - 1 AS rk
      FROM pred WHERE model = 'lag_1' AND split = 'test'),
nn AS (SELECT count(*) AS N, least(count(*), 500) AS m FROM t),
idx AS (SELECT s, CASE WHEN m = 1 THEN 0 ELSE (s * (N - 1)) // (m - 1) END AS rk FROM nn, range(0, 500) r(s) WHERE s < m)
SELECT CAST(s AS INTEGER) AS sample_index, reading_id, actual, predicted FROM idx JOIN t USING (rk)
