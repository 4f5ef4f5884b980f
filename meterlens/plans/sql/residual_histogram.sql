-- 80 equal-width bins of test residuals of the previous-reading forecaster.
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
t AS (SELECT actual - predicted AS r FROM pred WHERE model = 'lag_1' AND split = 'test'),
bd AS (SELECT min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 80 AS w FROM t),
e AS (SELECT k AS bin, lo + (k - 1) * w AS lower, lo + k * w AS upper, lo, hi FROM bd, range(1, 81) s(k)),
c AS (SELECT bin, count(*) AS cnt FROM t JOIN e ON CASE WHEN hi = lo THEN bin = 1 ELSE r >= lower AND (r < upper OR bin = 80) END
      GROUP BY ALL)
SELECT CAST(k AS INTEGER) AS bin, lo + (k - 1) * w AS lower, lo + k * w AS upper, coalesce(cnt, 0) AS count
FROM bd, range(1, 81) s(k) LEFT JOIN c ON c.bin = k
