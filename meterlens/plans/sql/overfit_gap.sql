-- Train minus test R-squared per stand-in model.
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
m AS (SELECT model, split, any_value(candidate) AS candidate, count(*) AS n, avg(abs(actual - predicted)) AS mae,
             sqrt(avg((actual - predicted) ^ 2)) AS rmse, sum((actual - predicted) ^ 2) AS sse,
             var_pop(actual) * count(*) AS sst,
             avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) * 100 AS mape
      FROM pred GROUP BY ALL),
mm AS (SELECT model, split, candidate, n,
              CASE WHEN n < 2 THEN 0.0 ELSE mae END AS mae, CASE WHEN n < 2 THEN 0.0 ELSE rmse END AS rmse,
              CASE WHEN n < 2 THEN 0.0 WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS r2,
              CASE WHEN n < 2 THEN 0.0 ELSE mape END AS mape FROM m),
g AS (SELECT model, round_even(round(max(r2) FILTER (WHERE split = 'train'), 10) * 10000, 0) / 10000 + 0.0 AS train_r2,
             round_even(round(max(r2) FILTER (WHERE split = 'test'), 10) * 10000, 0) / 10000 + 0.0 AS test_r2 FROM mm GROUP BY ALL)
SELECT model, train_r2, test_r2, round_even(round((train_r2 - test_r2), 10) * 10000, 0) / 10000 + 0.0 AS gap,
       round_even(round((train_r2 - test_r2), 10) * 10000, 0) / 10000 > 0.05 AS overfit
FROM g
