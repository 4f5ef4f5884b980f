-- Expanding-window folds: three test blocks of n // 4 rows, trained on all rows before.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
p AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, seq, reading_id) - 1 AS pos,
             count(*) OVER (PARTITION BY meter_id) AS n FROM v),
f AS (SELECT p.*, k AS fold, n - (4 - k) * (n // 4) AS s, n // 4 AS b FROM p, range(1, 4) t(k))
SELECT reading_id, meter_id, CAST(fold AS INTEGER) AS fold,
       CASE WHEN pos < s THEN 'train' ELSE 'test' END AS role
FROM f WHERE b > 0 AND pos < s + b
