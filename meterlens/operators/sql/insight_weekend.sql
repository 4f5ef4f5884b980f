-- Weekend uplift per reading when weekends use more.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
s AS (SELECT meter_id, avg(energy_kwh) FILTER (WHERE isodow(ts) >= 6) AS weekend_avg,
             avg(energy_kwh) FILTER (WHERE isodow(ts) < 6) AS weekday_avg FROM v GROUP BY ALL),
p AS (SELECT *, round_even(round((weekend_avg - weekday_avg) * 100.0 / weekday_avg, 10) * 10, 0) / 10 + 0.0 AS uplift_pct
      FROM s WHERE weekend_avg > weekday_avg AND weekday_avg > 0)
SELECT meter_id, weekend_avg, weekday_avg, uplift_pct, CASE WHEN uplift_pct < 10 THEN 'info' ELSE 'warning' END AS severity
FROM p
