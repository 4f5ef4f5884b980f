-- Energy and bill per meter and calendar month at the meter's own tariff (6.5 when absent).
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
m AS (SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, sum(energy_kwh) AS kwh,
             count(DISTINCT CAST(ts AS DATE)) AS days FROM v GROUP BY ALL)
SELECT m.meter_id, month_start, kwh, days, coalesce(r.tariff_per_kwh, 6.5) AS rate, kwh * coalesce(r.tariff_per_kwh, 6.5) AS bill
FROM m LEFT JOIN meters r ON r.meter_id = m.meter_id
