-- One line per registered meter with usage and monthly bill at its tariff.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
u AS (SELECT meter_id, sum(energy_kwh) AS kwh, count(DISTINCT CAST(ts AS DATE)) AS days FROM v GROUP BY ALL)
SELECT m.meter_id, m.region, coalesce(u.kwh, 0.0) AS total_kwh, coalesce(u.days, 0) AS days,
       CASE WHEN coalesce(u.days, 0) = 0 THEN NULL ELSE u.kwh / u.days END AS avg_daily_kwh,
       coalesce(m.tariff_per_kwh, 6.5) AS rate, coalesce(u.kwh, 0.0) / 12.0 * coalesce(m.tariff_per_kwh, 6.5) AS monthly_cost
FROM meters m LEFT JOIN u ON m.meter_id = u.meter_id
