-- Share of readings spiking against the trailing 24 readings.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
z AS (SELECT *, CASE WHEN count(energy_kwh) OVER f = 24 AND stddev_samp(energy_kwh) OVER f <> 0
                THEN (energy_kwh - avg(energy_kwh) OVER f) / stddev_samp(energy_kwh) OVER f END AS z
      FROM v WINDOW f AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)),
s AS (SELECT meter_id, count_if(abs(z) > 3) AS spikes,
             round_even(round(count_if(abs(z) > 3) * 100.0 / count(*), 10) * 100, 0) / 100 + 0.0 AS spike_pct FROM z GROUP BY ALL)
SELECT meter_id, spikes, spike_pct, CASE WHEN spike_pct < 3 THEN 'success' ELSE 'danger' END AS severity FROM s
