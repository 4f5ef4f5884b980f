-- Each distinct reading classified with the first reason that applies.
WITH d AS (SELECT reading_id, count(*) AS deliveries, any_value(meter_id) AS meter_id, any_value(ts) AS ts,
                  any_value(seq) AS seq, any_value(received_at) AS received_at, any_value(energy_kwh) AS e
           FROM readings GROUP BY reading_id),
s AS (SELECT d.*, EXISTS (SELECT 1 FROM d o WHERE o.meter_id = d.meter_id AND o.ts = d.ts AND o.reading_id <> d.reading_id
                          AND (o.received_at > d.received_at OR (o.received_at = d.received_at AND o.seq > d.seq))) AS sup,
             d.meter_id IN (SELECT meter_id FROM meters) AS known FROM d)
SELECT reading_id, meter_id, CAST(deliveries AS INTEGER) AS deliveries,
       CASE WHEN ts IS NULL THEN 'no_time' WHEN e IS NULL OR isnan(e) THEN 'no_energy' WHEN NOT coalesce(known, false) THEN 'unknown_meter'
            WHEN e < 0 THEN 'negative' WHEN sup THEN 'superseded' ELSE 'ok' END AS status,
       coalesce(received_at > ts + INTERVAL 24 HOUR, false) AS late
FROM s
