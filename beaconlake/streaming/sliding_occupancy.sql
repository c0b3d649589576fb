SELECT device_id,
       time_bucket(INTERVAL 10 MINUTE, r.received_at) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end,
       count(DISTINCT mac) AS station_count, max(rssi) AS max_rssi
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM station_sightings) r
JOIN (SELECT DISTINCT * FROM bronze_scans) s ON s.id = r.scan_id
WHERE device_id IS NOT NULL
GROUP BY device_id, window_start
