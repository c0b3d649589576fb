SELECT n.*, s.device_id, time_bucket(INTERVAL 30 MINUTE, n.received_at) AS window_start
FROM silver_networks n
JOIN (SELECT DISTINCT * FROM bronze_scans) s ON s.id = n.scan_id
WHERE s.device_id IS NOT NULL
