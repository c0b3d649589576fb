SELECT DISTINCT id AS scan_id, device_id, received_at,
       time_bucket(INTERVAL 30 MINUTE, received_at) AS window_start
FROM bronze_scans
WHERE device_id IS NOT NULL AND received_at IS NOT NULL
