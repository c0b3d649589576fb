SELECT DISTINCT id AS scan_id, device_id, received_at
FROM bronze_scans
WHERE received_at >= TIMESTAMP '2025-03-10 17:30:00'
