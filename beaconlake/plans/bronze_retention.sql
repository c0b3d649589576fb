WITH raw_rows AS (
    SELECT DISTINCT 'bronze_scans' AS table_name, id, id AS scan_id, received_at FROM bronze_scans
    UNION SELECT 'bronze_networks', id, scan_id, received_at FROM bronze_networks
    UNION SELECT 'bronze_stations', id, scan_id, received_at FROM bronze_stations
), expired AS (
    SELECT DISTINCT id AS scan_id, true AS is_expired
    FROM bronze_scans WHERE received_at < TIMESTAMP '2025-03-07'
)
SELECT table_name, CAST(received_at AS DATE) AS day, count(is_expired) AS purged_rows,
       count(*) - count(is_expired) AS kept_rows,
       count(is_expired) FILTER (table_name = 'bronze_scans') AS archived_documents
FROM raw_rows LEFT JOIN expired USING (scan_id)
GROUP BY ALL
