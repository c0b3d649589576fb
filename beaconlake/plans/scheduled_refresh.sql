SELECT output, row_count, CAST(coalesce(total, 0) AS BIGINT) AS control_total
FROM (
    SELECT 'scan_archive' AS output, count(*) AS row_count,
           sum(len(networks) + len(stations)) AS total
    FROM nested_scans WHERE received_at >= TIMESTAMP '2025-03-10 17:30:00'
    UNION ALL
    SELECT 'silver_networks', count(*), sum(rssi) FROM silver_networks
    UNION ALL
    SELECT 'silver_stations', count(*), sum(rssi) FROM silver_stations
    UNION ALL
    SELECT 'gold_network_metrics', count(*), sum(scan_count) FILTER (is_suspicious)
    FROM gold_network_metrics
)
