WITH readings AS (
    SELECT 'network' AS kind, id, scan_id, rssi FROM bronze_networks
    UNION
    SELECT 'station', id, scan_id, rssi FROM bronze_stations
), scans AS (
    SELECT scan_id, device_id, CAST(received_at AS DATE) AS day,
           epoch_us(received_at) - lag(epoch_us(received_at))
               OVER (PARTITION BY device_id, CAST(received_at AS DATE) ORDER BY received_at)
               AS pause
    FROM located_scans
)
SELECT device_id, day, count(DISTINCT scan_id) AS scan_count,
       scan_count - count(DISTINCT scan_id) FILTER (kind = 'network') AS empty_scan_count,
       count(id) AS reading_count,
       count(id) FILTER (rssi IS NULL OR rssi < -120 OR rssi > 0) AS bad_rssi_count,
       bad_rssi_count / nullif(reading_count, 0) AS bad_rssi_share,
       max(pause) // 1000000 AS longest_gap_seconds
FROM scans
LEFT JOIN readings USING (scan_id)
GROUP BY device_id, day
