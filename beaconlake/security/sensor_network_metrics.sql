SELECT *, coalesce(local_bssid_count > 1, false) AS is_suspicious
FROM (
    SELECT device_id, bssid, ssid, window_start,
           -((-200 * sum(rssi) + count(*)) // (2 * count(*))) / 100 AS avg_rssi,
           min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(DISTINCT scan_id) AS scan_count,
           nullif(count(ssid) OVER (PARTITION BY device_id, ssid, window_start), 0)
               AS local_bssid_count
    FROM sensor_networks
    WHERE bssid <> '' AND window_start IS NOT NULL
    GROUP BY device_id, bssid, ssid, window_start
)
