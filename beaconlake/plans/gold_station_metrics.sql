SELECT mac, time_bucket(INTERVAL 30 MINUTE, received_at) AS window_start,
       -((-200 * sum(rssi) + count(*)) // (2 * count(*))) / 100 AS avg_rssi,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(*) AS scan_count,
       count(DISTINCT channel) AS channel_count,
       substr(mac, 2, 1) IN ('2', '6', 'A', 'E') AS is_randomized
FROM silver_stations
GROUP BY ALL
