-- Signals are never positive, so the integer division takes halves away from zero exactly.
SELECT bssid, ssid, encryption, is_open_network, channel, window_start,
       -((-200 * sum(rssi) + count(*)) // (2 * count(*))) / 100 AS avg_rssi,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(*) AS scan_count
FROM networks_windowed
GROUP BY ALL
