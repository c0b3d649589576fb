SELECT device_id, CAST(received_at AS DATE) AS day, count(DISTINCT bssid) AS ap_count,
       count(DISTINCT bssid) FILTER (is_open_network) AS open_ap_count,
       open_ap_count / ap_count AS open_share,
       first(bssid ORDER BY rssi DESC, id) FILTER (is_open_network) AS strongest_open_bssid,
       first(ssid ORDER BY rssi DESC, id) FILTER (is_open_network) AS strongest_open_ssid,
       max(rssi) FILTER (is_open_network) AS strongest_open_rssi
FROM sensor_networks
WHERE bssid <> '' AND received_at IS NOT NULL
GROUP BY device_id, day
