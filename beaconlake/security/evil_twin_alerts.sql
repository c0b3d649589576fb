SELECT ssid, window_start, count(DISTINCT bssid) AS bssid_count,
       count(DISTINCT bssid) FILTER (is_open_network) AS open_bssid_count,
       count(*) AS reading_count, max(rssi) AS max_rssi,
       first(bssid ORDER BY rssi DESC, bssid) AS strongest_bssid
FROM networks_windowed
WHERE ssid IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
HAVING bssid_count > 1
