SELECT ssid, window_start, count(DISTINCT bssid) AS bssid_count
FROM networks_windowed
WHERE ssid IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
