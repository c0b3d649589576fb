WITH named AS (
    SELECT *, count(DISTINCT bssid) OVER (PARTITION BY ssid, window_start) AS users
    FROM networks_windowed
    WHERE bssid <> '' AND ssid IS NOT NULL AND window_start IS NOT NULL
)
SELECT bssid, window_start, count(DISTINCT ssid) AS ssid_count,
       list(DISTINCT ssid ORDER BY ssid) AS ssids,
       count(DISTINCT ssid) FILTER (users > 1) AS borrowed_count,
       bool_or(is_open_network) AS was_open
FROM named
GROUP BY ALL
HAVING ssid_count >= 3
