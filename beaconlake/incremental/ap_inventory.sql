SELECT upper(trim(n.bssid, ' ')) AS bssid,
       last(trim(n.ssid, ' ') ORDER BY received_at, id) FILTER (trim(n.ssid, ' ') <> '') AS ssid,
       last(n.channel ORDER BY received_at, id) AS channel,
       last(upper(trim(n.encryption, ' ')) ORDER BY received_at, id) AS encryption,
       min(received_at) AS first_seen, max(received_at) AS last_seen, max(rssi) AS max_rssi
FROM bronze_networks n
WHERE trim(n.bssid, ' ') <> '' AND rssi >= -120 AND rssi <= 0 AND received_at IS NOT NULL
GROUP BY ALL
