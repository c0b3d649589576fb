SELECT DISTINCT id, scan_id, nullif(trim(n.ssid, ' '), '') AS ssid,
       upper(trim(n.bssid, ' ')) AS bssid, rssi, received_at
FROM bronze_networks n
WHERE trim(n.bssid, ' ') <> '' AND rssi >= -120 AND rssi <= 0 AND received_at IS NOT NULL
