SELECT DISTINCT ON (device_id, bssid)
       device_id, bssid, n.received_at AS first_seen, n.id, ssid, rssi
FROM network_sightings n
JOIN (SELECT DISTINCT * FROM bronze_scans) s ON s.id = n.scan_id
WHERE device_id IS NOT NULL
ORDER BY n.received_at, n.id
