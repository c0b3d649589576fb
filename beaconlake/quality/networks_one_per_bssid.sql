SELECT DISTINCT ON (scan_id, bssid)
       scan_id, bssid, id, ssid, rssi, channel, encryption, received_at,
       count(*) OVER (PARTITION BY scan_id, bssid) AS spelling_count
FROM silver_networks
WHERE scan_id IS NOT NULL AND bssid <> ''
ORDER BY rssi DESC, id
