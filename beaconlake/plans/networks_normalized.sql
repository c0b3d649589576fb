SELECT n.id, n.scan_id, nullif(trim(n.ssid, ' '), '') AS ssid, upper(trim(n.bssid, ' ')) AS bssid,
       n.rssi, n.channel, upper(trim(n.encryption, ' ')) AS encryption, n.received_at,
       upper(trim(n.encryption, ' ')) IS NOT DISTINCT FROM 'OPEN' AS is_open_network
FROM bronze_networks n
WHERE length(n.bssid) > 0 AND n.rssi >= -120 AND n.rssi <= 0
