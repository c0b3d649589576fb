SELECT scan_id,
       list(struct_pack(rssi, ssid, bssid, channel, encryption)
            ORDER BY rssi NULLS FIRST, ssid NULLS FIRST, bssid NULLS FIRST, channel NULLS FIRST,
                     encryption NULLS FIRST) AS networks
FROM (SELECT DISTINCT scan_id, rssi, ssid, bssid, channel, encryption FROM bronze_networks)
WHERE scan_id IS NOT NULL
GROUP BY scan_id
