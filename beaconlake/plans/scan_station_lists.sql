SELECT scan_id,
       list(struct_pack(mac, rssi, channel)
            ORDER BY mac NULLS FIRST, rssi NULLS FIRST, channel NULLS FIRST) AS stations
FROM (SELECT DISTINCT scan_id, mac, rssi, channel FROM bronze_stations)
WHERE scan_id IS NOT NULL
GROUP BY scan_id
