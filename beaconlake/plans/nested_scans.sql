SELECT scan_id, device_id, received_at,
       coalesce(networks, []) AS networks, coalesce(stations, []) AS stations
FROM (SELECT DISTINCT id AS scan_id, device_id, received_at FROM bronze_scans)
LEFT JOIN scan_network_lists USING (scan_id)
LEFT JOIN scan_station_lists USING (scan_id)
WHERE received_at IS NOT NULL
