WITH scans AS (SELECT * REPLACE (CAST(scan_id AS VARCHAR) AS scan_id) FROM nested_scans)
SELECT scan_id, 'scan' AS kind, 0 AS position, device_id, received_at,
       NULL AS address, NULL AS ssid, NULL AS rssi, NULL AS channel, NULL AS encryption
FROM scans
UNION ALL
SELECT scan_id, 'network', CAST(place AS INT), device_id, received_at,
       entry.bssid, entry.ssid, entry.rssi, entry.channel, entry.encryption
FROM (SELECT *, unnest(networks) AS entry, generate_subscripts(networks, 1) AS place FROM scans)
UNION ALL
SELECT scan_id, 'station', CAST(place AS INT), device_id, received_at,
       entry.mac, NULL, entry.rssi, entry.channel, NULL
FROM (SELECT *, unnest(stations) AS entry, generate_subscripts(stations, 1) AS place FROM scans)
