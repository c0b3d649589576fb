WITH copies AS (
    SELECT object_path, written_at, unnest(documents) AS document,
           generate_subscripts(documents, 1) AS place
    FROM archived_documents
), scans AS (
    SELECT DISTINCT ON (scan_id)
           document ->> 'scan_id' AS scan_id, document ->> 'device_id' AS device_id,
           TRY_CAST(document ->> 'received_at' AS TIMESTAMP) AS received_at,
           json_extract(document, '$.networks[*]') AS networks,
           json_extract(document, '$.stations[*]') AS stations
    FROM copies
    WHERE (document ->> 'scan_id') IS NOT NULL
    ORDER BY written_at DESC, object_path DESC, place DESC
)
SELECT scan_id, 'scan' AS kind, 0 AS position, device_id, received_at,
       NULL AS address, NULL AS ssid, NULL AS rssi, NULL AS channel, NULL AS encryption
FROM scans
UNION ALL
SELECT scan_id, 'network', CAST(place AS INT), device_id, received_at,
       entry ->> 'bssid', entry ->> 'ssid', CAST(entry ->> 'rssi' AS INT),
       CAST(entry ->> 'channel' AS INT), entry ->> 'encryption'
FROM (SELECT *, unnest(networks) AS entry, generate_subscripts(networks, 1) AS place FROM scans)
UNION ALL
SELECT scan_id, 'station', CAST(place AS INT), device_id, received_at,
       entry ->> 'mac', NULL, CAST(entry ->> 'rssi' AS INT), CAST(entry ->> 'channel' AS INT), NULL
FROM (SELECT *, unnest(stations) AS entry, generate_subscripts(stations, 1) AS place FROM scans)
